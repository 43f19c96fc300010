import corpus_pipeline
from trendlake.llm.near_duplicates import group_near_duplicates


def test_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near_duplicates", "decontamination", "secrets", "packing"]
    for name in ("near_duplicates", "decontamination", "secrets"):
        left = stages[name](spark, docs, sf0001)
        assert left.schema == docs.schema and left.count() <= docs.count()
    single = stages["near_duplicates"](spark, docs, sf0001)
    assert single.count() == group_near_duplicates(docs).select("component_id").distinct().count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0


def test_odd_documents_and_empty_table(spark, sf0001, documents, texts):
    for docs, n in ((documents, len(texts) + 1), (documents.limit(0), 0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, sf0001)
            assert left.columns == docs.columns and left.count() <= n
        assert stage(spark, docs, sf0001).count() == n
