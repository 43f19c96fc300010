"""Turn a table of documents into packed training sequences.

The stages drop toxic documents, keep one of each group of near-duplicates,
drop documents that contain benchmark questions, mask secrets and pack what is
left. Each stage takes the session, the documents and the folder of tables, and
its result is stored before the next one starts, so a failed run loses one
stage's work at most. All stages but the last return the columns that they get.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import decontamination, near_duplicates, packing, secrets, toxicity
from trendlake.llm.word_encoding import WORD_TOKENIZER, tokenizer_file
from trendlake.session import work_dir


def kept(docs: DataFrame, judge: Callable[[DataFrame, list[str], str], DataFrame], keep: Column) -> DataFrame:
    """The documents for which ``keep`` holds after ``judge`` has added its findings.

    Meanwhile the columns have numbers for names, so that none clashes with a finding.
    """
    numbered = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    columns = numbered.columns
    judged = judge(numbered, columns, columns[docs.columns.index("text")])
    return judged.where(keep).select(*columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects. Empty and null texts stay."""
    network = toxicity.train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return kept(docs, lambda d, columns, text: toxicity.score_toxicity(d, network, columns, text), F.col("predicted") == 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id stay. Rows that share an id stay or go together:
    they go if each of them has a near-duplicate with a smaller id.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    repeats = groups.groupBy("doc_id").agg(F.max("component_id").alias("first")).where(F.col("first") < F.col("doc_id"))
    return docs.join(repeats.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return kept(docs, lambda d, columns, text: decontamination.find_passages(d, benchmark, columns, text), ~decontamination.is_contaminated())


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets inside texts; every document stays. A column n_chars follows the new length."""
    masked = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of equal length, each with the same mixture of sources."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
