"""Learning from chart entries: category prediction from text and view forecasting."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.casts import hours_between
from trendlake.operators.entries import snapshots
from trendlake.operators.joins import stored_side
from trendlake.operators.tags import normalized_tags

# Share of labelled videos held out for measuring accuracy: hash bucket 0 of 5.
HOLDOUT_BUCKETS = 5

# A channel or tag says as much about a category as this many words of running text.
NAMED_WEIGHT = 20


def held_out(video_id) -> F.Column:
    """Deterministic 20% of videos: xxhash64(video_id) mod 5 == 0."""
    return F.pmod(F.xxhash64(video_id), F.lit(HOLDOUT_BUCKETS)) == 0


def _words(text: F.Column, mark: str) -> F.Column:
    """Distinct lower-case words of three letters or more, marked with where they stand."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]{3,})"), 1))
    return F.transform(words, lambda w: F.concat(F.lit(mark), w))


def video_documents(entries: DataFrame) -> DataFrame:
    """Per video: feature tokens from its latest batch, and its category_id.

    The latest batch is chosen as for the latest snapshot (greatest
    captured_at, then region, then batch), from narrow columns; texts are then
    taken from that batch's rows alone, as per-column maxima. Tokens are the
    channel and each normalized tag, kept whole, and the words of the title and
    the description.
    """
    latest = entries.groupBy("video_id").agg(F.max(F.struct("captured_at", "region", "batch")).alias("s")).select("video_id", "s.batch")
    columns = ["title", "tags", "description", "channel_title", "category_id"]
    best = entries.join(stored_side(latest), ["video_id", "batch"], "left_semi").groupBy("video_id").agg(*[F.max(c).alias(c) for c in columns])
    channel = F.when(F.col("channel_title").isNotNull(), F.array(F.concat(F.lit("channel="), F.lower(F.trim("channel_title")))))
    tags = F.transform(normalized_tags(F.col("tags")), lambda t: F.concat(F.lit("tag="), t))
    named = F.flatten(F.array_repeat(F.concat(F.coalesce(channel, F.array().cast("array<string>")), tags), NAMED_WEIGHT))
    tokens = F.concat(named, _words(F.col("title"), "title="), _words(F.col("description"), "text="))
    return best.select("video_id", tokens.alias("tokens"), "category_id")


def predict_categories(entries: DataFrame, dimension: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Train on labelled videos outside the held-out bucket; predict held-out and unlabelled ones.

    Labelled videos have a category id that the category dimension knows (any
    region). The model is multinomial naive Bayes over hashed token counts, each
    weighted by how few videos have the token, so common words count little,
    trained in one distributed pass; confidence is the top class probability.
    """
    docs = video_documents(entries).cache()
    known = dimension.select("category_id").distinct()
    labelled = docs.join(known, "category_id", "left_semi")
    unlabelled = docs.join(known, "category_id", "left_anti")
    train = labelled.where(~held_out(F.col("video_id")))
    test = labelled.where(held_out(F.col("video_id"))).withColumn("held_out", F.lit(True))
    target = unlabelled.withColumn("held_out", F.lit(False)).unionByName(test)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="category_label", outputCol="label", handleInvalid="skip"),
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=num_features),
            IDF(inputCol="counts", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
        ]
    )
    model = pipeline.fit(train.withColumn("category_label", F.col("category_id").cast("string")))
    labels = model.stages[0].labels
    scored = model.transform(target.withColumn("category_label", F.lit(labels[0])))
    index_to_id = F.element_at(F.array(*[F.lit(int(x)) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "video_id",
        index_to_id.cast("bigint").alias("predicted_category_id"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out",
    )


# ---------------------------------------------------------------- forecasting

DAMPING_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)


def _series(entries: DataFrame) -> DataFrame:
    snaps = snapshots(entries).where(F.col("views").isNotNull())
    order = Window.partitionBy("region", "video_id").orderBy(F.col("captured_at").asc_nulls_first(), F.col("batch"))
    full = Window.partitionBy("region", "video_id")
    return (
        snaps.withColumn("n", F.row_number().over(order))
        .withColumn("count", F.count(F.lit(1)).over(full))
        .withColumn("v1", F.lag("views", 1).over(order))
        .withColumn("v2", F.lag("views", 2).over(order))
        .withColumn("t1", F.lag("captured_at", 1).over(order))
        .withColumn("t2", F.lag("captured_at", 2).over(order))
    )


def _predict(alpha) -> F.Column:
    span = hours_between(F.col("t1"), F.col("t2"))
    rate = F.when(span > 0, (F.col("v1") - F.col("v2")) / span).otherwise(F.lit(0.0))
    ahead = hours_between(F.col("captured_at"), F.col("t1"))
    return F.col("v1") + alpha * F.greatest(rate, F.lit(0.0)) * F.greatest(ahead, F.lit(0.0))


def choose_damping(series: DataFrame, grid=DAMPING_GRID) -> float:
    """The growth damping with the lowest median relative error on earlier (not held-out) steps."""
    history = series.where((F.col("n") >= 3) & (F.col("n") < F.col("count")) & (F.col("views") > 0))
    errors = history.agg(
        *[F.percentile_approx(F.abs(_predict(F.lit(a)) - F.col("views")) / F.col("views"), 0.5, 10000).alias(f"e{i}") for i, a in enumerate(grid)]
    ).first()
    scored = [(errors[f"e{i}"], a) for i, a in enumerate(grid) if errors[f"e{i}"] is not None]
    return min(scored)[1] if scored else 0.0


def forecast_next_views(entries: DataFrame) -> DataFrame:
    """Forecast each series' last snapshot from the earlier ones (series of 3+ snapshots).

    The forecast extends the last observed growth rate (never negative) over
    the time to the forecast capture, damped by a factor learnt on the earlier
    steps of all series (0 repeats the previous value).
    """
    series = _series(entries).cache()
    alpha = choose_damping(series)
    last = series.where((F.col("n") == F.col("count")) & (F.col("count") >= 3))
    return last.select(
        "region", "video_id", "captured_at", F.col("views").alias("actual_views"), _predict(F.lit(alpha)).cast("double").alias("predicted_views")
    )
