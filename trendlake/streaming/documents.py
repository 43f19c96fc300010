"""Converting category documents as they arrive (a file stream of documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.operators.dimension import convert_documents
from trendlake.streaming.common import with_trigger


def start_convert_stream(
    docs: DataFrame, output: str, rejects: str, checkpoint: str, trigger: str = "available"
) -> StreamingQuery:
    """Flatten each arriving document's items into a Parquet dataset; name rejected documents.

    Each micro-batch validates its documents, appends the flattened items of
    valid ones under ``batch_id=<n>`` and the status of invalid ones to
    ``rejects``. Replaying a micro-batch rewrites only its own partition.
    Leaves are stored as variants, since a field's JSON type can differ between
    documents; column sets may differ between batches, so read with schema
    merging and ``variant_get``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        status, flat = convert_documents(batch, sep="_", as_variant=True)
        for df, path in [(flat, output), (status.where(F.col("status") != "ok"), rejects)]:
            (
                df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

    writer = docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return with_trigger(writer, trigger).start()
