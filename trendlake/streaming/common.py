"""Stream sources and triggers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trendlake.session import ensure_utc


def file_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, oldest first, with a declared schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """'available' processes everything available then stops; otherwise a processing-time interval."""
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)
