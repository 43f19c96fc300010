"""trendlake: regional video-chart snapshots on Spark.

The package turns stored chart responses into landing CSV entries, types them
into a region-partitioned cleansed table, flattens category documents into a
dimension, joins both into a curated table, and runs chart analytics, data
quality reports and incremental (streaming) jobs over the results.

Layout:
    functions/  Column -> Column expressions (text cleaning, strict casts, URL keys)
    sources/    readers for the stored tables, landing CSV and the catalog
    sinks/      writers for landing CSV, partitioned Parquet and warehouse tables
    operators/  DataFrame -> DataFrame building blocks
    plans/      the jobs: each reads a tables folder and returns a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
