"""Writers: landing CSV, partitioned Parquet datasets and warehouse tables."""
