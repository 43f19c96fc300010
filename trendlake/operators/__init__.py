"""DataFrame -> DataFrame building blocks of the chart jobs."""
