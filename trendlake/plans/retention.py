"""Retention jobs: deleting what may not be kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.cleanse import cleanse
from trendlake.operators.removals import removed_videos
from trendlake.plans.reference_sql_parts import CAPTURED_AT, CLEANSED_CTE
from trendlake.session import work_dir
from trendlake.sinks.deletion import delete_videos, read_by_id, write_by_id
from trendlake.sources.tables import Tables


def purge_removed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleansed table, delete the videos removed from the platform since, and read it back."""
    tables = Tables(spark, tables_dir)
    out = work_dir(spark, "purge")
    write_by_id(cleanse(tables.landing_rows), f"{out}/cleansed")
    delete_videos(spark, f"{out}/cleansed", removed_videos(tables.chart_pages, tables.landing_rows), f"{out}/deletions", "removed-videos")
    return read_by_id(spark, f"{out}/cleansed")


PURGE_REMOVED_VIDEOS_SQL = f"""WITH {CLEANSED_CTE},
listed AS (
  SELECT captured_at, unnest(json_extract(body, '$.items[*]')) AS item FROM chart_pages
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
seen AS (
  SELECT json_extract_string(item, '$.id') AS video_id, captured_at, coalesce(json_type(item, '$.statistics') <> 'NULL', false) AS alive
  FROM listed WHERE json_type(item, '$.id') = 'VARCHAR'
  UNION ALL SELECT video_id, {CAPTURED_AT}, true FROM landing_rows
),
removed AS (
  SELECT video_id FROM (SELECT *, max(captured_at) OVER (PARTITION BY video_id) AS last FROM seen)
  WHERE captured_at = last GROUP BY video_id HAVING NOT bool_or(alive)
)
SELECT * FROM cleansed WHERE video_id NOT IN (SELECT video_id FROM removed)"""
