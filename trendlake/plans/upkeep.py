"""Jobs that keep stored results current as data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.reference_sql_parts import DIMENSION_CTE, TYPED_LANDING
from trendlake.schemas import DEFAULT_CLEANSED_REGIONS
from trendlake.session import work_dir
from trendlake.sinks.summary_store import read_summary_changes, update_summary
from trendlake.sources.tables import Tables


def category_summary_changes(spark: SparkSession, tables_dir: str, updates: int = 4) -> DataFrame:
    """Keep the dashboard summary current over ``updates`` successive cut-off times, and list every change of its totals."""
    tables = Tables(spark, tables_dir)
    landing = tables.landing_rows.where(F.col("region").isin(list(DEFAULT_CLEANSED_REGIONS)))
    store = f"{work_dir(spark, 'summary')}/store"
    times = tables.landing_rows.select("landed_at").union(tables.category_docs.select("written_at"))
    first, last = times.agg(F.min("landed_at"), F.max("landed_at")).first()
    if last is not None:
        for i in range(1, updates + 1):
            update_summary(landing, tables.category_docs, store, last if i == updates else first + (last - first) / updates * i)
    return read_summary_changes(spark, store)


# ------------------------------------------------------------------ reference SQL (DuckDB)

# The whole summary at each time of change, compared with the one before.
CATEGORY_SUMMARY_CHANGES_SQL = f"""WITH {DIMENSION_CTE},
cleansed AS (SELECT {TYPED_LANDING}, region, landed_at FROM landing_rows WHERE region IN ('ca', 'gb', 'us')),
times AS (SELECT landed_at AS t FROM landing_rows UNION SELECT written_at FROM category_docs),
titles AS (
  SELECT t, region, category_id, category_title FROM times JOIN dim_items ON written_at <= t WHERE category_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, region, category_id ORDER BY written_at DESC, doc_path DESC, item_index) = 1
),
summary AS (
  SELECT t, c.region, category_title, count(*) AS entries, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes, count(DISTINCT video_id) AS videos
  FROM titles d JOIN cleansed c ON c.region = d.region AND c.category_id = d.category_id AND c.landed_at <= t GROUP BY ALL
),
at_all_times AS (
  SELECT times.t AS changed_at, k.region, k.category_title, coalesce(entries, 0) AS entries, views, likes, coalesce(videos, 0) AS videos
  FROM times CROSS JOIN (SELECT DISTINCT region, category_title FROM summary) k
  LEFT JOIN summary s ON s.t = times.t AND s.region = k.region AND s.category_title IS NOT DISTINCT FROM k.category_title
)
SELECT * FROM at_all_times
WINDOW w AS (PARTITION BY region, category_title ORDER BY changed_at)
QUALIFY entries <> lag(entries, 1, 0) OVER w OR videos <> lag(videos, 1, 0) OVER w
     OR views IS DISTINCT FROM lag(views) OVER w OR likes IS DISTINCT FROM lag(likes) OVER w"""
