"""Tag and approximate-aggregate jobs over the landing entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import tags
from trendlake.operators.entries import cast_landing_values
from trendlake.plans.reference_sql_parts import CAPTURED_AT
from trendlake.sources.tables import Tables


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most used tags per region over distinct videos (case and outer spaces ignored)."""
    return tags.tag_frequency(Tables(spark, tables_dir).landing_rows)


def tag_cooccurrence(spark: SparkSession, tables_dir: str, min_videos: int = 5) -> DataFrame:
    """Pairs of tags labelling the same videos."""
    return tags.tag_cooccurrence(Tables(spark, tables_dir).landing_rows, min_videos)


def rising_tags(spark: SparkSession, tables_dir: str, min_videos: int = 3) -> DataFrame:
    """Emerging topics: tags whose share of a region's entries at least doubled since the month before."""
    return tags.rising_tags(cast_landing_values(Tables(spark, tables_dir).landing_rows), min_videos)


def heavy_hitter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags on at least 1% of a region's entries, with bounded count error."""
    return tags.heavy_hitter_tags(Tables(spark, tables_dir).landing_rows)


def approx_distinct_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct charting videos per region and month."""
    return tags.approx_distinct_videos(cast_landing_values(Tables(spark, tables_dir).landing_rows))


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate view percentiles per category."""
    return tags.approx_view_quantiles(cast_landing_values(Tables(spark, tables_dir).landing_rows))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_TAGS = """t AS (
  SELECT region, video_id, list_distinct(list_filter(
           list_transform(string_split(tags, '|'), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), lambda x: x <> '')) AS ts
  FROM landing_rows WHERE tags IS NOT NULL AND tags <> '[none]'
),
et AS (SELECT region, video_id, unnest(ts) AS tag FROM t)"""

TAG_FREQUENCY_SQL = f"""WITH {_TAGS}
SELECT region, tag, count(DISTINCT video_id) AS videos, count(*) AS entries FROM et GROUP BY region, tag"""

TAG_COOCCURRENCE_SQL = f"""WITH {_TAGS},
vt AS (SELECT DISTINCT video_id, tag FROM et)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos
FROM vt a JOIN vt b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 5"""

# Exact counts: the bounded estimate must contain every tag at or above 1% of a
# region's entries (the test also checks the estimate's error bound).
HEAVY_HITTER_TAGS_EXACT_SQL = f"""WITH {_TAGS},
n AS (SELECT region, count(*) AS n FROM landing_rows GROUP BY region)
SELECT et.region, tag, count(*) AS entries, any_value(n.n) AS n FROM et JOIN n ON n.region = et.region GROUP BY ALL"""

RISING_TAGS_SQL = f"""WITH e AS (
  SELECT region, video_id, date_trunc('month', timezone('UTC', {CAPTURED_AT})) AS m,
         CASE WHEN tags IS NULL OR tags = '[none]' THEN [] ELSE list_distinct(list_filter(
           list_transform(string_split(tags, '|'), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), lambda x: x <> '')) END AS ts
  FROM landing_rows
),
sizes AS (SELECT region, m, count(*) AS n FROM e WHERE m IS NOT NULL GROUP BY ALL),
c AS (SELECT region, m, tag, count(*) AS entries, count(DISTINCT video_id) AS videos FROM (SELECT region, m, video_id, unnest(ts) AS tag FROM e) GROUP BY ALL)
SELECT c.region, strftime(c.m, '%Y-%m') AS month, c.tag, c.entries, c.videos, c.entries / s.n AS share, coalesce(pc.entries / ps.n, 0) AS previous_share
FROM c JOIN sizes s ON s.region = c.region AND s.m = c.m
JOIN sizes ps ON ps.region = c.region AND ps.m = c.m - INTERVAL 1 MONTH
LEFT JOIN c pc ON pc.region = c.region AND pc.tag = c.tag AND pc.m = ps.m
WHERE c.videos >= 3 AND c.entries / s.n >= 2 * coalesce(pc.entries / ps.n, 0)"""
