"""Chart analytics jobs over typed entries (every landing row, typed, with capture time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import chart_history as hist
from trendlake.operators import chart_rankings as rank
from trendlake.operators.dimension import category_dimension
from trendlake.operators.entries import SNAPSHOT_COLUMNS, latest_snapshot
from trendlake.operators.entries import cast_landing_values as typed_entries
from trendlake.plans.reference_sql_parts import DIMENSION_CTE, ENTRIES_CTE
from trendlake.sources.tables import Tables


def entries_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_entries(Tables(spark, tables_dir).landing_rows)


def cast_landing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing entry of every region, typed, with batch and parsed times."""
    return entries_of(spark, tables_dir)


def dedupe_chart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snapshot per (batch, video_id)."""
    return hist.dedupe_chart_entries(entries_of(spark, tables_dir))


def video_chart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's presence on each region's chart."""
    return hist.video_chart_history(entries_of(spark, tables_dir))


def video_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of a video on a region's chart and its comebacks."""
    return hist.video_streaks(entries_of(spark, tables_dir))


def new_and_dropped_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart churn per capture: new and dropped videos."""
    return hist.new_and_dropped_entries(entries_of(spark, tables_dir))


def view_growth_between_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View gain since the previous snapshot in the same region."""
    return hist.view_growth_between_captures(entries_of(spark, tables_dir))


def rolling_view_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views smoothed over the last three snapshots."""
    return hist.rolling_view_average(entries_of(spark, tables_dir))


def latest_video_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video's most recent snapshot anywhere."""
    return latest_snapshot(entries_of(spark, tables_dir)).select(*SNAPSHOT_COLUMNS)


def daily_view_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views at every midnight between its first and last snapshot, filled in between captures."""
    return hist.daily_views(entries_of(spark, tables_dir))


def publish_to_trend_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from publishing to first reaching each region's chart."""
    return hist.publish_to_trend_lag(entries_of(spark, tables_dir))


def region_capture_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each region's chart was captured."""
    return hist.region_capture_cadence(entries_of(spark, tables_dir))


def channel_first_appearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each channel first charted, and its reach."""
    return rank.channel_first_appearance(entries_of(spark, tables_dir))


def cross_region_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each video charted."""
    return rank.cross_region_reach(entries_of(spark, tables_dir))


def region_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos in common between each pair of regions."""
    return rank.region_overlap(entries_of(spark, tables_dir))


def channel_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Leading channels per region by entries, ties included."""
    return rank.channel_leaderboard(entries_of(spark, tables_dir), k)


def top_videos_per_region_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten most-viewed videos per region and month."""
    return rank.top_videos_per_region_month(entries_of(spark, tables_dir), k)


def category_rank_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked within each region by distinct videos."""
    tables = Tables(spark, tables_dir)
    return rank.category_rank_per_region(typed_entries(tables.landing_rows), category_dimension(tables.category_docs))


def uncategorized_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose category has no dimension row."""
    tables = Tables(spark, tables_dir)
    return rank.uncategorized_entries(typed_entries(tables.landing_rows), category_dimension(tables.category_docs))


def region_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and views per region and category, per region and overall."""
    return rank.region_category_rollup(entries_of(spark, tables_dir))


def engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and comments per view at each video's latest snapshot."""
    return rank.engagement_rates(latest_snapshot(entries_of(spark, tables_dir)))


def disabled_features_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of entries with ratings or comments disabled, per region."""
    return rank.disabled_features_share(entries_of(spark, tables_dir))


def monthly_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's monthly share of a region's entries."""
    return rank.monthly_category_share(entries_of(spark, tables_dir))


def publish_hour_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos by weekday and hour of publishing (UTC)."""
    return rank.publish_hour_distribution(entries_of(spark, tables_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_W = f"WITH {ENTRIES_CTE}"
_SNAPSHOTS = """snaps AS (
  SELECT batch, video_id, max(region) AS region, max(captured_at) AS captured_at, count(*) AS copies,
         max(views) AS views, max(likes) AS likes, max(comment_count) AS comment_count
  FROM entries GROUP BY batch, video_id
)"""
_BATCH_SEQ = """batches AS (
  SELECT region, batch, max(captured_at) AS captured_at FROM entries GROUP BY region, batch
),
seqs AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY captured_at ASC NULLS FIRST, batch) AS seq,
         count(*) OVER (PARTITION BY region) AS last_seq
  FROM batches
),
presence AS (
  SELECT DISTINCT e.region, e.video_id, s.seq, s.last_seq FROM entries e JOIN seqs s ON e.region = s.region AND e.batch = s.batch
)"""
_LATEST = """per_batch AS (
  SELECT video_id, batch, max(region) AS region, max(captured_at) AS captured_at, max(title) AS title,
         max(channel_title) AS channel_title, max(category_id) AS category_id, max(views) AS views,
         max(likes) AS likes, max(dislikes) AS dislikes, max(comment_count) AS comment_count
  FROM entries GROUP BY video_id, batch
),
latest AS (
  SELECT video_id, region, batch, captured_at, title, channel_title, category_id, views, likes, dislikes, comment_count
  FROM per_batch
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY captured_at DESC NULLS LAST, region DESC, batch DESC) = 1
)"""
_HOURS = "(epoch_us({a}) - epoch_us({b})) / 3600000000.0"

CAST_LANDING_VALUES_SQL = f"{_W} SELECT * FROM entries"

DEDUPE_CHART_ENTRIES_SQL = f"{_W}, {_SNAPSHOTS} SELECT batch, video_id, region, captured_at, copies, views, likes, comment_count FROM snaps"

VIDEO_CHART_HISTORY_SQL = f"""{_W}
SELECT region, video_id, min(captured_at) AS first_capture, max(captured_at) AS last_capture,
       count(DISTINCT batch) AS batches, count(*) AS entries, max(views) AS peak_views
FROM entries GROUP BY region, video_id"""

VIDEO_STREAKS_SQL = f"""{_W}, {_BATCH_SEQ},
islands AS (
  SELECT region, video_id, seq, last_seq, seq - row_number() OVER (PARTITION BY region, video_id ORDER BY seq) AS island
  FROM presence
),
streaks AS (
  SELECT region, video_id, island, count(*) AS length, bool_or(seq = last_seq) AS on_latest FROM islands GROUP BY ALL
)
SELECT region, video_id, count(*) AS streaks, max(length) AS longest, count(*) - 1 AS reentries, bool_or(on_latest) AS on_latest
FROM streaks GROUP BY region, video_id"""

NEW_AND_DROPPED_ENTRIES_SQL = f"""{_W}, {_BATCH_SEQ}
SELECT s.region, s.batch, s.captured_at,
  (SELECT count(*) FROM presence p WHERE p.region = s.region AND p.seq = s.seq) AS videos,
  (SELECT count(*) FROM presence p WHERE p.region = s.region AND p.seq = s.seq
     AND NOT EXISTS (SELECT 1 FROM presence q WHERE q.region = p.region AND q.video_id = p.video_id AND q.seq = s.seq - 1)) AS new_videos,
  (SELECT count(*) FROM presence p WHERE p.region = s.region AND p.seq = s.seq - 1
     AND NOT EXISTS (SELECT 1 FROM presence q WHERE q.region = p.region AND q.video_id = p.video_id AND q.seq = s.seq)) AS dropped_videos
FROM seqs s"""

VIEW_GROWTH_BETWEEN_CAPTURES_SQL = f"""{_W}, {_SNAPSHOTS},
w AS (
  SELECT region, video_id, batch, captured_at, views,
         lag(views) OVER o AS prev_views, lag(captured_at) OVER o AS prev_time
  FROM snaps WINDOW o AS (PARTITION BY region, video_id ORDER BY captured_at ASC NULLS FIRST, batch)
)
SELECT region, video_id, batch, captured_at, views, prev_views, views - prev_views AS view_gain,
       {_HOURS.format(a="captured_at", b="prev_time")} AS hours_between
FROM w"""

ROLLING_VIEW_AVERAGE_SQL = f"""{_W}, {_SNAPSHOTS}
SELECT region, video_id, batch, captured_at,
       avg(views) OVER o AS avg_views_3, (count(*) OVER o)::INT AS snapshots_in_window
FROM snaps WINDOW o AS (PARTITION BY region, video_id ORDER BY captured_at ASC NULLS FIRST, batch ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

LATEST_VIDEO_SNAPSHOT_SQL = f"{_W}, {_LATEST} SELECT * FROM latest"

PUBLISH_TO_TREND_LAG_SQL = f"""{_W},
f AS (SELECT region, video_id, min(captured_at) AS first_capture, min(published_at) AS published_at FROM entries GROUP BY ALL)
SELECT region, video_id, first_capture, published_at, {_HOURS.format(a="first_capture", b="published_at")} AS lag_hours FROM f"""

REGION_CAPTURE_CADENCE_SQL = f"""{_W},
b AS (SELECT region, batch, max(captured_at) AS captured_at FROM entries GROUP BY region, batch),
g AS (
  SELECT region, captured_at,
         {_HOURS.format(a="captured_at", b="lag(captured_at) OVER (PARTITION BY region ORDER BY captured_at ASC NULLS FIRST, batch)")} AS gap
  FROM b
)
SELECT region, count(*) AS batches, avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours,
       min(captured_at) AS first_capture, max(captured_at) AS last_capture
FROM g GROUP BY region"""

CHANNEL_FIRST_APPEARANCE_SQL = f"""{_W}
SELECT channel_title, min(captured_at) AS first_capture,
       min(region) FILTER (WHERE captured_at = (SELECT min(captured_at) FROM entries e2 WHERE e2.channel_title = entries.channel_title)) AS first_region,
       count(DISTINCT video_id) AS videos, count(DISTINCT region) AS regions, count(*) AS entries
FROM entries WHERE channel_title IS NOT NULL GROUP BY channel_title"""

CROSS_REGION_REACH_SQL = f"""{_W}
SELECT video_id, count(DISTINCT region) AS regions, list_sort(list_distinct(list(region))) AS region_list,
       count(DISTINCT batch) AS batches, min(captured_at) AS first_capture
FROM entries GROUP BY video_id"""

REGION_OVERLAP_SQL = f"""{_W},
v AS (SELECT DISTINCT region, video_id FROM entries),
r AS (SELECT region, count(*) AS n FROM v GROUP BY region),
s AS (
  SELECT x.region AS region_a, y.region AS region_b, count(*) AS shared
  FROM v x JOIN v y ON x.video_id = y.video_id AND x.region < y.region GROUP BY ALL
)
SELECT a.region AS region_a, b.region AS region_b, coalesce(s.shared, 0) AS shared_videos,
       a.n + b.n - coalesce(s.shared, 0) AS union_videos,
       coalesce(s.shared, 0) / (a.n + b.n - coalesce(s.shared, 0)) AS jaccard
FROM r a JOIN r b ON a.region < b.region
LEFT JOIN s ON s.region_a = a.region AND s.region_b = b.region"""

CHANNEL_LEADERBOARD_SQL = f"""{_W},
c AS (
  SELECT region, channel_title, count(*) AS entries, count(DISTINCT video_id) AS videos
  FROM entries WHERE channel_title IS NOT NULL GROUP BY region, channel_title
)
SELECT * FROM (
  SELECT *, (dense_rank() OVER (PARTITION BY region ORDER BY entries DESC))::INT AS rank FROM c
) WHERE rank <= 10"""

TOP_VIDEOS_PER_REGION_MONTH_SQL = f"""{_W},
p AS (
  SELECT region, strftime(timezone('UTC', captured_at), '%Y-%m') AS month, video_id, max(views) AS peak_views
  FROM entries WHERE views IS NOT NULL GROUP BY ALL
)
SELECT region, month, position, video_id, peak_views FROM (
  SELECT *, (row_number() OVER (PARTITION BY region, month ORDER BY peak_views DESC, video_id))::INT AS position FROM p
) WHERE position <= 10"""

CATEGORY_RANK_PER_REGION_SQL = f"""{_W}, {DIMENSION_CTE},
c AS (
  SELECT e.region, e.category_id, d.category_title, count(DISTINCT video_id) AS videos, count(*) AS entries
  FROM entries e JOIN dimension d ON e.region = d.region AND e.category_id = d.category_id GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY region ORDER BY videos DESC))::INT AS rank FROM c"""

UNCATEGORIZED_ENTRIES_SQL = f"""{_W}, {DIMENSION_CTE}
SELECT region, category_id, count(*) AS entries, count(DISTINCT video_id) AS videos
FROM entries e
WHERE category_id IS NULL OR NOT EXISTS (SELECT 1 FROM dimension d WHERE d.region = e.region AND d.category_id = e.category_id)
GROUP BY region, category_id"""

REGION_CATEGORY_ROLLUP_SQL = f"""{_W}
SELECT 'region_category' AS level, region, category_id, count(*) AS entries, sum(views)::BIGINT AS views FROM entries GROUP BY region, category_id
UNION ALL
SELECT 'region', region, NULL, count(*), sum(views)::BIGINT FROM entries GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(views)::BIGINT FROM entries"""

ENGAGEMENT_RATES_SQL = f"""{_W}, {_LATEST}
SELECT video_id, views,
       CASE WHEN views <> 0 AND likes IS NOT NULL THEN likes / views END AS like_rate,
       CASE WHEN views <> 0 AND comment_count IS NOT NULL THEN comment_count / views END AS comment_rate
FROM latest"""

DISABLED_FEATURES_SHARE_SQL = f"""{_W}
SELECT region, count(*) AS entries,
       CASE WHEN count(ratings_disabled) > 0 THEN count(*) FILTER (WHERE ratings_disabled) / count(ratings_disabled) END AS ratings_disabled_share,
       CASE WHEN count(comments_disabled) > 0 THEN count(*) FILTER (WHERE comments_disabled) / count(comments_disabled) END AS comments_disabled_share
FROM entries GROUP BY region"""

MONTHLY_CATEGORY_SHARE_SQL = f"""{_W},
c AS (SELECT region, strftime(timezone('UTC', captured_at), '%Y-%m') AS month, category_id, count(*) AS entries FROM entries GROUP BY ALL)
SELECT *, entries / sum(entries) OVER (PARTITION BY region, month) AS share FROM c"""

PUBLISH_HOUR_DISTRIBUTION_SQL = f"""{_W},
p AS (SELECT video_id, min(published_at) AS published_at FROM entries GROUP BY video_id HAVING min(published_at) IS NOT NULL)
SELECT isodow(timezone('UTC', published_at))::INT AS weekday, hour(timezone('UTC', published_at))::INT AS hour, count(*) AS videos
FROM p GROUP BY ALL"""

DAILY_VIEW_SERIES_SQL = f"""WITH {ENTRIES_CTE},
s AS (
  SELECT video_id, timezone('UTC', captured_at) AS t, max(views) AS v FROM entries
  WHERE views > 0 AND captured_at IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT video_id, unnest(generate_series(date_trunc('day', min(t)), max(t), INTERVAL 1 DAY)) AS d, min(t) AS first FROM s GROUP BY video_id
),
sides AS (
  SELECT d.video_id, d.d, max_by(b.t, b.t) AS t0, max_by(b.v, b.t) AS v0 FROM days d JOIN s b ON b.video_id = d.video_id AND b.t <= d.d
  WHERE d.d >= d.first GROUP BY ALL
)
SELECT x.video_id, CAST(d AS DATE) AS day,
       CASE WHEN t0 = d THEN v0 ELSE v0 + (min_by(n.v, n.t) - v0)::DOUBLE * (epoch_us(d) - epoch_us(t0)) / (epoch_us(min(n.t)) - epoch_us(t0)) END::DOUBLE AS views,
       count(*) FILTER (WHERE n.t < d + INTERVAL 1 DAY) AS snapshots
FROM sides x JOIN s n ON n.video_id = x.video_id AND n.t >= d
GROUP BY x.video_id, d, t0, v0"""
