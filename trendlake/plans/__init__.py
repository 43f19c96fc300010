"""The jobs. Each takes (spark, tables_dir) and returns its result DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per stored table
(``chart_pages.parquet``, ``landing_rows.parquet``, ``category_docs.parquet``,
``arrival_events.parquet``). Jobs that write (landing CSV, cleansed Parquet,
warehouse tables, stream checkpoints) write below the shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from trendlake.plans import chart_analytics, discovery, monitoring, retention, storage, stored_views, tag_analytics, upkeep

# Every job by name: (spark, tables_dir) -> DataFrame.
JOBS = {
    name: getattr(module, name)
    for module, names in [
        (
            chart_analytics,
            [
                "cast_landing_values",
                "dedupe_chart_entries",
                "video_chart_history",
                "video_streaks",
                "new_and_dropped_entries",
                "view_growth_between_captures",
                "rolling_view_average",
                "latest_video_snapshot",
                "daily_view_series",
                "publish_to_trend_lag",
                "region_capture_cadence",
                "channel_first_appearance",
                "cross_region_reach",
                "region_overlap",
                "channel_leaderboard",
                "top_videos_per_region_month",
                "category_rank_per_region",
                "uncategorized_entries",
                "region_category_rollup",
                "engagement_rates",
                "disabled_features_share",
                "monthly_category_share",
                "publish_hour_distribution",
            ],
        ),
        (
            monitoring,
            [
                "null_field_profile",
                "landing_quality_report",
                "quarantine_bad_counts",
                "duplicate_entries",
                "late_landed_batches",
                "landing_partition_inventory",
                "decode_notifications",
                "notification_rejects",
                "duplicate_notifications",
                "notification_lineage",
            ],
        ),
        (tag_analytics, ["tag_frequency", "tag_cooccurrence", "rising_tags", "heavy_hitter_tags", "approx_distinct_videos", "approx_view_quantiles"]),
        (
            storage,
            [
                "landing_csv_round_trip",
                "backfill_cleansed_window",
                "warehouse_incremental_load",
                "merge_latest_snapshot",
                "discover_landing_schema",
                "adhoc_sql",
            ],
        ),
        (retention, ["purge_removed_videos"]),
        (upkeep, ["category_summary_changes"]),
        (stored_views, ["cluster_entries_for_lookups", "period_reach_from_summaries", "apply_column_mapping"]),
        (discovery, ["related_videos", "near_duplicate_titles", "related_channel_groups", "predict_category_from_text", "forecast_next_capture_views"]),
    ]
    for name in names
}
