"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The reference queries state each job's result directly over the stored tables
(registered as views under their names) in DuckDB's dialect. They are an
independent statement of the rules, not the way the jobs compute.
"""

from __future__ import annotations

from trendlake.schemas import FLAG_COLUMNS, LANDING_COLUMNS, LONG_COLUMNS


def whole_number(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"


def flag(x: str) -> str:
    return f"CASE lower(trim({x})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def typed_column(c: str) -> str:
    if c in LONG_COLUMNS:
        return f"{whole_number(c)} AS {c}"
    if c in FLAG_COLUMNS:
        return f"{flag(c)} AS {c}"
    return c


TYPED_LANDING = ", ".join(typed_column(c) for c in LANDING_COLUMNS)

CAPTURED_AT = (
    "CASE WHEN regexp_matches(source_file, '([0-9]{12})_[^/]*$') THEN "
    "TRY_CAST(strptime(regexp_extract(source_file, '([0-9]{12})_[^/]*$', 1) || '+0000', '%y%m%d%H%M%S%z') AS TIMESTAMPTZ) END"
)

TRENDING_DAY = (
    "CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}') THEN "
    "TRY_CAST(try_strptime(trending_date, '%y.%d.%m') AS DATE) END"
)

PUBLISHED_AT = (
    "CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z') "
    "THEN TRY_CAST(publish_time AS TIMESTAMPTZ) END"
)

# Every landing row typed, with batch, capture time, trending day and publish time.
ENTRIES_CTE = f"""entries AS (
  SELECT {TYPED_LANDING}, region, source_file AS batch,
         {CAPTURED_AT} AS captured_at,
         {TRENDING_DAY} AS trending_day,
         {PUBLISHED_AT} AS published_at
  FROM landing_rows
)"""

CLEANSED_CTE = f"""cleansed AS (
  SELECT {TYPED_LANDING}, region FROM landing_rows WHERE region IN ('ca', 'gb', 'us')
)"""

# Category documents: valid object bodies with an items array and no flattening collision.
DIMENSION_CTE = """doc_ok AS (
  SELECT doc_path, lower(region) AS region, written_at, body FROM category_docs
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
doc_items AS (
  SELECT doc_path, region, written_at, unnest(json_extract(body, '$.items[*]')) AS item,
         unnest(range(json_array_length(body, '$.items')::BIGINT)) AS item_index
  FROM doc_ok
),
colliding AS (
  SELECT DISTINCT doc_path FROM doc_items
  WHERE json_extract(item, '$."snippet.title"') IS NOT NULL AND json_extract(item, '$.snippet.title') IS NOT NULL
),
dim_items AS (
  SELECT region, doc_path, written_at, item_index,
         CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.id')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(item, '$.id')) AS BIGINT) END AS category_id,
         json_extract_string(item, '$.snippet.title') AS category_title,
         TRY_CAST(json_extract_string(item, '$.snippet.assignable') AS BOOLEAN) AS assignable
  FROM doc_items WHERE doc_path NOT IN (SELECT doc_path FROM colliding)
),
dimension AS (
  SELECT region, category_id, category_title, assignable, doc_path FROM dim_items
  WHERE category_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region, category_id ORDER BY written_at DESC, doc_path DESC, item_index) = 1
)"""


def clean(x: str) -> str:
    """Delete line feeds and double quotes."""
    return f"replace(replace({x}, chr(10), ''), '\"', '')"


# Items of the kept chart pages (copies once, no rate-limited runs) that land.
LANDED_ITEMS_CTE = """kept_pages AS (
  SELECT * FROM chart_pages
  WHERE run_id NOT IN (SELECT run_id FROM chart_pages WHERE http_status = 429)
  QUALIFY row_number() OVER (PARTITION BY run_id, page_token ORDER BY page_path) = 1
),
valid_pages AS (
  SELECT * FROM kept_pages
  WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
page_items AS (
  SELECT page_path, run_id, region, captured_at, unnest(json_extract(body, '$.items[*]')) AS item,
         unnest(range(json_array_length(body, '$.items')::BIGINT)) AS item_index
  FROM valid_pages
),
landed_items AS (
  SELECT * FROM page_items
  WHERE json_type(item, '$.id') = 'VARCHAR' AND json_type(item, '$.statistics') = 'OBJECT'
)"""


def _text(path: str) -> str:
    return clean(f"coalesce(json_extract_string(item, '{path}'), '')")


_BOTH = "(json_extract_string(item, '$.statistics.likeCount') IS NOT NULL AND json_extract_string(item, '$.statistics.dislikeCount') IS NOT NULL)"

LANDING_VALUES = {
    "video_id": clean("json_extract_string(item, '$.id')"),
    "trending_date": "strftime(timezone('UTC', captured_at), '%y.%d.%m')",
    "title": _text("$.snippet.title"),
    "channel_title": _text("$.snippet.channelTitle"),
    "category_id": _text("$.snippet.categoryId"),
    "publish_time": _text("$.snippet.publishedAt"),
    "tags": clean(
        "CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY' "
        "THEN array_to_string(json_extract_string(item, '$.snippet.tags[*]'), '|') ELSE '[none]' END"
    ),
    "views": clean("coalesce(json_extract_string(item, '$.statistics.viewCount'), '0')"),
    "likes": clean(f"CASE WHEN {_BOTH} THEN json_extract_string(item, '$.statistics.likeCount') ELSE '0' END"),
    "dislikes": clean(f"CASE WHEN {_BOTH} THEN json_extract_string(item, '$.statistics.dislikeCount') ELSE '0' END"),
    "comment_count": clean("coalesce(json_extract_string(item, '$.statistics.commentCount'), '0')"),
    "thumbnail_link": _text("$.snippet.thumbnails.default.url"),
    "comments_disabled": "CASE WHEN json_extract_string(item, '$.statistics.commentCount') IS NULL THEN 'True' ELSE 'False' END",
    "ratings_disabled": f"CASE WHEN {_BOTH} THEN 'False' ELSE 'True' END",
    "video_error_or_removed": "''",
    "description": _text("$.snippet.description"),
    "channel_id": _text("$.snippet.channelId"),
}

BATCH = "strftime(timezone('UTC', captured_at), '%y%m%d%H%M%S') || '_' || upper(region) || '_videos.csv'"

EXTRACTED_CTE = (
    LANDED_ITEMS_CTE
    + """,
extracted AS (
  SELECT run_id, captured_at, page_path, item_index, """
    + ", ".join(f"{v} AS {k}" for k, v in LANDING_VALUES.items())
    + f""", lower(region) AS region, {BATCH} AS batch
  FROM landed_items
)"""
)
