"""Declared schemas of the chart data.

Stored tables (one Parquet dataset each, named after the table):
    chart_pages     one stored chart response per row (raw JSON body)
    landing_rows    landed CSV chart entries, all text, plus region/source_file/landed_at
    category_docs   category dimension documents (raw JSON body)
    arrival_events  storage notifications for new files (raw JSON body)
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 landing columns in landing (CSV header) order.
LANDING_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
]

# Cleansed columns typed as whole numbers and as flags.
LONG_COLUMNS = ["category_id", "views", "likes", "dislikes", "comment_count"]
FLAG_COLUMNS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]

# Extracted (first-stage) column order of the extractor's quoted lines.
EXTRACTED_LINE_ORDER = [
    "video_id",
    "title",
    "publish_time",
    "channel_id",
    "channel_title",
    "category_id",
    "trending_date",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "description",
]

LANDING_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDING_COLUMNS])


def _cleansed_type(name: str) -> T.DataType:
    if name in LONG_COLUMNS:
        return T.LongType()
    if name in FLAG_COLUMNS:
        return T.BooleanType()
    return T.StringType()


# The 17-column cleansed table: landing columns typed, then the region partition.
CLEANSED_SCHEMA = T.StructType(
    [T.StructField(c, _cleansed_type(c)) for c in LANDING_COLUMNS] + [T.StructField("region", T.StringType())]
)

CLEANSED_COLUMNS = [f.name for f in CLEANSED_SCHEMA.fields]

# Landing regions the cleanser keeps by default.
DEFAULT_CLEANSED_REGIONS = ("ca", "gb", "us")

_S = T.StringType()

# A chart item as the extractor reads it. Counters are read as text: a JSON
# number arrives as its decimal text. The id keeps its JSON type (variant) so
# that a non-string id can be told apart from a string one.
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.VariantType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("publishedAt", _S),
                    T.StructField("channelId", _S),
                    T.StructField("title", _S),
                    T.StructField("description", _S),
                    T.StructField(
                        "thumbnails",
                        T.StructType(
                            [T.StructField("default", T.StructType([T.StructField("url", _S)]))]
                        ),
                    ),
                    T.StructField("channelTitle", _S),
                    T.StructField("categoryId", _S),
                    T.StructField("tags", T.ArrayType(_S)),
                ]
            ),
        ),
        T.StructField(
            "statistics",
            T.StructType(
                [
                    T.StructField("viewCount", _S),
                    T.StructField("likeCount", _S),
                    T.StructField("dislikeCount", _S),
                    T.StructField("commentCount", _S),
                ]
            ),
        ),
    ]
)

# A chart response body: items plus paging and error fields.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
        T.StructField("nextPageToken", _S),
        T.StructField("error", T.StructType([T.StructField("code", T.VariantType())])),
    ]
)

# A chart response read only for its item ids (for quarantining id-less items).
PAGE_IDS_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.VariantType())]))),
    ]
)

# A chart response read only for its paging structure (no item fields).
PAGE_OUTLINE_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.VariantType())),
        T.StructField("nextPageToken", T.VariantType()),
        T.StructField("error", T.VariantType()),
    ]
)

# Counters kept with their JSON type, for type resolution.
STATISTICS_VARIANT_SCHEMA = T.StructType(
    [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.VariantType()),
                        T.StructField("statistics", T.VariantType()),
                    ]
                )
            ),
        ),
    ]
)

# A category document: items kept whole (variant) for generic flattening.
CATEGORY_DOC_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.VariantType())),
    ]
)

# A storage notification body.
NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventTime", _S),
                        T.StructField("eventName", _S),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField("bucket", T.StructType([T.StructField("name", _S)])),
                                    T.StructField("object", T.StructType([T.StructField("key", _S)])),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)
