"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from trendlake.functions.casts import (
    capture_time_from_batch,
    to_flag,
    to_utc_instant,
    to_whole_number,
    trending_day,
)
from trendlake.functions.urls import decode_object_key

__all__ = [
    "capture_time_from_batch",
    "decode_object_key",
    "to_flag",
    "to_utc_instant",
    "to_whole_number",
    "trending_day",
]
