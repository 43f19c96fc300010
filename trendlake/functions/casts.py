"""Strict typing of landed text.

Landed values are text. Typing never throws: a value that does not spell the
target type becomes NULL, so a bad row cannot fail a job, and the quality jobs
report exactly those values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed, in ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Trending date as two-digit year, day and month: yy.dd.MM.
TRENDING_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"
# ISO 8601 UTC time with an optional fraction of a second.
ISO_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
# The capture stamp inside a batch name: <yyMMddHHmmss>_<REGION>_videos.csv.
BATCH_STAMP = r"([0-9]{12})_[^/]*$"


def to_whole_number(text: Column) -> Column:
    """BIGINT for text spelling a whole number after trimming outer spaces; else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("bigint"))


def to_flag(text: Column) -> Column:
    """true/false for 'true'/'false' in any letter case after trimming; else NULL."""
    word = F.lower(F.trim(text))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def capture_time_from_batch(batch: Column) -> Column:
    """The capture instant encoded in a batch name (yyMMddHHmmss, UTC, years 20yy)."""
    stamp = F.regexp_extract(batch, BATCH_STAMP, 1)
    return F.when(
        stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit("yyMMddHHmmssZ"))
    )


def trending_day(text: Column) -> Column:
    """The date spelt by a yy.dd.MM trending date (year, day, month); NULL if invalid."""
    return F.when(text.rlike(TRENDING_DATE), F.try_to_date(text, "yy.dd.MM"))


def to_utc_instant(text: Column) -> Column:
    """An ISO 8601 UTC time such as 2025-01-02T03:04:05Z or ...05.000Z; NULL if unreadable."""
    return F.when(text.rlike(ISO_UTC_TIME), text.try_cast("timestamp"))


def format_trending_date(captured_at: Column) -> Column:
    """Capture time as yy.dd.MM (year, day, month), the landing trending_date."""
    return F.date_format(captured_at, "yy.dd.MM")


def batch_name(captured_at: Column, region: Column) -> Column:
    """Landing batch file name: <yyMMddHHmmss>_<REGION>_videos.csv."""
    return F.concat(F.date_format(captured_at, "yyMMddHHmmss"), F.lit("_"), F.upper(region), F.lit("_videos.csv"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a fraction (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
