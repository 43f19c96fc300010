"""Decoding of object keys sent in storage notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-hex-digit escape.
LONE_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def decode_object_key(raw_key: Column) -> Column:
    """Form-decode a key: '+' is a space and %XX a byte; bytes are read as UTF-8.

    A '%' without two hex digits after it stays as it is (it is escaped as %25
    before decoding, because url_decode rejects it). Invalid UTF-8 byte
    sequences decode to U+FFFD.
    """
    return F.url_decode(F.regexp_replace(raw_key, LONE_PERCENT, "%25"))
