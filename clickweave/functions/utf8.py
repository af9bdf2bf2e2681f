"""Decoding binary payloads as UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Bytes to string; each maximal ill-formed subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))
