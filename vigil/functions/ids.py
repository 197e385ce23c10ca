"""Stable short identifiers, so replays and restarts emit the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_md5(text: Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text."""
    return F.substring(F.md5(text), 1, 8)


def joined_id(*parts: Column) -> Column:
    """Short id of parts joined by ``|``."""
    return short_md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
