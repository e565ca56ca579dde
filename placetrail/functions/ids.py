"""Stable generated ids: a hash of a natural key, equal on every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(kind: str, *parts: Column) -> Column:
    """Hex id from a kind tag and the natural key's parts."""
    return F.md5(F.concat_ws(":", F.lit(kind), *[p.cast("string") for p in parts]))


def place_id(lat: Column, lng: Column) -> Column:
    """Equal for points that round to the same whole microdegrees, distinct otherwise."""
    return stable_id("place", F.round(lat * 1e6).cast("bigint"), F.round(lng * 1e6).cast("bigint"))


def keyword_id(keyword: Column) -> Column:
    return stable_id("keyword", keyword)
