"""Keyed pseudo-random draws.

``draw(tag, key)`` is the integer value of the first 8 hex digits of
md5(tag || '|' || key).  Unlike ``rand()``, it depends only on the row's key,
so results do not change with partitioning, retries or task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(tag: str | Column, key: Column) -> Column:
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    text = F.concat(tag_col, F.lit("|"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pct(tag: str | Column, key: Column) -> Column:
    """A keyed draw in 0..99."""
    return draw(tag, key) % 100
