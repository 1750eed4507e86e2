"""Counts, bag unions, keyed sampling, hash buckets and ordered limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions import draw


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named input with its row count, as one DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int | str) -> DataFrame:
    """Seeded Bernoulli sample decided per key, so partitioning cannot change it."""
    threshold = int(fraction * (1 << 32))
    return df.filter(draw(f"sample|{seed}", F.col(key)) < F.lit(threshold))


def hash_bucket(df: DataFrame, key: str, n: int, column: str = "bucket") -> DataFrame:
    """Assign each key to one of n buckets (never negative)."""
    return df.withColumn(column, F.pmod(F.hash(F.col(key)), F.lit(n)))


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """At most n rows; with an order the result is repeatable (a top-n)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
