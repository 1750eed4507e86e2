"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodian.session import stored

__all__ = ["corpus_table", "stored"]


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` below `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
