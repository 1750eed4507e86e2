"""File scans of landing folders: JSON lines, CSV with header, Parquet.

Folder names such as ``dt=2025-01-20`` or ``invoice_date=2025-01-20`` become
columns by partition discovery, also through the extra ``<name>.jsonl/``
folder level of the support feed when a glob and ``basePath`` are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header; every column is text unless a schema is given."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_partitioned(spark: SparkSession, path: str, fmt: str,
                     schema: T.StructType | None = None) -> DataFrame:
    """A partitioned folder tree; folder ``key=value`` levels become columns."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_glob(spark: SparkSession, pattern: str, fmt: str, base_path: str,
              schema: T.StructType | None = None) -> DataFrame:
    """Wildcard paths one or more levels deep, keeping partition columns."""
    reader = spark.read.format(fmt).option("basePath", base_path)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(pattern)
