"""Partitioned file writers that round-trip exactly.

Each writer replaces only the partitions present in the DataFrame it writes
(dynamic partition overwrite) and the matching reader recovers the partition
column from the ``key=value`` folder names.  Options are chosen so that
leading zeros, decimals, emoji, line breaks and the difference between NULL
and empty text survive a write and read-back:

* JSON: NULL fields are left out, timestamps keep microseconds.
* CSV: RFC 4180 quoting (inner quotes doubled), no trimming, line breaks
  inside quoted fields, and a NULL marker distinct from the empty string.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_NULL = "\\N"

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": CSV_NULL, "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "multiLine": "true",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_WRITERS = 100


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """While it lasts, a writing task keeps one file open for each partition that it meets, up to a hundred.

    Otherwise Spark would hold and sort all rows of a task, to write one partition after the other.
    """
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, MAX_OPEN_WRITERS)  # read whenever a write begins
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def size_output(df: DataFrame, n: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Control the output files: rows gathered by the columns ``by``, or ``n`` files at most.

    Adaptive execution splits a value of ``by`` with many rows over several tasks
    and merges small ones.
    """
    if by:
        return df.hint("rebalance", *by)
    return df.coalesce(n) if n else df


def _writer(df: DataFrame, partition_by: list[str]):
    return (size_output(df, by=partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))


def write_json(df: DataFrame, path: str, partition_by: list[str]) -> None:
    with open_partitions(df.sparkSession):
        _writer(df, partition_by).options(**JSON_OPTIONS).json(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    with open_partitions(df.sparkSession):
        _writer(df, partition_by).options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str]) -> None:
    with open_partitions(df.sparkSession):
        _writer(df, partition_by).parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_landing_files(lines: DataFrame, path: str) -> None:
    """Write landing lines as real files below ``dt=<day>`` folders, in order of ``line_no``.

    Each ``source_file`` gets a folder and so a file of its own; lines keep their bytes.
    """
    (lines.select("dt", F.sha1("source_file").alias("file"), "line_no", "value").repartition("dt", "file")
     .sortWithinPartitions("dt", "file", "line_no").drop("line_no").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("lineSep", "\n").partitionBy("dt", "file").text(path))


def _apart(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """(*by, apart): how many times more often each row is in one of the two, which have the same columns.

    A digest stands for the row, so that tasks hold and shuffle little of it.
    """
    def side(df: DataFrame, sign: int) -> DataFrame:
        row = F.to_json(F.struct(*[df[c] for c in sorted(a.columns)]),
                        {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT})
        return df.select(*by, F.unhex(F.md5(row)).alias("row"), F.lit(sign).alias("sign"))
    return side(a, 1).unionByName(side(b, -1)).groupBy(*by, "row").agg(F.abs(F.sum("sign")).alias("apart"))


def bag_differences(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
    """(by, mismatched): rows in a but not b plus rows in b but not a, counting repeats."""
    return _apart(a, b, [by]).groupBy(by).agg(F.sum("apart").alias("mismatched"))


def bag_difference_count(a: DataFrame, b: DataFrame) -> int:
    """Rows in a but not b plus rows in b but not a, counting repeats."""
    return _apart(a, b, []).agg(F.coalesce(F.sum("apart"), F.lit(0))).first()[0]
