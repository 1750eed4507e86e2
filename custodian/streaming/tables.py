"""Parquet tables that micro-batches add to or merge into.

A batch writes its own ``batch_id`` partition and Spark's dynamic overwrite replaces
that partition when the batch is run again, so no row counts twice.  Tables with one
row per key are hashed into buckets, of which a merge rewrites only the touched ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.streaming.sources import path_exists

BATCH, BUCKET = "batch_id", "bucket"


def _overwrite_partitions(rows: DataFrame, path: str, column: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _read(spark: SparkSession, path: str, schema: T.StructType, partition: T.StructField) -> DataFrame:
    full = T.StructType([*schema.fields, partition])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch, in place of what an earlier attempt at it wrote."""
    _overwrite_partitions(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path, BATCH)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches and their ``batch_id``; none before the first batch."""
    return _read(spark, path, schema, T.StructField(BATCH, T.LongType()))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_rows(spark: SparkSession, path: str, schema: T.StructType, key: str, touched: DataFrame,
               fresh: DataFrame, buckets: int = 64) -> None:
    """Replace the rows of all ``touched`` keys by ``fresh``, which may lack some of them.

    A table keeps the number of buckets it began with.  A run that was stopped
    between two buckets is made good by running it again.
    """
    touched = touched.select(key).distinct().checkpoint()
    hit = [r[0] for r in touched.select(_bucket(key, buckets)).distinct().collect()]
    if not hit:
        return
    kept = (_read(spark, path, schema, T.StructField(BUCKET, T.IntegerType()))
            .filter(F.col(BUCKET).isin(hit)).join(touched, key, "left_anti").drop(BUCKET))
    rows = kept.unionByName(fresh.select(*schema.names)).withColumn(BUCKET, _bucket(key, buckets))
    # A row without a key in every touched bucket: one that has lost all its rows is overwritten too.
    marks = spark.createDataFrame([(b,) for b in hit], f"{BUCKET} int")
    marks = marks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields], BUCKET)
    _overwrite_partitions(rows.filter(F.col(key).isNotNull()).unionByName(marks).repartition(BUCKET), path, BUCKET)


def read_merged(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    rows = _read(spark, path, schema, T.StructField(BUCKET, T.IntegerType()))
    return rows.filter(F.col(key).isNotNull()).select(*schema.names)
