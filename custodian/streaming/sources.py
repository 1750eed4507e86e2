"""Streaming sources over landing tables.

A landing table is a Parquet dataset (a folder, or a single file named
``<feed>_landing.parquet`` inside a landing root).  New landing records arrive
as new Parquet files; Spark's file source tracks which files were read in the
query's checkpoint, so a restart resumes without rereading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.sources.landing import landing_path, landing_schema


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; storage errors are raised, not taken for an absence."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def landing_stream(spark: SparkSession, root: str, feed: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of one feed's landing records."""
    path = landing_path(root, feed)
    reader = spark.readStream.schema(landing_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root)


def text_file_stream(spark: SparkSession, path: str, glob: str | None = None,
                     partition_column: str = "dt",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of real text files (JSON lines or CSV) in dated folders.

    Large files are read in splits by many tasks; ``block`` is the split's first byte, from
    which ``number_lines`` works out line numbers where they are needed.  ``source_file`` is
    the file's path and ``landed_at`` its modification time.  ``glob`` (relative to
    ``path``) reaches files below extra folder levels, such as ``dt=*/*.jsonl/*``.
    """
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField(partition_column, T.DateType())])
    reader = spark.readStream.schema(schema).format("text").option("lineSep", "\n").option("basePath", path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{path.rstrip('/')}/{glob}" if glob else path)
    return files.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.col(partition_column).alias("dt"), F.col("_metadata.file_modification_time").alias("landed_at"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 0 in every file, to a micro-batch of ``text_file_stream``.

    A split's rows follow each other in one task, so only the number of lines per split is
    gathered, not the lines of a file.
    """
    placed = lines.withColumn("__place", F.monotonically_increasing_id())
    splits = placed.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("__place").alias("first"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("source_file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(shifts, ["source_file", "block"]).select(
        "source_file", (F.col("__place") + F.col("shift")).alias("line_no"), "dt", "landed_at", "value")
