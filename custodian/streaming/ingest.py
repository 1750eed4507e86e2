"""Incremental ingestion: landing -> bronze -> silver, one checkpoint per target.

* ``pin_schema`` stores a feed's schema on its first run and returns the
  stored one on later runs, so a drifting feed cannot change the table.
* ``ingest_bronze`` streams a feed's landing records through the bronze parser
  into a Parquet table partitioned by load date.  The file source checkpoint
  and the file sink's commit log make reruns and restarts exactly-once.
  Marketing lines first meet their file's header (``attach_headers``), at
  whatever time and in whatever order the two land.
* ``stream_table`` processes rows newly appended to an upstream table; one
  table may feed several targets.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions import split_csv_line
from custodian.operators import bronze as B
from custodian.plans.layers import parse_landing
from custodian.sinks.files import OPEN_WRITERS, open_partitions
from custodian.sources.landing import BILLING_LANDING_SCHEMA, LINE_SCHEMA, landing_schema
from custodian.streaming.sources import (_is_dir, landing_stream, number_lines, path_exists,
                                         text_file_stream)
from custodian.streaming.tables import BATCH, read_batches, write_batch


def pin_schema(spark: SparkSession, location: str, infer: Callable[[], T.StructType]) -> T.StructType:
    """The schema stored at ``location``; on the first run ``infer()`` is stored there."""
    if _is_dir(spark, location):
        text = spark.read.text(location).first()[0]
        return T.StructType.fromJson(json.loads(text))
    schema = infer()
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(location)
    return schema


def json_spec_from_schema(schema: T.StructType, order: tuple[str, ...] = ()) -> B.JsonSpec:
    fields, stamps, structs = [], [], {}
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            stamps.append(f.name)
        elif isinstance(f.dataType, T.StructType):
            structs[f.name] = tuple(f.dataType.names)
        else:
            fields.append(f.name)
    return B.JsonSpec(tuple(fields), tuple(stamps), structs, order or tuple(schema.names))


def append_files(rows: DataFrame, target: str, checkpoint: str, partition_by: tuple[str, ...] = ()):
    """Run a stream that appends to a Parquet table until all available input is written."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(rows.sparkSession):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return query


FEED_SPECS = {"crm": B.CRM_SPEC, "support": B.SUPPORT_SPEC}


def _bronze_columns(feed: str, spec: B.JsonSpec | None) -> Callable[[DataFrame], DataFrame]:
    def build(lines: DataFrame) -> DataFrame:
        if spec is not None:
            out = B.parse_json_lines(lines, spec)
        else:
            out = parse_landing(feed, lines)
        return B.stamp_ingestion(out, "date")
    return build


HEADER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("_header", T.ArrayType(T.StringType())),
])


def file_headers(spark: SparkSession, base: str) -> DataFrame:
    """(source_file, _header) of all marketing files whose header ``attach_headers`` has met."""
    return (read_batches(spark, f"{base}/headers", HEADER_SCHEMA).groupBy("source_file")
            .agg(F.min("_header").alias("_header")))


def attach_headers(spark: SparkSession, lines: DataFrame, base: str) -> str:
    """Write all new data lines of a marketing stream whose file's header is known; returns the table's path.

    The headers of all files are kept in a small table, which readers join to the lines
    by file (``file_headers``), so that no line is stored with a copy.  Lines that land before
    their header wait: each batch takes over those that the batch before left, so no
    line is lost however late or out of order it lands.
    """
    headers, headed, waiting = f"{base}/headers", f"{base}/headed", f"{base}/waiting"
    if not path_exists(spark, headed):  # the next stream needs the folder, even if nothing has landed
        spark.createDataFrame([], LINE_SCHEMA).write.parquet(headed)

    def attach(batch: DataFrame, batch_id: int) -> None:
        write_batch(B.csv_headers(batch), headers, batch_id)
        left = read_batches(spark, waiting, LINE_SCHEMA).filter(F.col(BATCH) == batch_id - 1)
        data = batch.filter(F.col("line_no") > 0).select(*LINE_SCHEMA.names).unionByName(left.drop(BATCH))
        known = file_headers(spark, base).select("source_file")
        write_batch(data.join(known, "source_file").select(*LINE_SCHEMA.names), headed, batch_id)
        write_batch(data.join(known, "source_file", "left_anti"), waiting, batch_id)

    query = (lines.writeStream.foreachBatch(attach).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return headed


def bronze_marketing_stream(spark: SparkSession, base: str) -> DataFrame:
    """Marketing bronze rows of the lines newly written by ``attach_headers`` below ``base``."""
    return bind_headed(spark.readStream.schema(LINE_SCHEMA).parquet(f"{base}/headed"), file_headers(spark, base))


def bind_headed(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Marketing bronze rows of data lines and the headers of their files."""
    bound = lines.join(B.spare_fields(headers), "source_file", "left")
    return B.bind_marketing(bound.withColumn("_fields", split_csv_line(F.col("value"))))


def bronze_schema(spark: SparkSession, feed: str) -> T.StructType:
    """Columns of a feed's bronze table, taken from the parser without reading any landing file."""
    if feed == "marketing":
        rows = bind_headed(spark.createDataFrame([], LINE_SCHEMA), spark.createDataFrame([], HEADER_SCHEMA))
    else:
        rows = parse_landing(feed, spark.createDataFrame([], landing_schema(feed)))
    return B.stamp_ingestion(rows, "date").schema


def ingest_bronze(spark: SparkSession, root: str, feed: str, target: str, checkpoint: str,
                  schema_location: str | None = None, max_files_per_trigger: int | None = None):
    """Run the feed's bronze stream until all available landing files are loaded."""
    stream = landing_stream(spark, root, feed, max_files_per_trigger)
    if feed == "marketing":
        attach_headers(spark, stream, f"{checkpoint}_headers")
        out = B.stamp_ingestion(bronze_marketing_stream(spark, f"{checkpoint}_headers"), "date")
    else:
        spec = None
        if feed in FEED_SPECS:
            default = FEED_SPECS[feed]
            location = schema_location or f"{checkpoint}_schema"
            pinned = pin_schema(spark, location, default.schema)
            spec = json_spec_from_schema(pinned, default.order)
        out = _bronze_columns(feed, spec)(stream)
    return append_files(out, target, checkpoint, ("ingestion_date",))


BRONZE_COLUMNS = {
    "crm": [*B.CRM_SPEC.columns(), "dt", "_rescued", "_corrupt_record", "ingestion_date"],
    "support": [*B.SUPPORT_SPEC.columns(), "dt", "_rescued", "_corrupt_record", "ingestion_date"],
    "marketing": [*B.MARKETING_COLUMNS, "dt", "_rescued", "ingestion_date"],
    "billing": [*B.BILLING_BRONZE_COLUMNS, "ingestion_date"],
}


def read_bronze(spark: SparkSession, feed: str, target: str) -> DataFrame:
    """The committed rows of a bronze table, in its published column order."""
    return spark.read.parquet(target).select(*BRONZE_COLUMNS[feed])


def stream_table(spark: SparkSession, source: str, source_schema: T.StructType,
                 transform: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Append ``transform`` of rows newly added to ``source`` into ``target``."""
    append_files(transform(spark.readStream.schema(source_schema).parquet(source)), target, checkpoint, partition_by)


def ingest_files(spark: SparkSession, path: str, feed: str, target: str, checkpoint: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None):
    """Load new landing *files* of a feed into its bronze table.

    The same bronze parsing as :func:`ingest_bronze`, fed by the files themselves instead
    of a landing table: text files for CRM, support and marketing, Parquet files for
    billing.  Marketing files are bound to their own header line inside each micro-batch,
    which holds whole files; a replayed batch replaces its output.
    """
    if feed == "marketing":
        lines = text_file_stream(spark, path, glob, max_files_per_trigger=max_files_per_trigger)
        query = (lines.writeStream.foreachBatch(lambda batch, batch_id: write_batch(
                     B.stamp_ingestion(B.bronze_marketing(number_lines(batch)), "date"), target, batch_id))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return query
    if feed == "billing":
        schema = T.StructType([f for f in BILLING_LANDING_SCHEMA.fields if f.name not in ("source_file", "landed_at")])
        reader = spark.readStream.schema(schema).option("basePath", path)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(f"{path.rstrip('/')}/{glob}" if glob else path)
    else:
        rows = text_file_stream(spark, path, glob, max_files_per_trigger=max_files_per_trigger)
    return append_files(B.stamp_ingestion(parse_landing(feed, rows), "date"), target, checkpoint, ("ingestion_date",))
