"""Inferred column types, null keys, ticket issues and files read in splits."""

import os
import uuid

from pyspark.sql import functions as F

from custodian.operators import schemas as SC
from custodian.operators.profiles import landing_schema_null_keys
from custodian.operators.summary import support_issues
from custodian.plans import jobs
from custodian.streaming import jobs as stream_jobs
from custodian.streaming.sources import number_lines, text_file_stream
from tests.helpers import lines


def test_types_are_the_narrowest_that_hold_all_values(spark):
    rows = ['{"b":true,"i":1,"d":1,"m":1,"n":null,"s":{"x":1,"y":{"z":"t"}},"big":12345678901234567890,"l":[1],"at":"t"}',
            '{"b":false,"i":-2,"d":1.5,"m":true,"n":null,"s":{"x":null},"e":1e3,"l":null}', "{broken", "[1]"]
    columns = SC.json_columns(lines(spark, "crm", [("f", r) for r in rows]))
    got = {r.column_path: r.data_type for r in SC.inferred_types(columns, {"at": "timestamp"}).collect()}
    assert got == {"b": "boolean", "i": "bigint", "d": "double", "m": "string", "n": "string", "s.x": "bigint", "s.y.z": "string",
                   "big": "double", "e": "double", "l": "string", "at": "timestamp"}


def test_later_runs_keep_the_stored_types(spark, small_root):
    first = {tuple(r) for r in jobs.infer_landing_schemas(spark, small_root).collect()}
    assert first == {tuple(r) for r in jobs.infer_landing_schemas(spark, small_root).collect()}
    pinned = {r[1]: r[2] for r in first if r[0] == "crm"}
    assert pinned["contact.email"] and not pinned["preferred_language"]


def test_null_keys_are_told_from_absent_ones(spark):
    rows = ['{"a":1,"o":{"k":null}}', '{"a":null,"o":null}', '{"o":{"k":""}}', "no object"]
    got = {r.field_path: tuple(r)[2:] for r in landing_schema_null_keys({"crm": lines(spark, "crm", [("f", r) for r in rows])}).collect()}
    assert got == {"a": (2, 1, 1), "o": (3, 1, 0), "o.k": (2, 1, 1)}


def test_issue_states(spark):
    texts = {"1": "Issue for acct 7: cannot sign in 😀\nbody: x", "2": "Issue for acct 7: ", "3": "(no subject)\nnote: x",
             "4": "Issue: 日本語", "5": "a: b: c!"}
    tickets = spark.createDataFrame([(k, None, v) for k, v in texts.items()], "ticket_id string, created_at timestamp, ticket_text string")
    got = {r.ticket_id: (r.issue, r.issue_state) for r in support_issues(tickets.union(tickets)).collect()}
    assert got == {"1": ("cannot sign in", "named"), "2": ("", "empty"), "3": (None, "missing"), "4": ("", "empty"), "5": ("b: c", "named")}


def test_lines_are_numbered_across_splits(spark):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "t_splits", uuid.uuid4().hex)
    texts = spark.range(20_000).select(F.concat(F.col("id").cast("string"), F.lit(" "), F.repeat(F.lit("é"), 20)).alias("value"))
    texts.coalesce(1).sortWithinPartitions(F.regexp_extract("value", r"^\d+", 0).cast("int")).write.text(f"{base}/dt=2025-01-20")
    seen = []
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        query = (text_file_stream(spark, base).writeStream.foreachBatch(lambda batch, _: seen.append((
            batch.select("block").distinct().count(),
            number_lines(batch).filter(F.col("line_no") == F.regexp_extract("value", r"^\d+", 0).cast("int")).count())))
            .option("checkpointLocation", f"{base}_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    (splits, right), = seen
    assert splits > 5 and right == 20_000


def test_landing_files_give_the_bronze_rows(spark, odd_root):
    rows = stream_jobs.file_ingest_roundtrip(spark, odd_root).collect()
    assert {r.feed for r in rows} == {"crm", "marketing", "billing", "support"}
    assert {r.mismatched for r in rows} == {0} and all(r.rows for r in rows)
