"""File scans and writers: partition discovery through extra folder levels, round trips."""

import datetime as dt

from pyspark.sql import types as T

from custodian.sinks import files as FS
from custodian.sinks.tables import drop_table, register_view, write_table
from custodian.sources.files import scan_glob, scan_partitioned


def test_glob_keeps_partition_through_extra_folder(spark, tmp_path):
    base = str(tmp_path / "support")
    # Made-up ticket lines for the test, one with an emoji and an escaped line break.
    lines = ['{"ticket_id":"1-1","text":"Issue for acct 1: export times out \\ud83d\\ude80"}',
             '{"ticket_id":"1-2","text":"line one\\nline two"}']
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(
        f"{base}/dt=2025-01-20/support_2025-01-20_utf-8.jsonl")
    schema = T.StructType([T.StructField("ticket_id", T.StringType()),
                           T.StructField("text", T.StringType()),
                           T.StructField("dt", T.DateType())])
    df = scan_glob(spark, f"{base}/dt=*/*.jsonl", "json", base, schema)
    rows = sorted(df.collect(), key=lambda r: r["ticket_id"])
    assert rows[0]["text"].endswith("\U0001F680") and rows[1]["text"] == "line one\nline two"
    assert {r["dt"] for r in rows} == {dt.date(2025, 1, 20)}


def test_round_trip_keeps_zeros_decimals_and_empty_text(spark, tmp_path):
    schema = "postal string, amount decimal(12,2), note string, dt date"
    rows = [("00013", "10.50", "", dt.date(2025, 1, 1)), ("00420", None, None, dt.date(2025, 1, 2)),
            ("99", "-1.00", 'say "hi", ok ', dt.date(2025, 1, 2))]
    import decimal
    df = spark.createDataFrame([(p, decimal.Decimal(a) if a else None, n, d) for p, a, n, d in rows], schema)
    for fmt, write, read in (("json", FS.write_json, FS.read_json), ("csv", FS.write_csv, FS.read_csv),
                             ("parquet", FS.write_parquet, FS.read_parquet)):
        path = str(tmp_path / fmt)
        write(df, path, ["dt"])
        back = read(spark, path, df.schema).select(*df.columns)
        assert FS.bag_difference_count(df, back) == 0, fmt
    # Rewriting one partition leaves the other in place.
    path = str(tmp_path / "parquet")
    FS.write_parquet(df.filter("dt = date'2025-01-01'"), path, ["dt"])
    assert FS.read_parquet(spark, path, df.schema).count() == 3
    assert scan_partitioned(spark, path, "parquet").count() == 3


def test_named_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    assert register_view(df, "tmp_view_t").count() == 1
    write_table(df, "tmp_table_t", str(tmp_path / "t"), comment="a table", properties={"quality": "gold"})
    assert spark.table("tmp_table_t").count() == 1
    drop_table(spark, "tmp_table_t")
    assert not spark.catalog.tableExists("tmp_table_t")


def test_partitioned_writes_sort_no_rows(spark, tmp_path, monkeypatch):
    """Sorting would hold all rows of a task in memory."""
    seen = []
    writer = FS._writer
    monkeypatch.setattr(FS, "_writer", lambda df, by: seen.append(spark.conf.get(FS.OPEN_WRITERS)) or writer(df, by))
    before = spark.conf.get(FS.OPEN_WRITERS)
    df = spark.range(4).selectExpr("id", "date'2025-01-01' dt")
    for write in (FS.write_json, FS.write_csv, FS.write_parquet):
        write(df, str(tmp_path / write.__name__), ["dt"])
    assert seen == [str(FS.MAX_OPEN_WRITERS)] * 3 and spark.conf.get(FS.OPEN_WRITERS) == before


def test_bag_difference_counts_repeats_and_microseconds(spark):
    times = "timestamp'2025-01-01 00:00:00.000001' t", "timestamp'2025-01-01 00:00:00.000002' t"
    a, b = (spark.range(2).selectExpr(t, "cast(null as string) s") for t in times)
    assert FS.bag_difference_count(a, b) == 4
    assert FS.bag_difference_count(a, a.limit(1)) == 1
    assert FS.bag_difference_count(a, a.withColumnRenamed("s", "x").selectExpr("t", "'' s")) == 4
