"""Streams run to completion equal their batch counterparts; reruns add nothing."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from custodian.plans import jobs
from custodian.plans.layers import Layers
from custodian.sources.landing import FEEDS
from custodian.streaming import update as U
from custodian.streaming.ingest import OPEN_WRITERS, ingest_bronze, read_bronze


def _folder(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), name, uuid.uuid4().hex)


def _bag_equal(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _comparable(df):
    if "_rescued" in df.columns:
        df = df.withColumn("_rescued", F.to_json("_rescued"))
    return df.drop("ingestion_date")


def test_bronze_stream_equals_batch_and_rerun_adds_nothing(spark, small_root):
    for feed in ("crm", "marketing", "billing", "support"):
        base = _folder(spark, f"bronze_{feed}")
        target, ckpt = f"{base}/table", f"{base}/ckpt"
        ingest_bronze(spark, small_root, feed, target, ckpt)
        first = read_bronze(spark, feed, target)
        batch = Layers(spark, small_root).bronze_table(feed)
        assert _bag_equal(_comparable(first), _comparable(batch))
        ingest_bronze(spark, small_root, feed, target, ckpt)
        assert read_bronze(spark, feed, target).count() == first.count()


def test_new_landing_file_adds_only_its_rows(spark, small_root):
    landing = _folder(spark, "landing")
    crm = spark.read.parquet(f"{small_root}/crm_landing.parquet")
    files = sorted(r[0] for r in crm.select("source_file").distinct().collect())
    crm.filter(F.col("source_file").isin(files[:3])).write.parquet(f"{landing}/crm_landing.parquet/part=a")
    base = _folder(spark, "bronze_crm")
    ingest_bronze(spark, landing, "crm", f"{base}/t", f"{base}/c")
    n1 = spark.read.parquet(f"{base}/t").count()
    extra = crm.filter(F.col("source_file") == files[3])
    extra.write.parquet(f"{landing}/crm_landing.parquet/part=b")
    ingest_bronze(spark, landing, "crm", f"{base}/t", f"{base}/c")
    assert spark.read.parquet(f"{base}/t").count() == n1 + extra.count()


def _land(spark, root, landing, part, keep):
    for feed in FEEDS:
        rows = spark.read.parquet(f"{root}/{feed}_landing.parquet").filter(keep)
        rows.write.parquet(f"{landing}/{feed}_landing.parquet/part={part}")


def test_master_data_update_is_restartable(spark, small_root):
    wh = _folder(spark, "master")
    first = {r[0]: r[1] for r in U.master_data_update(spark, small_root, wh).collect()}
    again = {r[0]: r[1] for r in U.master_data_update(spark, small_root, wh).collect()}
    assert first == again
    assert first["customers_linkage_full"] == jobs.customers_linkage_full(spark, small_root).count()
    assert first["golden_customers"] == jobs.golden_customer_records(spark, small_root).count()
    assert first["std_valid_marketing"] == jobs.marketing_valid_leads(spark, small_root).count()


def test_partitioned_streams_need_not_sort_their_rows(spark, small_root, monkeypatch):
    before, seen, start = spark.conf.get(OPEN_WRITERS), [], DataStreamWriter.start

    def started(writer, *args, **options):
        seen.append(int(spark.conf.get(OPEN_WRITERS)))
        return start(writer, *args, **options)

    monkeypatch.setattr(DataStreamWriter, "start", started)
    base = _folder(spark, "open_writers")
    ingest_bronze(spark, small_root, "billing", f"{base}/table", f"{base}/ckpt")
    assert seen == [100] and spark.conf.get(OPEN_WRITERS) == before


def test_table_columns_are_known_without_landing_files(spark, small_root):
    layers = Layers(spark, small_root)
    for feed in FEEDS:
        assert U.bronze_schema(spark, feed) == layers.bronze_table(feed).schema
        assert U.silver_schema(spark, feed) == layers.std(feed).schema


def test_marketing_lines_are_stored_without_their_header(spark, small_root):
    base = _folder(spark, "marketing_lines")
    ingest_bronze(spark, small_root, "marketing", f"{base}/t", f"{base}/c")
    kept = spark.read.parquet(f"{base}/c_headers/headed")
    assert "_header" not in kept.columns
    assert read_bronze(spark, "marketing", f"{base}/t").filter("_rescued IS NOT NULL OR lead_id IS NOT NULL").count() == kept.count()
