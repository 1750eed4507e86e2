"""Incremental golden records and the per-day change log agree with direct recomputation."""

import datetime as dt
import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from custodian.functions import utc_date, utc_text
from custodian.plans import jobs
from custodian.streaming import upsert as UP
from custodian.streaming.update import Warehouse

ATTRS = ["email", "phone", "first_name", "last_name", "updated_at"]


def _split_by_day(spark, root, out, until=None):
    for feed in ("crm", "marketing", "billing", "support"):
        df = spark.read.parquet(f"{root}/{feed}_landing.parquet").withColumn(
            "day", utc_date(F.col("landed_at")))
        if until is not None:
            df = df.filter(F.col("day") <= F.lit(until))
        df.write.partitionBy("day").parquet(f"{out}/{feed}_landing.parquet")


def _long(gold):
    cols = [F.struct(F.lit(a).alias("attribute"),
                     (utc_text(F.col(a)) if a == "updated_at" else F.col(a)).alias("v")) for a in ATTRS]
    return (gold.select("customer_unique_id", F.explode(F.array(*cols)).alias("p"))
            .select("customer_unique_id", "p.attribute", "p.v").filter(F.col("v").isNotNull()))


def _state_from_log(log, day):
    w = Window.partitionBy("customer_unique_id", "attribute").orderBy(F.col("change_dt").desc())
    upto = log.filter(F.col("change_dt") <= F.lit(day))
    return (upto.withColumn("r", F.row_number().over(w)).filter("r = 1")
            .filter(F.col("new_value").isNotNull())
            .select("customer_unique_id", "attribute", F.col("new_value").alias("v")))


def _bag_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_in_daily_batches_equals_batch_gold(spark, small_root):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "t_upsert", uuid.uuid4().hex)
    _split_by_day(spark, small_root, f"{base}/landing")
    got = UP.golden_record_upsert(spark, f"{base}/landing", Warehouse(f"{base}/wh"), f"{base}/s",
                                  max_files_per_trigger=60)
    want = jobs.golden_customer_records(spark, small_root)
    assert _bag_equal(got, want.select(*got.columns))


def test_change_log_replays_to_gold_on_any_day(spark, small_root):
    log = jobs.gold_change_log(spark, small_root).cache()
    keys = log.groupBy("change_dt", "customer_unique_id", "attribute").count()
    assert keys.filter("count > 1").count() == 0
    final = _state_from_log(log, dt.date(2100, 1, 1))
    assert _bag_equal(final, _long(jobs.golden_customer_records(spark, small_root)))
    days = sorted(r[0] for r in log.select("change_dt").distinct().collect())
    mid = days[len(days) // 2]
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "t_log", uuid.uuid4().hex)
    _split_by_day(spark, small_root, base, until=mid)
    assert _bag_equal(_state_from_log(log, mid), _long(jobs.golden_customer_records(spark, base)))


def test_history_upserted_per_batch_equals_batch_history(spark, small_root):
    from custodian.streaming import history as HS
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "t_hist", uuid.uuid4().hex)
    _split_by_day(spark, small_root, f"{base}/landing")
    # Files arrive a few landing days at a time, and versions reach the history
    # out of updated_at order, so later batches re-open and re-close intervals.
    got = HS.contact_history_scd2(spark, f"{base}/landing", Warehouse(f"{base}/wh"), f"{base}/s",
                                  max_files_per_trigger=25)
    want = jobs.contact_history_scd2(spark, small_root)
    assert _bag_equal(got, want.select(*got.columns))


def test_change_log_keeps_no_lead_of_its_own_for_a_matched_email_without_at_sign(spark):
    from custodian.operators.changelog import gold_change_log
    from tests.helpers import BILLING_STD, CRM_STD, LANDED, MARKETING_STD, SUPPORT_STD, frame

    contact = {"account_id": 7, "contact_id": "7-1", "email": "nomail", "phone": "+1", "updated_at": LANDED}
    lead = {"lead_id": "7-L", "email": "nomail", "created_at": LANDED}
    tables = [frame(spark, schema, rows).withColumn("landed_at", F.lit(LANDED)) for schema, rows in (
        (CRM_STD, [contact]), (BILLING_STD, []), (SUPPORT_STD, []), (MARKETING_STD, [lead]))]
    assert {r["customer_unique_id"] for r in gold_change_log(*tables).collect()} == {"7"}


def test_contact_points_are_gathered_once_for_both_matches(spark, tmp_path):
    pairs = "id string, email string"
    spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "c"), (None, "a"), ("3", None)], pairs).write.parquet(f"{tmp_path}/points")
    new = spark.createDataFrame([(None, "a"), (None, "a"), (None, None), ("3", None), ("4", "d")], pairs)
    found = UP.affected_customers(new, spark.read.parquet(f"{tmp_path}/points"))
    # Account 1 holds the email of the new lead; its other email could be a customer of its own.
    assert sorted(r[0] for r in found.collect()) == ["1", "3", "4", "a", "b"]
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


def test_leads_that_snapshots_repeat_count_once_and_choose_the_same_values(spark):
    from custodian.operators.survivorship import customer_candidates, golden_record
    from tests.helpers import BILLING_STD, CRM_STD, LANDED, MARKETING_STD, SUPPORT_STD, frame

    early = LANDED - dt.timedelta(days=9)
    leads = frame(spark, MARKETING_STD, [
        *[{"lead_id": "L1", "email": "x", "first_name": "old", "created_at": early, "dt": d} for d in (early.date(), LANDED.date())],
        {"lead_id": "L1", "email": "x", "last_name": "new", "created_at": LANDED, "dt": LANDED.date()},
        {"lead_id": "L2", "email": "alone"}, {"lead_id": "L2", "email": "alone", "dt": LANDED.date()}])
    once = UP.listed_once(leads)
    assert once.count() == 3
    accounts = [frame(spark, CRM_STD, [{"account_id": 7, "email": "x"}]), frame(spark, BILLING_STD, []), frame(spark, SUPPORT_STD, [])]
    want, got = (golden_record(customer_candidates(*accounts, rows)) for rows in (leads, once))
    assert got.count() == 2 and _bag_equal(got, want)
