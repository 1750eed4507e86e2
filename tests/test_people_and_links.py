"""Person ids and streamed lead links."""

import os
import uuid

from pyspark.sql import functions as F

from custodian.functions import normalized_email
from custodian.operators import matching as MM
from custodian.operators import persons as PM
from custodian.plans import jobs
from custodian.plans.layers import Layers
from custodian.sources.landing import read_review_decisions
from custodian.streaming.lead_links import ACCOUNTS, LEADS, link_arrivals, stream_lead_linking
from tests.helpers import CRM_STD, LANDED, frame


def test_people_agree_with_held_out_decisions_and_equal_contacts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    people = jobs.person_master(spark, root).checkpoint()
    assert people.count() == people.select("contact_id").distinct().count() == jobs.latest_contact_version(spark, root).count()
    sizes = people.groupBy("person_id").agg(F.count("*").alias("n"), F.min("contact_id").alias("least"), F.max("contacts").alias("told"))
    assert sizes.filter("n <> told OR least <> person_id").count() == 0
    person = people.select("contact_id", "person_id")
    left = person.toDF("left_contact_id", "left_person")
    right = person.toDF("right_contact_id", "right_person")
    held = MM.labeled_pairs(read_review_decisions(spark, root)).filter("in_holdout")
    right_share = held.join(left, "left_contact_id").join(right, "right_contact_id").agg(
        F.avg(((F.col("left_person") == F.col("right_person")) == F.col("label")).cast("int"))).first()[0]
    assert right_share >= 0.9


def test_contacts_in_a_crowded_block_are_compared_with_neighbours_only(spark):
    rows = [{"contact_id": f"{i}-1", "account_id": i, "first_name": f"n{i:04}", "last_name": "Lee", "phone": "+10000000000",
             "address": None, "email": ""} for i in range(1000)]
    pairs = PM.candidate_pairs(frame(spark, CRM_STD, rows))
    assert 999 <= pairs.count() <= 5 * 1000
    same = [{"contact_id": c, "first_name": f, "last_name": "Lee", "address": " 1 High St", "postal_code": p}
            for c, f, p in (("a", "Ann", "1"), ("b", " ANN", "1"), ("c", "Ann", None), ("d", "", "1"), ("e", "", "1"))]
    got = {r.contact_id: r.profile_id for r in PM.profiles(frame(spark, CRM_STD, same)).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "e"}


def test_a_link_is_known_when_both_sides_have_landed(spark):
    def day(n):
        return LANDED.replace(day=n)

    leads = spark.createDataFrame([("l", "a@x", day(3)), ("l", "b@x", day(1)), ("m", "", day(1)), ("n", "z@x", day(1))], LEADS)
    accounts = spark.createDataFrame([(7, "a@x", day(2)), (7, "b@x", day(9)), (8, "b@x", day(1)), (9, "", day(1))], ACCOUNTS)
    got = {(r[0], r[1]): tuple(t.day for t in r[2:]) for r in link_arrivals(leads, accounts).collect()}
    assert got == {("l", 7): (3, 1, 2), ("l", 8): (1, 1, 1)}


def test_links_are_the_same_in_any_order_of_files(spark, odd_root):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "t_links", uuid.uuid4().hex)

    def land(part, keep):
        for feed in ("crm", "marketing"):
            rows = spark.read.parquet(f"{odd_root}/{feed}_landing.parquet")
            rows.filter(F.expr(keep)).write.parquet(f"{base}/landing/{feed}_landing.parquet/part={part}")

    land("newer", "landed_at >= '2025-02-10' AND line_no > 0 OR dt = '2025-01-20'")
    stream_lead_linking(spark, f"{base}/landing", f"{base}/state")
    land("older", "NOT (landed_at >= '2025-02-10' AND line_no > 0 OR dt = '2025-01-20')")
    late = {tuple(r) for r in stream_lead_linking(spark, f"{base}/landing", f"{base}/state").collect()}
    assert late == {tuple(r) for r in stream_lead_linking(spark, odd_root, f"{base}/once").collect()}
    leads = jobs.marketing_header_repair(spark, odd_root).filter("lead_id IS NOT NULL").select(
        "lead_id", normalized_email(F.col("email")).alias("email"))
    accounts = Layers(spark, odd_root).valid("crm").select("account_id", normalized_email(F.col("email")).alias("email"))
    assert {r[:2] for r in late} == {tuple(r) for r in leads.join(accounts, "email").filter("email <> ''")
                                     .select("lead_id", "account_id").distinct().collect()}
