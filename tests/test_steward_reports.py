"""Reports that stewards and operators act on, over small made-up rows and by their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custodian.operators import linkage as LK
from custodian.operators.backlog import quarantine_backlog
from custodian.operators.profiles import landing_schema_profile
from custodian.plans.layers import Layers
from tests.helpers import BILLING_STD, CRM_STD, LANDED, MARKETING_STD, SUPPORT_STD, frame, lines

EARLY, LATE = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def test_deeply_nested_members_are_all_listed(spark):
    text = "1"
    for depth in range(20, 0, -1):
        text = f'{{"k{depth}":{text}}}'
    rows = landing_schema_profile({"crm": lines(spark, "crm", [("f", text)])}).collect()
    assert {(r.field_path.count("."), tuple(r.kinds)) for r in rows} == {
        *((depth, ("object",)) for depth in range(19)), (19, ("number",))}


def test_join_keys_multiply_matches_and_add_the_rest(spark):
    crm = frame(spark, CRM_STD, [{"account_id": 1, "email": "a"}, {"account_id": 1, "email": "a"}, {"email": "n"}])
    billing = frame(spark, BILLING_STD, [{"account_id": 1, "email": "b"}] * 3 + [{"account_id": 2, "email": "b"}])
    support = frame(spark, SUPPORT_STD, [{"account_id": 1}, {"account_id": 2}, {}])
    leads = frame(spark, MARKETING_STD, [{"email": "a"}, {"email": "b"}, {"email": "z"}, {}])
    got = {tuple(r) for r in LK.linkage_key_skew(crm, billing, support, leads).collect()}
    assert got == {
        ("billing", "1", 2, 3, 6), ("billing", "2", 0, 1, 1), ("billing", None, 1, 0, 1),
        ("support", "1", 6, 1, 6), ("support", "2", 0, 1, 1), ("support", None, 2, 1, 3),
        ("marketing", "a", 6, 1, 6), ("marketing", "b", 1, 1, 1), ("marketing", "n", 1, 0, 1),
        ("marketing", "z", 0, 1, 1), ("marketing", None, 2, 1, 3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_keys_add_up_to_the_linkage(spark, data_dir, folder):
    layers = Layers(spark, f"{data_dir}/{folder}", materialize=True)
    valid = [layers.valid(f) for f in ("crm", "billing", "support", "marketing")]
    sums = {r.join_name: r for r in LK.linkage_key_skew(*valid).groupBy("join_name").agg(
        F.sum("left_rows").alias("l"), F.sum("output_rows").alias("o")).collect()}
    assert sums["billing"].o == sums["support"].l and sums["support"].o == sums["marketing"].l
    assert sums["marketing"].o == layers.linkage().count()


def test_backlog_is_resolved_by_later_good_data(spark):
    good = {"email": "a@x.test", "phone": "+15550000001", "first_name": "ann", "last_name": "lee", "country_code": "DE",
            "address": "1 elm st", "city": "ulm", "postal_code": "00001", "account_id": 1, "amount": 1, "csat": "good",
            "requester_email": "a@x.test", "ticket_text": "t", "currency": "EUR", "status": "PAID", "region": "emea",
            "created_at": LANDED, "updated_at": LANDED}
    bad = {**good, "email": None, "phone": None, "country_code": "XX", "requester_email": None, "account_id": None}
    later = {"updated_at": LANDED + dt.timedelta(days=1), "dt": LATE}
    import decimal
    for row in (good, bad):
        row["amount"] = decimal.Decimal("1.00")
    std = {
        "crm": frame(spark, CRM_STD, [
            {**bad, "contact_id": "fixed", "dt": EARLY}, {**good, "contact_id": "fixed", **later},
            {**good, "contact_id": "spoilt", "dt": EARLY}, {**bad, "contact_id": "spoilt", **later},
            {**good, "contact_id": "fine", "dt": EARLY}, {**bad, "dt": EARLY}]),
        "billing": frame(spark, BILLING_STD, [
            {**bad, "invoice_id": "i", "invoice_date": LATE}, {**bad, "invoice_id": "i", "invoice_date": EARLY},
            {**good, "invoice_id": "i", "invoice_date": EARLY}]),
        "support": frame(spark, SUPPORT_STD, [{**bad, "ticket_id": "t", "dt": EARLY}]),
        "marketing": frame(spark, MARKETING_STD, [
            {**bad, "lead_id": "l", "dt": EARLY}, {**good, "lead_id": "l", "dt": LATE}]),
    }
    got = {tuple(r) for r in quarantine_backlog(std).select(
        "feed", "record_id", "quarantined_rows", "first_dt", "last_dt", "status").collect()}
    assert got == {("crm", "fixed", 1, EARLY, EARLY, "resolved"), ("crm", "spoilt", 1, LATE, LATE, "open"),
                   ("billing", "i", 2, EARLY, LATE, "resolved"), ("support", "t", 1, EARLY, EARLY, "open"),
                   ("marketing", "l", 1, EARLY, EARLY, "resolved")}
