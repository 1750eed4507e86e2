"""Campaign revenue, source corrections and repaired quarantine rows on hand-written rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from custodian.operators import attribution, corrections, repair
from custodian.plans import jobs
from tests.helpers import BILLING_STD, CRM_STD, MARKETING_STD, SUPPORT_STD, frame


def day(n, month=1):
    return dt.date(2025, month, n)


def at(n, hour=0):
    return dt.datetime(2025, 1, n, hour, tzinfo=dt.timezone.utc)


def test_invoices_count_for_the_last_campaign_before_them(spark):
    leads = frame(spark, MARKETING_STD, [dict(zip(("email", "dt", "created_at", "utm_campaign"), r)) for r in [
        ("a@x", day(1), at(1), "first"), (" A@x", day(5), at(1), "early"), ("a@x", day(5), at(2), "Late"), ("a@x", day(5), at(2), "Late"),
        ("a@x", day(5), None, "zz"), ("a@x", day(7), at(7), ""), ("a@x", day(7), at(7), None), ("a@x", day(20), at(20), "after"),
        ("b@x", day(3), at(1), "a"), ("b@x", day(3), at(1), "b"), (None, day(1), at(1), "none"), ("", day(1), at(1), "empty")]])
    invoices = frame(spark, BILLING_STD, [dict(zip(("email", "invoice_date", "amount", "currency"), r)) for r in [
        ("a@x", day(4), Decimal(1), "EUR"), ("A@X ", day(5), Decimal(2), "EUR"), ("a@x", day(9), None, "EUR"), ("a@x", day(9), Decimal(4), "USD"),
        ("b@x", day(3), None, None), ("b@x", day(2), Decimal(8), "EUR"), (None, day(9), Decimal(16), "EUR"), ("", day(9), Decimal(32), "EUR"),
        ("a@x", None, Decimal(64), "EUR")]])
    got = {(r.utm_campaign, r.month, r.currency): (r.invoices, r.amount) for r in attribution.campaign_revenue(invoices, leads).collect()}
    assert got == {("first", day(1), "EUR"): (1, 1), ("Late", day(1), "EUR"): (2, 2), ("Late", day(1), "USD"): (1, 4),
                   ("b", day(1), None): (1, 0), (None, day(1), "EUR"): (3, 56), (None, None, "EUR"): (1, 64)}


def test_revenue_adds_up_to_all_invoices(spark, odd_root):
    got = jobs.campaign_revenue(spark, odd_root).agg(F.sum("invoices"), F.sum("amount")).first()
    assert got == jobs.invoice_dedup(spark, odd_root).agg(F.count("*"), F.sum("amount")).first()


def test_sources_correct_what_differs_from_the_golden_record(spark):
    contacts = frame(spark, CRM_STD, [
        {"contact_id": "1-1", "account_id": 1, "email": " A@x", "phone": "(1) 2a", "first_name": None, "last_name": "Lee"},
        {"contact_id": "2-1", "account_id": 2, "email": "a@x"}, {"contact_id": "3-1", "account_id": None, "email": "a@x"}])
    billing = frame(spark, BILLING_STD, [
        {"customer_key": "k", "account_id": 1, "invoice_date": day(1), "email": "old", "phone": "12A", "first_name": "ann", "last_name": "x"},
        {"customer_key": "k", "account_id": 1, "invoice_date": day(2), "email": "new", "phone": "12A", "first_name": "ANN ", "last_name": "x"},
        {"customer_key": None, "account_id": 1, "email": "other"}])
    golden = spark.createDataFrame([("1", "a@x", "12A", "Ann", " "), ("a@x", "z", "z", "z", "z")],
                                   "customer_unique_id string, email string, phone string, first_name string, last_name string")
    got = corrections.source_corrections(corrections.current_details(contacts, billing), golden)
    assert sorted(map(tuple, got.collect())) == [("billing", "k", 1, "email", "new", "a@x"), ("crm", "1-1", 1, "first_name", None, "Ann")]


def test_corrections_are_written_for_each_source(spark, small_root):
    rows = jobs.source_corrections(spark, small_root)
    assert {r.source for r in rows.select("source").distinct().collect()} == {"crm", "billing"}
    assert all("source=crm" in f for f in rows.filter("source = 'crm'").select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_faulty_values_come_from_the_accounts_latest_valid_record(spark):
    good = {"email": "a@x", "phone": "1", "country_code": "DE", "account_id": 1}
    crm = frame(spark, CRM_STD, [{**good, "updated_at": at(2)}, {**good, "updated_at": at(2), "phone": "2"}, {**good, "account_id": 2}])
    billing = frame(spark, BILLING_STD, [{**good, "invoice_date": day(2), "email": "z@x", "phone": "9"},
                                         {**good, "account_id": 2, "invoice_date": day(1), "email": "b@x"}])
    values = repair.account_values(crm, billing)
    bad = frame(spark, CRM_STD, [
        {"contact_id": "all", "account_id": 1, "country_code": "XX"}, {"contact_id": "phone", **good, "phone": "1x"},
        {"contact_id": "undecided", **good, "account_id": 2, "email": None, "country_code": None},
        {"contact_id": "alone", **good, "account_id": 3, "phone": None}, {"contact_id": "no account", **good, "account_id": None, "phone": None},
        {"contact_id": "valid", **good}])
    got = {r.contact_id: (r.email, r.phone, r.country_code, r.filled, r.released) for r in repair.repaired_rows("crm", bad, values).collect()}
    assert got == {"all": ("a@x", "2", "DE", ["email", "phone", "country_code"], True), "phone": ("a@x", "2", "DE", ["phone"], True),
                   "undecided": ("b@x", "1", "DE", ["email", "country_code"], True), "alone": ("a@x", None, "DE", [], False),
                   "no account": ("a@x", None, "DE", [], False)}
    tickets = frame(spark, SUPPORT_STD, [{"ticket_id": "t", "account_id": 1, "ticket_text": "x"}, {"ticket_id": "u", "account_id": 1}])
    got = {r.ticket_id: (r.requester_email, r.filled, r.released) for r in repair.repaired_rows("support", tickets, values).collect()}
    assert got == {"t": ("a@x", ["email"], True), "u": ("a@x", ["email"], False)}


def test_every_row_that_is_not_valid_is_reported(spark, odd_root):
    rows = jobs.quarantine_repair(spark, odd_root)
    reasons = jobs.quarantine_reasons(spark, odd_root).filter("feed <> 'marketing'")
    keys = ["feed", "record_id", "dt"]
    assert rows.select(keys).exceptAll(reasons.select(keys)).isEmpty() and reasons.select(keys).exceptAll(rows.select(keys)).isEmpty()
    assert rows.filter("released").count() > 0
