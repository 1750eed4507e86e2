"""Contacts in force, consent statements and rule previews on hand-written rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from custodian.operators.as_of import invoice_contact_as_of
from custodian.operators.consent import marketing_consent_list
from custodian.operators.survivorship import BILLING_FIRST_RULES, CURRENT_RULES, policy_preview
from tests.helpers import lines

HISTORY = ("contact_id string, account_id int, email string, phone string, address string, "
           "valid_from timestamp, valid_to timestamp")


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def test_invoices_take_the_contact_of_their_day(spark):
    history = spark.createDataFrame([
        ("7-1", 7, "old", "1", "a", at(1), at(10)), ("7-1", 7, "new", "2", "b", at(10), None),
        ("7-2", 7, "tie", "3", "c", at(10), None),
        ("8-1", 8, "stays", "4", "d", at(1), None), ("8-2", 8, "moves", "5", "e", at(3), at(5)), ("8-2", 9, "moved", "5", "e", at(5), None),
        (None, None, "x", "x", "x", at(1), None)], HISTORY)
    rows = [("early", 7, 1), ("before", 7, 8), ("midnight", 7, 9), ("after", 7, 20), ("after 2", 7, 20),
            ("while there", 8, 3), ("moved away", 8, 6), ("other account", 9, 6), ("unknown", 99, 6), ("none", None, 6), ("no day", 7, None)]
    invoices = spark.createDataFrame([(i, a, d and dt.date(2025, 1, d), None, "EUR") for i, a, d in rows],
                                     "invoice_id string, account_id int, invoice_date date, amount decimal(12,2), currency string")
    got = [(r.invoice_id, r.contact_email) for r in invoice_contact_as_of(invoices, history).collect()]
    assert len(got) == len(rows)
    assert dict(got) == {"early": "old", "before": "old", "midnight": "new", "after": "new", "after 2": "new", "while there": "moves",
                         "moved away": "stays", "other account": "moved", "unknown": None, "none": None, "no day": None}


def test_the_account_has_no_contact_before_its_first_version(spark):
    history = spark.createDataFrame([("7-1", 7, "e", "1", "a", at(10, 1), None)], HISTORY)
    invoice = spark.createDataFrame([("i", 7, dt.date(2025, 1, 9), None, "EUR")],
                                    "invoice_id string, account_id int, invoice_date date, amount decimal(12,2), currency string")
    assert invoice_contact_as_of(invoice, history).first().contact_id is None


def test_latest_consent_counts_and_a_tied_refusal_wins(spark):
    def said(email, time, **more):
        return ("f", json.dumps({"contact": {"email": email}, **({"updated_at": time} if time else {}), **more}))

    one, two = "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z"
    crm = lines(spark, "crm", [
        said("A@x ", one, consent={"email": False}), said("a@x", two, consent={"email": True}, preferred_language="de"),
        said("b@x", two, consent={"email": True}), said("b@x", two, consent={"email": False}, preferred_language=""),
        said("c@x", None, consent={"email": True}, preferred_language="fr"), said("c@x", one, preferred_language="it"),
        said("c@x", one, preferred_language="ja"), said("d@x", one, consent={"email": "true"}, preferred_language=5),
        said("d@x", one, consent=True), ("f", "{broken"), said(None, two, consent={"email": True})])
    leads = spark.createDataFrame([(e,) for e in ("a@x", " A@X", "b@x", "c@x", "d@x", "e@x", "", None)], "email string")
    got = {r.email: (r.leads, r.consent, r.consent_at and r.consent_at.day, r.preferred_language)
           for r in marketing_consent_list(leads, crm).collect()}
    assert got == {"a@x": (2, "granted", 2, "de"), "b@x": (1, "refused", 2, None), "c@x": (1, "granted", None, "ja"),
                   "d@x": (1, "unknown", None, None), "e@x": (1, "unknown", None, None)}


def test_preview_lists_only_changed_values_and_rejects_unknown_rules(spark):
    rows = [("1", "crm", at(2), "crm@x", "+1", "Ann", None), ("1", "billing", at(1), "bill@x", "+123", "Ann", "Lee"),
            ("2", "crm", at(1), "same@x", "+1", None, None), ("2", "billing", at(2), "same@x", "+1", None, None)]
    records = spark.createDataFrame(rows, "customer_unique_id string, source string, record_time timestamp, email string, "
                                          "phone string, first_name string, last_name string").withColumn("updated_at", F.col("record_time"))
    got = {tuple(r) for r in policy_preview(records, CURRENT_RULES, BILLING_FIRST_RULES).collect()}
    assert got == {("1", "email", "crm@x", "bill@x"), ("1", "phone", "+123", "+1")}
    with pytest.raises(ValueError, match="first_seen"):
        policy_preview(records, CURRENT_RULES, "survivorship: {email: {rule: first_seen}}")
