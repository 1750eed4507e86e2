"""Customer details in the source systems that disagree with the golden record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import normalized_email

_BILLING_ORDER = ("invoice_date", "account_id", "email", "phone", "first_name", "last_name")


def _compared(attribute: str, value: Column) -> Column:
    """What must differ for a correction: case, outer white space and phone punctuation don't count."""
    if attribute == "phone":
        return F.lower(F.regexp_replace(value, "[^A-Za-z0-9]", ""))
    return normalized_email(value)


ATTRIBUTES = ("email", "phone", "first_name", "last_name")


def current_details(contacts: DataFrame, billing_std: DataFrame) -> DataFrame:
    """What CRM holds for each contact now, and billing for each of its customer keys."""
    crm = contacts.select(F.lit("crm").alias("source"), F.col("contact_id").alias("record_id"), "account_id", *ATTRIBUTES)
    latest = (billing_std.filter("customer_key IS NOT NULL").groupBy("customer_key")
              .agg(F.max(F.struct(*_BILLING_ORDER)).alias("r")))
    return crm.unionByName(latest.select(
        F.lit("billing").alias("source"), F.col("customer_key").alias("record_id"),
        *[F.col(f"r.{c}").alias(c) for c in ("account_id", *ATTRIBUTES)]))


def source_corrections(details: DataFrame, golden: DataFrame) -> DataFrame:
    """One row per record and attribute whose value isn't the golden one of its account.

    Attributes without a golden value, and records without an account or a golden
    record, need no correction; a value that is missing in the source does.
    """
    gold = golden.select(F.col("customer_unique_id").alias("id"), F.struct(*ATTRIBUTES).alias("gold"))
    pairs = F.array(*[F.struct(
        F.lit(a).alias("attribute"), F.col(a).alias("current_value"), F.col(f"gold.{a}").alias("golden_value"),
        _compared(a, F.col(a)).eqNullSafe(_compared(a, F.col(f"gold.{a}"))).alias("same")) for a in ATTRIBUTES])
    return (details.join(gold, F.col("account_id").cast("string") == F.col("id"))
            .select("source", "record_id", "account_id", F.explode(pairs).alias("p"))
            .select("source", "record_id", "account_id", "p.*")
            .filter(~F.col("same") & (normalized_email(F.col("golden_value")) != "")).drop("same"))
