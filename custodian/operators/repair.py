"""Repair of quarantined records with valid values that other records of the account hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import date_start_utc, has_ascii_letter
from custodian.operators.quality import feed_invalid

FILLED = ("email", "phone", "country_code")


def account_values(crm_valid: DataFrame, billing_valid: DataFrame) -> DataFrame:
    """Per account its latest valid email, phone and country code.

    At one time contacts go before invoices, then the greatest value wins.  The maxima are
    taken before the shuffle, so an account with very many records costs one row per task.
    """
    rows = crm_valid.select("account_id", F.col("updated_at").alias("at"), F.lit(1).alias("rank"), *FILLED).unionByName(
        billing_valid.select("account_id", date_start_utc(F.col("invoice_date")).alias("at"), F.lit(0).alias("rank"), *FILLED))
    return (rows.filter("account_id IS NOT NULL").groupBy("account_id")
            .agg(*[F.max(F.struct("at", "rank", c))[c].alias(f"valid_{c}") for c in FILLED]))


def _faults(feed: str) -> dict[str, tuple[str, Column]]:
    """Column to fill -> (the account value it takes, whether it is faulty)."""
    if feed == "support":
        return {"requester_email": ("email", F.col("requester_email").isNull())}
    phone, country = F.col("phone"), F.col("country_code")
    return {"email": ("email", F.col("email").isNull()),
            "phone": ("phone", phone.isNull() | has_ascii_letter(phone)),
            "country_code": ("country_code", country.isNull() | (country == "XX"))}


def repaired_rows(feed: str, std: DataFrame, values: DataFrame) -> DataFrame:
    """The feed's rows that aren't valid, with faulty values filled from their account.

    Adds ``filled``, the names of the replaced values, and ``released``, whether the row
    passes the feed's rule now.  Values that the account can't supply stay as they are.
    """
    bad = std.filter(F.coalesce(feed_invalid(feed), F.lit(True))).join(values, "account_id", "left")
    fills = {c: (v, F.coalesce(faulty, F.lit(False)) & F.col(f"valid_{v}").isNotNull()) for c, (v, faulty) in _faults(feed).items()}
    filled = F.array_compact(F.array(*[F.when(fill, F.lit(v)) for v, fill in fills.values()]))
    out = bad.withColumn("filled", filled).withColumns(
        {c: F.when(F.array_contains("filled", v), F.col(f"valid_{v}")).otherwise(F.col(c)) for c, (v, _) in fills.items()})
    return out.withColumn("released", F.coalesce(~feed_invalid(feed), F.lit(False))).select(*std.columns, "filled", "released")
