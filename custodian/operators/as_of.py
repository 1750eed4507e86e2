"""Values that were in force at a moment in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions import date_start_utc

CONTACT = {"contact_id": "contact_id", "email": "contact_email", "phone": "contact_phone",
           "address": "contact_address", "valid_from": "valid_from"}


def contacts_in_force(days: DataFrame, history: DataFrame) -> DataFrame:
    """``days`` (account_id, invoice_date), each once, with the contact version in force when the day ended.

    Days and versions of an account are laid on one time line, on which a day takes the
    version before it.  That one may have moved to another account since; only such days
    are compared with all the account's versions.
    """
    version = F.struct(*[F.col(c) for c in CONTACT], "valid_to")
    versions = history.filter("account_id IS NOT NULL").select("account_id", version.alias("version"))
    moment = date_start_utc(F.date_add("invoice_date", 1))
    asked = days.select("account_id", "invoice_date", moment.alias("moment"))
    line = asked.withColumn("version", F.lit(None).cast(versions.schema["version"].dataType)).unionByName(
        versions.select("account_id", F.lit(None).cast("date").alias("invoice_date"),
                        F.col("version.valid_from").alias("moment"), "version"))
    # At one instant the smallest contact_id comes last, and days come after all versions.
    order = Window.partitionBy("account_id").orderBy(
        "moment", F.col("invoice_date").isNotNull(), F.col("version.contact_id").desc())
    before = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = line.withColumn("version", before).filter("invoice_date IS NOT NULL")
    ended = F.coalesce(F.col("version.valid_to") <= F.col("moment"), F.lit(False))
    late = (found.filter(ended).select("account_id", "invoice_date", "moment").join(versions, "account_id")
            .filter((F.col("version.valid_from") <= F.col("moment"))
                    & F.coalesce(F.col("version.valid_to") > F.col("moment"), F.lit(True))))
    latest = late.groupBy("account_id", "invoice_date", "version.valid_from").agg(F.min_by("version", "version.contact_id").alias("version")) \
        .groupBy("account_id", "invoice_date").agg(F.max_by("version", "valid_from").alias("version"))
    return found.filter(~ended).select("account_id", "invoice_date", "version").unionByName(latest)


def invoice_contact_as_of(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Every invoice once, with the account's contact details of its day; later updates change nothing.

    All invoices of an account and day share their contact, so an account with very many
    invoices costs the lookup no more than its days.
    """
    days = invoices.select("account_id", "invoice_date").filter("account_id IS NOT NULL AND invoice_date IS NOT NULL").distinct()
    return invoices.join(contacts_in_force(days, history), ["account_id", "invoice_date"], "left").select(
        "invoice_id", "account_id", "invoice_date", "amount", "currency",
        *[F.col(f"version.{source}").alias(name) for source, name in CONTACT.items()])
