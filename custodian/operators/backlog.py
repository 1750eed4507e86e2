"""Quarantined records and whether a valid version has arrived since."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.operators import quality as Q
from custodian.operators.history import latest_contact_version, latest_lead_snapshot

RECORD_IDS = {"crm": ("contact_id", "dt"), "billing": ("invoice_id", "invoice_date"),
              "support": ("ticket_id", "dt"), "marketing": ("lead_id", "dt")}


def quarantine_backlog(std: dict[str, DataFrame]) -> DataFrame:
    """One row per quarantined record, ``resolved`` once its data is right and ``open`` until then.

    Contacts and leads are judged by their latest version.  An invoice or ticket is
    resolved by any valid row.  ``std["marketing"]`` holds leads with repaired headers.
    """
    resolving = {
        "crm": Q.valid_rows(latest_contact_version(std["crm"]), "crm"),
        "billing": Q.valid_rows(std["billing"], "billing"),
        "support": Q.valid_rows(std["support"], "support"),
        "marketing": Q.valid_rows(latest_lead_snapshot(std["marketing"]), "marketing"),
    }
    parts = []
    for feed, (record, day) in RECORD_IDS.items():
        bad = Q.quarantine_rows(std[feed], feed).select(F.col(record).alias("record_id"), F.col(day).alias("day"),
                                                        F.lit(False).alias("valid"))
        good = resolving[feed].select(F.col(record).alias("record_id"), F.lit(None).cast("date").alias("day"),
                                      F.lit(True).alias("valid"))
        parts.append(bad.unionByName(good).withColumn("feed", F.lit(feed)))
    rows = reduce(DataFrame.unionByName, parts).filter(F.col("record_id").isNotNull())
    return (rows.groupBy("feed", "record_id")
            .agg(F.count_if(~F.col("valid")).alias("quarantined_rows"), F.min("day").alias("first_dt"),
                 F.max("day").alias("last_dt"),
                 F.when(F.bool_or("valid"), "resolved").otherwise("open").alias("status"))
            .filter(F.col("quarantined_rows") > 0))
