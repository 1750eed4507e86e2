"""Revenue of marketing campaigns: each invoice counts for the one that reached its customer last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions import normalized_email


def last_campaigns(days: DataFrame, leads: DataFrame) -> DataFrame:
    """``days`` (email, day), each once, with the campaign of the email's last lead up to that day.

    Leads are first reduced to one per email and day, so an email that holds a large
    share of them has no more rows than there are days.  Of one day's leads the latest
    created counts, then the greatest campaign.
    """
    best = F.max(F.struct("created_at", "utm_campaign"))
    reached = (leads.select(normalized_email(F.col("email")).alias("email"), "dt", "created_at", "utm_campaign")
               .filter("email <> '' AND utm_campaign <> '' AND dt IS NOT NULL")
               .groupBy("email", F.col("dt").alias("day")).agg(best["utm_campaign"].alias("utm_campaign")))
    line = (days.select("email", "day", F.lit(None).cast("string").alias("utm_campaign"), F.lit(True).alias("asked"))
            .unionByName(reached.withColumn("asked", F.lit(False))))
    so_far = (Window.partitionBy("email").orderBy("day", "asked")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (line.withColumn("utm_campaign", F.last("utm_campaign", ignorenulls=True).over(so_far))
            .filter("asked").drop("asked"))


def campaign_revenue(invoices: DataFrame, leads: DataFrame) -> DataFrame:
    """Invoices and amounts per campaign, month and currency; each invoice is credited once.

    Invoices that no campaign preceded, or that lack an email or a date, are under a NULL
    campaign, so the sums over all campaigns are those of ``invoices``.
    """
    sold = (invoices.groupBy(normalized_email(F.col("email")).alias("email"), F.col("invoice_date").alias("day"), "currency")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount")))
    days = sold.filter("email <> '' AND day IS NOT NULL").select("email", "day").distinct()
    return (sold.join(last_campaigns(days, leads), ["email", "day"], "left")
            .groupBy("utm_campaign", F.trunc("day", "month").alias("month"), "currency")
            .agg(F.sum("invoices").alias("invoices"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount")))
