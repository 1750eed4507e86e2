"""Cheap estimates at scale: distinct counts, quantiles and frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions import normalized_email


def approx_distinct_emails(emails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed: exact non-NULL email rows and a HyperLogLog++ distinct estimate.

    ``emails`` holds ``feed`` and raw ``email``.  The sketch merges partially
    on every task, so the shuffle carries one sketch per feed and task.
    """
    norm = normalized_email(F.col("email"))
    return (emails.filter(F.col("email").isNotNull())
            .groupBy("feed")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(norm, rsd).cast("double").alias("approx_emails")))


def approx_quantiles(df: DataFrame, group: str, value: str,
                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per group (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col(value).cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (df.groupBy(group).agg(F.count(F.lit(1)).alias("invoices"), q.alias("__q"))
            .select(group, "invoices", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]))


def approx_invoice_amount_quantiles(invoices: DataFrame) -> DataFrame:
    rows = invoices.filter(F.col("currency").isNotNull() & F.col("amount").isNotNull())
    return approx_quantiles(rows, "currency", "amount")


def top_email_domains(emails: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent email domains.

    Domains are counted exactly with a partial aggregation (one row per domain
    and task), which is already within any error bound; the top ``k`` is then
    taken with a per-task group limit before the final sort.
    """
    norm = normalized_email(F.col("email"))
    domains = (emails.select(norm.alias("e")).filter(F.col("e").contains("@"))
               .select(F.substring_index("e", "@", -1).alias("domain")))
    counts = domains.groupBy("domain").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("domain").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "domain", F.col("n").cast("double").alias("approx_rows")))
