"""Invoice reports over deduplicated invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns that decide which copy of a duplicated invoice is kept, in order.
INVOICE_PREFERENCE = ("invoice_date", "amount", "status", "currency", "address", "email", "phone")
INVOICE_COLUMNS = ("account_id", "first_name", "last_name", "email", "domain", "phone", "address",
                   "city", "postal_code", "country_code", "customer_key", "invoice_id", "amount",
                   "currency", "status", "invoice_date")


def invoice_dedup(billing_valid: DataFrame) -> DataFrame:
    """One row per invoice id: the copy with the greatest preference tuple.

    A ``max`` over a struct keeps the greatest copy (NULL lowest, strings in
    binary order); remaining columns extend the struct so the choice is total.
    The aggregate is partial, so a much-repeated invoice costs one row per map
    task before the shuffle.
    """
    rest = [c for c in INVOICE_COLUMNS if c not in INVOICE_PREFERENCE and c != "invoice_id"]
    key = F.struct(*[F.col(c) for c in INVOICE_PREFERENCE], *[F.col(c) for c in rest])
    best = (billing_valid.filter(F.col("invoice_id").isNotNull())
            .groupBy("invoice_id")
            .agg(F.max(key).alias("best"), F.count(F.lit(1)).alias("copies")))
    return best.select(*[F.col("invoice_id") if c == "invoice_id" else F.col(f"best.{c}").alias(c)
                         for c in INVOICE_COLUMNS], "copies")


def _sum_or_zero(expr) -> F.Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast("decimal(22,2)")


def account_monthly_billing(invoices: DataFrame) -> DataFrame:
    """Invoiced, paid, open and past-due amounts per account, month and currency."""
    amt, status = F.col("amount"), F.col("status")
    return (invoices.filter(F.col("account_id").isNotNull())
            .groupBy("account_id", F.trunc("invoice_date", "month").alias("month"), "currency")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 _sum_or_zero(amt).alias("amount"),
                 _sum_or_zero(F.when(status == "PAID", amt)).alias("paid_amount"),
                 _sum_or_zero(F.when(status == "OPEN", amt)).alias("open_amount"),
                 _sum_or_zero(F.when(status == "PAST_DUE", amt)).alias("past_due_amount")))


def past_due_exposure(invoices: DataFrame) -> DataFrame:
    """Past-due count, total and oldest date per account and currency."""
    return (invoices.filter(F.col("account_id").isNotNull() & (F.col("status") == "PAST_DUE"))
            .groupBy("account_id", "currency")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 _sum_or_zero(F.col("amount")).alias("amount"),
                 F.min("invoice_date").alias("oldest_invoice_date")))


def top_customers_by_billed_amount(invoices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest total per currency.

    A ``row_number() <= k`` filter lets Spark insert a per-task group limit
    before the shuffle, so each map task forwards at most ``k`` rows per
    currency however many accounts there are.
    """
    totals = (invoices.filter(F.col("account_id").isNotNull() & F.col("currency").isNotNull()
                              & F.col("amount").isNotNull())
              .groupBy("currency", "account_id")
              .agg(F.sum("amount").cast("decimal(22,2)").alias("total"),
                   F.count(F.lit(1)).alias("invoices")))
    w = Window.partitionBy("currency").orderBy(F.col("total").desc(), F.col("account_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("currency", F.col("rank").cast("int").alias("rank"), "account_id", "total",
                    "invoices"))


# Reference SQL (DuckDB dialect) over the billing landing table, used as an
# independent check of the Spark jobs above.
STD_BILLING_SQL = """
SELECT CASE WHEN regexp_matches(account_id, '^[+-]?[0-9]+$') THEN TRY_CAST(account_id AS INTEGER) END AS account_id,
       lower(first_name) AS first_name, lower(last_name) AS last_name, lower(email) AS email,
       domain, phone, lower(addr_line1) AS address, city, postal AS postal_code, country_code,
       customer_key, invoice_id, amount, currency, status, invoice_date,
       CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM billing_landing
"""

BILLING_RULE_SQL = """(account_id IS NULL OR email IS NULL OR country_code = 'XX' OR phone IS NULL
                       OR regexp_matches(phone, '[A-Za-z]'))"""

BILLING_VALID_INVOICES_SQL = f"SELECT * FROM ({STD_BILLING_SQL}) s WHERE NOT {BILLING_RULE_SQL}"

BILLING_QUARANTINE_INVOICES_SQL = f"SELECT * FROM ({STD_BILLING_SQL}) s WHERE {BILLING_RULE_SQL}"

INVOICE_DEDUP_SQL = f"""
WITH v AS ({BILLING_VALID_INVOICES_SQL}),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY invoice_id) AS copies,
         row_number() OVER (PARTITION BY invoice_id ORDER BY
           invoice_date DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST,
           currency DESC NULLS LAST, address DESC NULLS LAST, email DESC NULLS LAST,
           phone DESC NULLS LAST, account_id DESC NULLS LAST, first_name DESC NULLS LAST,
           last_name DESC NULLS LAST, domain DESC NULLS LAST, city DESC NULLS LAST,
           postal_code DESC NULLS LAST, country_code DESC NULLS LAST,
           customer_key DESC NULLS LAST) AS r
  FROM v WHERE invoice_id IS NOT NULL)
SELECT account_id, first_name, last_name, email, domain, phone, address, city, postal_code,
       country_code, customer_key, invoice_id, amount, currency, status, invoice_date, copies
FROM ranked WHERE r = 1
"""

ACCOUNT_MONTHLY_BILLING_SQL = f"""
SELECT account_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, currency,
       count(*) AS invoices,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'OPEN'), 0) AS DECIMAL(22,2)) AS open_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'PAST_DUE'), 0) AS DECIMAL(22,2)) AS past_due_amount
FROM ({INVOICE_DEDUP_SQL}) d
WHERE account_id IS NOT NULL
GROUP BY ALL
"""

PAST_DUE_EXPOSURE_SQL = f"""
SELECT account_id, currency, count(*) AS invoices,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount,
       min(invoice_date) AS oldest_invoice_date
FROM ({INVOICE_DEDUP_SQL}) d
WHERE account_id IS NOT NULL AND status = 'PAST_DUE'
GROUP BY ALL
"""

TOP_CUSTOMERS_BY_BILLED_AMOUNT_SQL = f"""
WITH t AS (
  SELECT currency, account_id, CAST(sum(amount) AS DECIMAL(22,2)) AS total, count(*) AS invoices
  FROM ({INVOICE_DEDUP_SQL}) d
  WHERE account_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY total DESC, account_id) AS rank FROM t)
SELECT currency, CAST(rank AS INTEGER) AS rank, account_id, total, invoices FROM r WHERE rank <= 10
"""
