"""Landing tables.

A landing root holds one table per feed.  The text feeds (CRM and support JSON
lines, marketing CSV lines) are stored one row per line of a landing file:
``source_file, line_no, dt, landed_at, value``.  Billing is stored one row per
invoice row with ``source_file`` and ``landed_at``.  Steward match decisions
sit beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_FEEDS = ("crm", "marketing", "support")
FEEDS = ("crm", "marketing", "billing", "support")

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

BILLING_LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("addr_line1", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postal", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
])


def landing_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}_landing.parquet"


def landing_schema(feed: str) -> T.StructType:
    return BILLING_LANDING_SCHEMA if feed == "billing" else LINE_SCHEMA


def read_landing(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Batch read of one feed's landing table."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    return spark.read.parquet(landing_path(root, feed))


def read_review_decisions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/review_decisions.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any other table of the root, by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
