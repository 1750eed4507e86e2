"""Builders of small landing and silver rows for tests."""

import datetime as dt

from pyspark.sql import types as T

from custodian.sources.landing import LINE_SCHEMA

LANDED = dt.datetime(2025, 1, 20, 4, 0, tzinfo=dt.timezone.utc)


def lines(spark, feed, rows):
    """rows: [(file name, line text), ...]; line numbers follow the order per file."""
    counters, out = {}, []
    for name, text in rows:
        n = counters.get(name, 0)
        counters[name] = n + 1
        out.append((f"{feed}/dt=2025-01-20/{name}", n, dt.date(2025, 1, 20), LANDED, text))
    return spark.createDataFrame(out, LINE_SCHEMA)


CRM_STD = T.StructType([
    T.StructField("account_id", T.IntegerType()), T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("contact_id", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("postal_code", T.StringType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("dt", T.DateType()),
    T.StructField("ingestion_date", T.TimestampType()),
])
BILLING_STD = T.StructType([
    T.StructField("account_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("domain", T.StringType()), T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("customer_key", T.StringType()), T.StructField("invoice_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)), T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("invoice_date", T.DateType()),
    T.StructField("ingestion_date", T.TimestampType()),
])
SUPPORT_STD = T.StructType([
    T.StructField("account_id", T.IntegerType()), T.StructField("csat", T.StringType()),
    T.StructField("merge_ref", T.StringType()), T.StructField("priority", T.StringType()),
    T.StructField("requester_email", T.StringType()), T.StructField("ticket_text", T.StringType()),
    T.StructField("ticket_id", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("dt", T.DateType()), T.StructField("ingestion_date", T.TimestampType()),
])
MARKETING_STD = T.StructType([
    T.StructField("lead_id", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
    T.StructField("country_code", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("utm_campaign", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("dt", T.DateType()), T.StructField("ingestion_date", T.TimestampType()),
])


def frame(spark, schema, rows):
    """rows: dicts of the columns that matter; others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
