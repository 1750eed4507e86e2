"""Links between leads and accounts while both feeds stream in.

What is kept of either stream is the first arrival of each email per lead and per account.  A
link is known once both sides hold the email, however far apart they landed.  First arrivals
are minima, so neither the order of the files nor their batches change a link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions import normalized_email, split_csv_line
from custodian.operators import bronze as B
from custodian.operators import quality as Q
from custodian.plans.layers import standardize_landing
from custodian.sources.landing import LINE_SCHEMA
from custodian.streaming.ingest import attach_headers, file_headers
from custodian.streaming.sources import landing_stream
from custodian.streaming.tables import read_batches, write_batch


def _arrivals_schema(key: str, kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(key, kind), T.StructField("email", T.StringType()), T.StructField("seen_at", T.TimestampType())])


LEADS = _arrivals_schema("lead_id", T.StringType())
ACCOUNTS = _arrivals_schema("account_id", T.IntegerType())


def first_arrivals(rows: DataFrame, key: str, time: str) -> DataFrame:
    return rows.groupBy(key, "email").agg(F.min(time).alias("seen_at"))


def _keep_arrivals(rows: DataFrame, key: str, path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_arrivals(batch, key, "landed_at"), path, batch_id)

    query = (rows.select(key, normalized_email(F.col("email")).alias("email"), "landed_at").writeStream
             .foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def link_arrivals(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """(lead_id, account_id, linked_at, lead_seen_at, contact_seen_at) from first arrivals."""
    lead_seen = leads.groupBy("lead_id").agg(F.min("seen_at").alias("lead_seen_at"))
    contact_seen = accounts.groupBy("account_id").agg(F.min("seen_at").alias("contact_seen_at"))
    both = (leads.filter("email <> ''").withColumnRenamed("seen_at", "lead_at")
            .join(accounts.filter("email <> ''").withColumnRenamed("seen_at", "contact_at"), "email"))
    links = both.groupBy("lead_id", "account_id").agg(F.min(F.greatest("lead_at", "contact_at")).alias("linked_at"))
    return links.join(lead_seen, "lead_id").join(contact_seen, "account_id").select(
        "lead_id", "account_id", "linked_at", "lead_seen_at", "contact_seen_at")


def stream_lead_linking(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Take in all new landing files of both feeds; return every link known by then."""
    headed = attach_headers(spark, landing_stream(spark, root, "marketing"), f"{base}/headers")
    lines = (spark.readStream.schema(LINE_SCHEMA).parquet(headed)
             .join(file_headers(spark, f"{base}/headers"), "source_file", "left"))
    leads = B.bind_repaired(lines.withColumn("_fields", split_csv_line(F.col("value"))), ("landed_at",))
    _keep_arrivals(leads.filter("lead_id IS NOT NULL AND email IS NOT NULL"), "lead_id", f"{base}/leads", f"{base}/leads_checkpoint")
    contacts = Q.valid_rows(standardize_landing("crm", landing_stream(spark, root, "crm"), lineage=True), "crm")
    _keep_arrivals(contacts, "account_id", f"{base}/accounts", f"{base}/accounts_checkpoint")
    return link_arrivals(first_arrivals(read_batches(spark, f"{base}/leads", LEADS), "lead_id", "seen_at"),
                         first_arrivals(read_batches(spark, f"{base}/accounts", ACCOUNTS), "account_id", "seen_at"))
