"""Incremental golden records: merge only customers whose candidates changed.

Golden records are chosen from the valid silver tables.  The customers whose candidates
a micro-batch of new valid rows can change are

* the accounts of new CRM, billing and support rows;
* the accounts that hold an email of a new lead;
* every email of a new lead, and every email on any row of the accounts above, because
  a lead without a matching account is a customer under its own email.

Their golden rows are computed from all valid rows and merged into the golden table; ids
that no longer exist are deleted.  The result after any split of the input into batches
equals the golden records computed over all of it at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.operators.survivorship import Rule, customer_candidates, golden_record
from custodian.streaming import update as U
from custodian.streaming.tables import merge_rows, read_merged

KEY = "customer_unique_id"
GOLDEN_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in (KEY, "email", "phone", "first_name", "last_name")],
    T.StructField("updated_at", T.TimestampType()),
])
FEED_ORDER = ("crm", "billing", "support", "marketing")


def contact_points(feed: str, rows: DataFrame) -> DataFrame:
    """(id, email) of silver rows: the account as text, NULL for leads, and the row's email."""
    account = F.lit(None) if feed == "marketing" else F.col("account_id")
    email = "requester_email" if feed == "support" else "email"
    return rows.select(account.cast("string").alias("id"), F.col(email).alias("email"))


def affected_customers(new: DataFrame, points: DataFrame) -> DataFrame:
    """Ids whose candidates the new contact points can change; ``points`` are those of all accounts."""
    # Points that lack a side match nothing.  Without them both joins need the same rows, which are gathered once.
    points = points.filter("id IS NOT NULL AND email IS NOT NULL").distinct()
    leads = new.filter("id IS NULL").select("email").distinct()
    accounts = new.select("id").filter("id IS NOT NULL").unionByName(
        points.join(leads, "email", "left_semi").select("id")).distinct()
    emails = leads.unionByName(points.join(accounts, "id", "left_semi").select("email"))
    return (accounts.select(F.col("id").alias(KEY)).unionByName(emails.select(F.col("email").alias(KEY)))
            .filter(F.col(KEY).isNotNull()).distinct())


def listed_once(leads: DataFrame) -> DataFrame:
    """The leads without their repeats: the feed lists every lead again each day, mostly unchanged.

    Only what golden records are chosen by is compared, and a repeat never changes the choice.
    """
    return leads.select("lead_id", "email", "first_name", "last_name", "created_at").distinct()


def golden_record_upsert(spark: SparkSession, root: str, wh: U.Warehouse, base: str,
                         policy: dict[str, Rule] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Load new landing files and merge the customers they touch into the golden table."""
    table = f"{base}/golden"
    for feed in FEED_ORDER:
        U.update_valid(spark, root, wh, feed)

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = [U.read_silver(spark, root, wh, f, U.VALID_TABLES[f]) for f in FEED_ORDER]
        points = reduce(DataFrame.unionByName, map(contact_points, FEED_ORDER[:3], valid[:3]))
        touched = affected_customers(batch, points).checkpoint()
        # Chosen before the join: a placeholder email with very many leads meets it as one row.
        golden = golden_record(customer_candidates(*valid[:3], listed_once(valid[3])), KEY, policy).join(touched, KEY, "left_semi")
        merge_rows(spark, table, GOLDEN_SCHEMA, KEY, touched, golden)

    new = reduce(DataFrame.unionByName, [
        contact_points(f, U.silver_stream(spark, root, wh, f, U.VALID_TABLES[f], max_files_per_trigger)) for f in FEED_ORDER])
    query = (new.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_merged(spark, table, GOLDEN_SCHEMA, KEY)
