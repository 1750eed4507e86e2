"""Streaming and table-writing jobs: ``(spark, root)`` in, result DataFrame out.

Each job keeps its tables and checkpoints in one lasting folder per landing root,
so a later call loads only new landing files and a stopped one resumes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.operators import summary as SM
from custodian.operators.billing import invoice_dedup
from custodian.operators.survivorship import customer_candidates, golden_record
from custodian.plans.layers import Layers
from custodian.session import job_folder, run_folder, stored
from custodian.sinks import files as FS
from custodian.sources.landing import FEEDS, read_landing
from custodian.streaming import history as HS
from custodian.streaming import lead_links as LL
from custodian.streaming import summaries as SU
from custodian.streaming import update as U
from custodian.streaming import upsert as UP
from custodian.streaming.ingest import ingest_files, read_bronze


def _bronze_ingest(spark: SparkSession, root: str, feed: str) -> DataFrame:
    wh = U.lasting_warehouse(spark, root)
    U.update_bronze(spark, root, wh, feed)
    return read_bronze(spark, feed, wh.table(U.BRONZE_TABLES[feed]))


def bronze_crm_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "crm")


def bronze_marketing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "marketing")


def bronze_billing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "billing")


def bronze_support_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "support")


def std_crm_contacts(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "crm", U.STD_TABLES["crm"])


def std_marketing(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "marketing", U.STD_TABLES["marketing"])


def std_billing(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "billing", U.STD_TABLES["billing"])


def std_support(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "support", U.STD_TABLES["support"])


def crm_valid_contacts(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "crm", U.VALID_TABLES["crm"])


def crm_quarantine_contacts(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "crm", U.QUARANTINE_TABLES["crm"])


def marketing_valid_leads(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "marketing", U.VALID_TABLES["marketing"])


def marketing_quarantine_leads(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "marketing", U.QUARANTINE_TABLES["marketing"])


def billing_valid_invoices(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "billing", U.VALID_TABLES["billing"])


def billing_quarantine_invoices(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "billing", U.QUARANTINE_TABLES["billing"])


def support_valid_tickets(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "support", U.VALID_TABLES["support"])


def support_quarantine_tickets(spark: SparkSession, root: str) -> DataFrame:
    return U.silver_table(spark, root, "support", U.QUARANTINE_TABLES["support"])


def customers_linkage_full(spark: SparkSession, root: str) -> DataFrame:
    wh = U.lasting_warehouse(spark, root)
    return U.replace_linkage(spark, wh, U.valid_tables(spark, root, wh))


def golden_customer_records(spark: SparkSession, root: str) -> DataFrame:
    wh = U.lasting_warehouse(spark, root)
    return U.replace_table(spark, wh, U.GOLDEN_TABLE, golden_record(customer_candidates(*U.valid_tables(spark, root, wh))))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    wh = U.lasting_warehouse(spark, root)
    crm, billing, support, marketing = U.valid_tables(spark, root, wh)
    candidates = stored(customer_candidates(crm, billing, support, marketing), "customer_candidates")
    summary = SM.customer_summary(candidates, invoice_dedup(billing))
    return U.replace_table(spark, wh, "customer_360", SM.customer_360(golden_record(candidates), summary))


def master_data_update(spark: SparkSession, root: str) -> DataFrame:
    return U.master_data_update(spark, root, U.lasting_warehouse(spark, root).root)


def publish_catalog_tables(spark: SparkSession, root: str, database: str = "masterdata") -> DataFrame:
    warehouse = U.lasting_warehouse(spark, root)
    U.master_data_update(spark, root, warehouse.root)
    return U.publish_tables(spark, warehouse, database)


def daily_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, root, "daily_quality_summary")
    return SU.daily_quality_summary(spark, root, U.lasting_warehouse(spark, root), base)


def hourly_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, root, "hourly_landing_volume")
    return SU.hourly_landing_volume(spark, root, f"{base}/state", f"{base}/checkpoint")


def stream_redelivered_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, root, "redelivered_line_dedup")
    return SU.stream_redelivered_line_dedup(spark, root, f"{base}/table", f"{base}/checkpoint")


def landing_roundtrip_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the standardized feeds to partitioned folders and verify the read-back."""
    layers = Layers(spark, root)
    base = run_folder(spark, "landing_export")
    plan = [("crm", "json", "dt"), ("support", "json", "dt"), ("marketing", "csv", "dt"),
            ("billing", "parquet", "invoice_date")]
    writers = {"json": FS.write_json, "csv": FS.write_csv, "parquet": FS.write_parquet}
    readers = {"json": FS.read_json, "csv": FS.read_csv, "parquet": FS.read_parquet}
    rows = []
    for feed, fmt, part in plan:
        std = layers.std(feed).drop("ingestion_date")
        path = f"{base}/{feed}"
        writers[fmt](std, path, [part])
        back = readers[fmt](spark, path, std.schema).select(*std.columns)
        rows.append((feed, std.count(), back.count(), FS.bag_difference_count(std, back)))
    return spark.createDataFrame(
        rows, "feed string, rows_written bigint, rows_read bigint, mismatched bigint")


def file_ingest_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the landing records as real files, load those twice and compare with bronze, by feed and day."""
    base, out = run_folder(spark, "landing_files"), []
    for feed in FEEDS:
        records, path, day = read_landing(spark, root, feed), f"{base}/{feed}", "dt"
        if feed == "billing":
            FS.write_parquet(records.drop("source_file", "landed_at"), path, ["invoice_date"])
            day = "invoice_date"
        else:
            FS.write_landing_files(records, path)
        for _ in range(2):  # the second load finds nothing new
            ingest_files(spark, path, feed, f"{base}/bronze_{feed}", f"{base}/checkpoint_{feed}")
        loaded = read_bronze(spark, feed, f"{base}/bronze_{feed}").drop("ingestion_date")
        apart = FS.bag_differences(loaded, _bronze_ingest(spark, root, feed).drop("ingestion_date"), day)
        counts = [F.count_if(F.col(c).isNotNull()) if c in loaded.columns else F.lit(0).cast("bigint")
                  for c in ("_rescued", "_corrupt_record")]
        rows = loaded.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), counts[0].alias("rescued"), counts[1].alias("corrupt"))
        out.append(apart.join(rows, day, "left").select(
            F.lit(feed).alias("feed"), F.col(day).alias("dt"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "rescued", "corrupt")], "mismatched"))
    return reduce(DataFrame.unionByName, out)


def stream_lead_linking(spark: SparkSession, root: str) -> DataFrame:
    """Leads and the accounts that share an email, with the time each link became known."""
    return LL.stream_lead_linking(spark, root, job_folder(spark, root, "lead_links"))


def golden_record_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, root, "golden_upsert")
    return UP.golden_record_upsert(spark, root, U.lasting_warehouse(spark, root), base)


def contact_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    base = job_folder(spark, root, "contact_history")
    return HS.contact_history_scd2(spark, root, U.lasting_warehouse(spark, root), base)
