"""The restartable master-data update and catalog publication.

``master_data_update`` loads all new landing files into the bronze tables,
streams new bronze rows into the standardized, valid and quarantine tables
(one checkpoint per target), then recomputes the linkage and golden tables
from the full silver tables.  Every stage is exactly-once, so a rerun with no
new files changes nothing and a run stopped midway resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from custodian.operators import quality as Q
from custodian.operators import standardize as S
from custodian.operators.linkage import customers_linkage_full
from custodian.operators.survivorship import customer_candidates, golden_record
from custodian.session import job_folder
from custodian.sources.landing import FEEDS
from custodian.streaming.ingest import bronze_schema, ingest_bronze, stream_table

BRONZE_TABLES = {"crm": "crm_contacts", "marketing": "marketing_contacts", "billing": "billing",
                 "support": "support"}
STD_TABLES = {"crm": "std_crm_contacts", "marketing": "std_marketing", "billing": "std_billing",
              "support": "std_support"}
VALID_TABLES = {"crm": "std_valid_crm_contacts", "marketing": "std_valid_marketing",
                "billing": "std_valid_billing", "support": "std_valid_support"}
QUARANTINE_TABLES = {"crm": "quarantine_crm_contacts", "marketing": "quarantine_marketing",
                     "billing": "quarantine_billing", "support": "quarantine_support"}
LINKAGE_TABLE = "customers_linkage_full"
GOLDEN_TABLE = "golden_customers"
SILVER_PARTITION = {"crm": "dt", "marketing": "dt", "billing": "invoice_date", "support": "dt"}

TABLE_ORDER = [
    *BRONZE_TABLES.values(),
    *[t for f in FEEDS for t in (STD_TABLES[f], VALID_TABLES[f], QUARANTINE_TABLES[f])],
    LINKAGE_TABLE, GOLDEN_TABLE,
]


@dataclass(frozen=True)
class Warehouse:
    """Where the update keeps its tables and checkpoints (shared storage)."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


STD_COLUMNS = {
    "crm": ["account_id", "address", "city", "contact_id", "email", "first_name", "last_name",
            "phone", "country_code", "postal_code", "updated_at", "dt", "ingestion_date"],
    "marketing": ["lead_id", "email", "first_name", "last_name", "country_code", "region",
                  "utm_campaign", "created_at", "dt", "ingestion_date"],
    "billing": ["account_id", "first_name", "last_name", "email", "domain", "phone", "address",
                "city", "postal_code", "country_code", "customer_key", "invoice_id", "amount",
                "currency", "status", "invoice_date", "ingestion_date"],
    "support": ["account_id", "csat", "merge_ref", "priority", "requester_email", "ticket_text",
                "ticket_id", "created_at", "dt", "ingestion_date"],
}


def update_bronze(spark: SparkSession, root: str, wh: Warehouse, feed: str) -> None:
    name = BRONZE_TABLES[feed]
    ingest_bronze(spark, root, feed, wh.table(name), wh.checkpoint(name))


def silver_schema(spark: SparkSession, feed: str) -> T.StructType:
    """Columns of a feed's silver tables; stated, because an empty table shows none."""
    return S.STANDARDIZERS[feed](spark.createDataFrame([], bronze_schema(spark, feed))).schema


def update_std(spark: SparkSession, root: str, wh: Warehouse, feed: str) -> None:
    """Standardize the rows that are new in the feed's bronze table."""
    stream_table(spark, wh.table(BRONZE_TABLES[feed]), bronze_schema(spark, feed),
                 S.STANDARDIZERS[feed], wh.table(STD_TABLES[feed]), wh.checkpoint(STD_TABLES[feed]),
                 (SILVER_PARTITION[feed],))


def update_split(spark: SparkSession, root: str, wh: Warehouse, feed: str, name: str) -> None:
    """Add new standardized rows to the feed's valid or quarantine table."""
    keep = Q.valid_rows if name == VALID_TABLES[feed] else Q.quarantine_rows
    stream_table(spark, wh.table(STD_TABLES[feed]), silver_schema(spark, feed),
                 lambda rows: keep(rows, feed), wh.table(name), wh.checkpoint(name),
                 (SILVER_PARTITION[feed],))


def update_valid(spark: SparkSession, root: str, wh: Warehouse, feed: str) -> None:
    """Bring the feed's bronze, standardized and valid tables up to date."""
    update_bronze(spark, root, wh, feed)
    update_std(spark, root, wh, feed)
    update_split(spark, root, wh, feed, VALID_TABLES[feed])


def silver_stream(spark: SparkSession, root: str, wh: Warehouse, feed: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows newly added to a silver table."""
    reader = spark.readStream.schema(silver_schema(spark, feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(wh.table(name))


def read_silver(spark: SparkSession, root: str, wh: Warehouse, feed: str, name: str) -> DataFrame:
    schema = silver_schema(spark, feed)
    return spark.read.schema(schema).parquet(wh.table(name)).select(*STD_COLUMNS[feed])


def lasting_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that all jobs over a landing root share."""
    return Warehouse(job_folder(spark, root, "master_data"))


def silver_table(spark: SparkSession, root: str, feed: str, name: str) -> DataFrame:
    """A silver table of the root's warehouse, after loading the new landing files."""
    wh = lasting_warehouse(spark, root)
    update_bronze(spark, root, wh, feed)
    update_std(spark, root, wh, feed)
    if name != STD_TABLES[feed]:
        update_split(spark, root, wh, feed, name)
    return read_silver(spark, root, wh, feed, name)


def valid_tables(spark: SparkSession, root: str, wh: Warehouse) -> list[DataFrame]:
    """The valid CRM, billing, support and marketing rows, after loading the new landing files.

    They are filtered from the standardized tables, which spares a stream per feed.
    """
    feeds = ("crm", "billing", "support", "marketing")
    for feed in feeds:
        update_bronze(spark, root, wh, feed)
        update_std(spark, root, wh, feed)
    return [Q.valid_rows(read_silver(spark, root, wh, feed, STD_TABLES[feed]), feed) for feed in feeds]


PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def small_partitions(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """While it lasts, adaptive execution merges shuffled partitions only up to ``size``.

    For joins whose result is many times larger than what they read: the size of their
    input would give a few long tasks that hold and sort large parts of it.
    """
    before = spark.conf.get(PARTITION_SIZE)
    spark.conf.set(PARTITION_SIZE, size)
    try:
        yield
    finally:
        spark.conf.set(PARTITION_SIZE, before)


def replace_linkage(spark: SparkSession, wh: Warehouse, valid: list[DataFrame]) -> DataFrame:
    """Replace the linkage table by that of the valid CRM, billing, support and marketing rows."""
    with small_partitions(spark):
        return replace_table(spark, wh, LINKAGE_TABLE, customers_linkage_full(*valid))


def replace_table(spark: SparkSession, wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Replace a table that is computed in full from other tables; returns the written rows."""
    rows.write.mode("overwrite").parquet(wh.table(name))
    return spark.read.schema(rows.schema).parquet(wh.table(name))


def update_linkage_and_gold(spark: SparkSession, root: str, wh: Warehouse) -> None:
    """Recompute linkage and gold from the full valid tables and replace them."""
    valid = [read_silver(spark, root, wh, f, VALID_TABLES[f])
             for f in ("crm", "billing", "support", "marketing")]
    replace_linkage(spark, wh, valid)
    replace_table(spark, wh, GOLDEN_TABLE, golden_record(customer_candidates(*valid)))


def table_counts(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    silver = {tables[f]: f for tables in (STD_TABLES, VALID_TABLES, QUARANTINE_TABLES) for f in FEEDS}
    rows = []
    for name in TABLE_ORDER:
        table = (read_silver(spark, root, wh, silver[name], name) if name in silver
                 else spark.read.parquet(wh.table(name)))
        rows.append((name, table.count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def master_data_update(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Run every stage for all available landing files; report rows per table."""
    wh = Warehouse(warehouse)
    for feed in FEEDS:
        update_bronze(spark, root, wh, feed)
        update_std(spark, root, wh, feed)
        update_split(spark, root, wh, feed, VALID_TABLES[feed])
        update_split(spark, root, wh, feed, QUARANTINE_TABLES[feed])
    update_linkage_and_gold(spark, root, wh)
    return table_counts(spark, root, wh)


TIERS = {**{t: "bronze" for t in BRONZE_TABLES.values()},
         **{t: "silver" for t in STD_TABLES.values()}, LINKAGE_TABLE: "silver",
         GOLDEN_TABLE: "gold"}
COMMENTS = {
    "crm_contacts": "Raw CRM contacts ingested from JSON",
    "marketing_contacts": "Raw marketing contacts ingested from CSV",
    "billing": "Raw billing ingested from parquet",
    "support": "Raw support ingested from json",
    "std_crm_contacts": "Transformed contacts",
    "std_marketing": "Transformed marketing leads",
    "std_billing": "Transformed billing",
    "std_support": "Transformed support",
    "customers_linkage_full": "Linkage table with ALL columns from CRM, Billing, Marketing, Support",
}


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def publish_tables(spark: SparkSession, wh: Warehouse, database: str) -> DataFrame:
    """Register every table of the update in the catalog, replacing stale entries.

    Each table gets its comment, its ``quality`` tier property and its
    partition columns; partitions are recovered from the folders so the
    table reads back by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = []
    for name in TABLE_ORDER:
        qualified = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        # Partition columns are inferred from the key=value folders the
        # writers created, then their partitions are registered.
        clauses = ["USING parquet"]
        if name in COMMENTS:
            clauses.append(f"COMMENT '{_quote(COMMENTS[name])}'")
        if name in TIERS:
            clauses.append(f"TBLPROPERTIES ('quality' = '{TIERS[name]}')")
        clauses.append(f"LOCATION '{_quote(wh.table(name))}'")
        spark.sql(f"CREATE TABLE {qualified} {' '.join(clauses)}")
        part_cols = [c.name for c in spark.catalog.listColumns(qualified) if c.isPartition]
        if part_cols:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        table = spark.catalog.getTable(qualified)
        props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        out.append((name, props.get("quality"), table.description, part_cols))
    return spark.createDataFrame(
        out, "table_name string, tier string, comment string, partition_columns array<string>")
