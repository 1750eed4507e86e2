"""Generation jobs: a base population and dirty landing feeds sized by a key table.

The population has one account per row of the root's ``customer`` table, so
the generated volume grows with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.generate import defects as D
from custodian.generate import feeds as G
from custodian.session import run_folder
from custodian.sources.files import scan_partitioned
from custodian.sources.landing import read_table

START, DAYS = "2025-01-01", 90
ACCOUNTS_PER_FILE = 500_000
ACCOUNTS_PER_TASK = 20_000


def _customers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The base population.  Every account grows to hundreds of records, so the keys, which
    a single task may read, are first dealt to as many tasks as their number calls for."""
    keys = read_table(spark, root, "customer").select("c_custkey")
    keys = keys.repartition(1 + keys.count() // ACCOUNTS_PER_TASK, "c_custkey")
    return G.generate_customers(keys, "c_custkey", seed)


def generate_base_customers(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root)


def inject_feed_defects(spark: SparkSession, root: str) -> DataFrame:
    """CRM contacts of the base population after typos, case noise, missing and shared values,
    bad phones, time drift, the phone-field rename, next-day redeliveries and repeated rows.

    ``header`` holds the names that an export of the row's month would use for its columns."""
    rows = G.crm_contacts(_customers(spark, root), START, DAYS)
    rows = D.inject_duplicates(rows, 0.01, "contact_id", "contacts|dup", {"addr_line1": F.upper("addr_line1")})
    rows = D.inject_header_drift(rows.withColumn("_month", F.month("dt")), "_month", G.MARKETING_HEADERS)
    return rows.withColumnRenamed("_header", "header").select("account_id", "contact_id", "first_name", "last_name", "email", "phone",
                       "contact", "updated_at", "country_code", "addr_line1", "city", "postal", "dt", "header")


def generate_landing_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the four feeds as landing tables under ``out``; return their paths."""
    customers = _customers(spark, root)
    files = 1 + customers.count() // ACCOUNTS_PER_FILE
    made = {"crm": G.generate_crm(customers, START, DAYS, files_per_day=2 * files),
            "marketing": G.generate_marketing(customers, START, DAYS, files_per_day=files),
            "billing": G.generate_billing(customers, START, DAYS),
            "support": G.generate_support(customers, START, DAYS, files_per_day=2 * files)}
    paths = {}
    for feed, df in made.items():
        paths[feed] = f"{out}/{feed}_landing.parquet"
        df.write.mode("overwrite").parquet(paths[feed])
    return paths


def _files_and_rows(table: DataFrame) -> tuple[int, int]:
    per_file = table.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return tuple(per_file.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first())


def generate_dirty_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write the feeds as dated folders of JSON, CSV and Parquet files and count them back."""
    base = run_folder(spark, "generated_feeds")
    tables = generate_landing_tables(spark, root, f"{base}/landing")
    rows = []
    for feed in ("crm", "marketing", "support"):
        lines = spark.read.parquet(tables[feed])
        G.write_text_feed(lines, f"{base}/files/{feed}")
        back = scan_partitioned(spark, f"{base}/files/{feed}", "text")
        rows.append((feed, *_files_and_rows(back)))
    bil = spark.read.parquet(tables["billing"])
    G.write_billing_feed(bil, f"{base}/files/billing")
    back = scan_partitioned(spark, f"{base}/files/billing", "parquet")
    rows.append(("billing", *_files_and_rows(back)))
    return spark.createDataFrame(rows, "feed string, files bigint, rows bigint")
