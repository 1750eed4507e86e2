"""Spark jobs against their DuckDB reference SQL on the same landing tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from custodian.operators import billing as BL
from custodian.operators import profiles as P
from custodian.plans import jobs

CASES = {
    "std_billing": (jobs.std_billing, BL.STD_BILLING_SQL),
    "billing_valid_invoices": (jobs.billing_valid_invoices, BL.BILLING_VALID_INVOICES_SQL),
    "billing_quarantine_invoices": (jobs.billing_quarantine_invoices, BL.BILLING_QUARANTINE_INVOICES_SQL),
    "invoice_dedup": (jobs.invoice_dedup, BL.INVOICE_DEDUP_SQL),
    "account_monthly_billing": (jobs.account_monthly_billing, BL.ACCOUNT_MONTHLY_BILLING_SQL),
    "past_due_exposure": (jobs.past_due_exposure, BL.PAST_DUE_EXPOSURE_SQL),
    "top_customers_by_billed_amount": (jobs.top_customers_by_billed_amount,
                                       BL.TOP_CUSTOMERS_BY_BILLED_AMOUNT_SQL),
    "landing_row_counts": (jobs.landing_row_counts, P.LANDING_ROW_COUNTS_SQL),
    "landing_file_inventory": (jobs.landing_file_inventory, P.LANDING_FILE_INVENTORY_SQL),
    "phone_quality_breakdown": (jobs.phone_quality_breakdown, P.PHONE_QUALITY_BREAKDOWN_SQL),
    "corrupt_landing_lines": (jobs.corrupt_landing_lines, P.CORRUPT_LANDING_LINES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, root, name):
    fn, sql = CASES[name]
    df = fn(spark, root)
    if "ingestion_date" in df.columns:
        df = df.drop("ingestion_date")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("crm_landing", "marketing_landing", "billing_landing", "support_landing"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c != "ingestion_date"]
    want = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert _bag(got) == _bag(want)
