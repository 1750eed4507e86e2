"""Silver: typed, conformed tables, one per feed.

Each standardizer is one projection: fields are flattened, renamed, cast with
strict rules (a malformed id becomes NULL and is caught by the quality rules)
and lower-cased where the feed's rules say so.  Nothing is trimmed.
No shuffle happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import lower_text, parse_loose_utc, strict_int


def conform(df: DataFrame, fields: list[tuple[str, Column]], carry: tuple[str, ...] = ()) -> DataFrame:
    """Select, cast and rename in one projection: ``[(name, expression), ...]``.

    ``carry`` names input columns passed through unchanged after the fields,
    such as lineage columns (source file, line number).
    """
    return df.select(*[expr.alias(name) for name, expr in fields], *[F.col(c) for c in carry])


def flatten_struct(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Lift the members of a struct column to top-level columns."""
    members = df.schema[column].dataType.names
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, *[F.col(f"{column}.{m}").alias(prefix + m) for m in members])


def merge_renamed(df: DataFrame, candidates: list[str]) -> Column:
    """First non-NULL of the candidate fields present in the schema.

    ``candidates`` are dotted paths in order of preference; missing ones are
    skipped, so a schema that lacks one spelling still resolves.
    """
    present = []
    for path in candidates:
        head, *rest = path.split(".")
        if head not in df.columns:
            continue
        dtype = df.schema[head].dataType
        if rest and rest[0] not in getattr(dtype, "names", []):
            continue
        present.append(F.col(path))
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*present) if len(present) > 1 else present[0]


def normalize_case(df: DataFrame, columns: list[str]) -> DataFrame:
    """Lower-case the chosen columns; never trims."""
    return df.withColumns({c: lower_text(F.col(c)) for c in columns})


def _ingested(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def std_crm_contacts(bronze: DataFrame, as_of=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed CRM contacts; corrupt lines give no row.

    The phone field was renamed during the feed's life: ``phone_primary``
    wins over ``primary_phone``.  Names keep their case.
    """
    src = bronze.filter(F.col("_corrupt_record").isNull()) if "_corrupt_record" in bronze.columns \
        else bronze
    phone = merge_renamed(src, ["contact.phone_primary", "contact.primary_phone"])
    return conform(src, [
        ("account_id", strict_int(F.col("account_id"))),
        ("address", lower_text(F.col("addr_line1"))),
        ("city", lower_text(F.col("city"))),
        ("contact_id", F.col("contact.contact_id")),
        ("email", lower_text(F.col("contact.email"))),
        ("first_name", F.col("contact.first_name")),
        ("last_name", F.col("contact.last_name")),
        ("phone", phone),
        ("country_code", F.col("country_code")),
        ("postal_code", F.col("postal").cast("string")),
        ("updated_at", F.col("updated_at").cast("timestamp")),
        ("dt", F.col("dt").cast("date")),
        ("ingestion_date", _ingested(as_of)),
    ], carry)


def std_marketing(bronze: DataFrame, as_of=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed leads: email, names and region lower-cased; created_at parsed as UTC."""
    return conform(bronze, [
        ("lead_id", F.col("lead_id")),
        ("email", lower_text(F.col("email"))),
        ("first_name", lower_text(F.col("first_name"))),
        ("last_name", lower_text(F.col("last_name"))),
        ("country_code", F.col("country_code")),
        ("region", lower_text(F.col("region"))),
        ("utm_campaign", F.col("utm_campaign")),
        ("created_at", parse_loose_utc(F.col("created_at"))),
        ("dt", F.col("dt").cast("date")),
        ("ingestion_date", _ingested(as_of)),
    ], carry)


def std_billing(bronze: DataFrame, as_of=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed invoices: names, email and address lower-cased, city as landed."""
    return conform(bronze, [
        ("account_id", strict_int(F.col("account_id"))),
        ("first_name", lower_text(F.col("first_name"))),
        ("last_name", lower_text(F.col("last_name"))),
        ("email", lower_text(F.col("email"))),
        ("domain", F.col("domain")),
        ("phone", F.col("phone")),
        ("address", lower_text(F.col("addr_line1"))),
        ("city", F.col("city")),
        ("postal_code", F.col("postal")),
        ("country_code", F.col("country_code")),
        ("customer_key", F.col("customer_key")),
        ("invoice_id", F.col("invoice_id")),
        ("amount", F.col("amount").cast("decimal(12,2)")),
        ("currency", F.col("currency")),
        ("status", F.col("status")),
        ("invoice_date", F.col("invoice_date").cast("date")),
        ("ingestion_date", _ingested(as_of)),
    ], carry)


def std_support(bronze: DataFrame, as_of=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed tickets; raw case, emoji and newlines kept; corrupt lines give no row."""
    src = bronze.filter(F.col("_corrupt_record").isNull()) if "_corrupt_record" in bronze.columns \
        else bronze
    return conform(src, [
        ("account_id", strict_int(F.col("account_id"))),
        ("csat", F.col("csat")),
        ("merge_ref", F.col("merge_ref")),
        ("priority", F.col("priority")),
        ("requester_email", F.col("requester_email")),
        ("ticket_text", F.col("text")),
        ("ticket_id", F.col("ticket_id")),
        ("created_at", F.col("created_at").cast("timestamp")),
        ("dt", F.col("dt").cast("date")),
        ("ingestion_date", _ingested(as_of)),
    ], carry)


STANDARDIZERS = {
    "crm": std_crm_contacts,
    "marketing": std_marketing,
    "billing": std_billing,
    "support": std_support,
}
