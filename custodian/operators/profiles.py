"""Data-quality profiles of the landing and standardized tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions import is_single_json_object, normalized_email
from custodian.operators.quality import failed_parts, feed_invalid, feed_rules

RECORD_ID = {"crm": "contact_id", "marketing": "lead_id", "billing": "invoice_id",
             "support": "ticket_id"}
EMAIL = {"crm": "email", "marketing": "email", "billing": "email", "support": "requester_email"}
DATE = {"crm": "dt", "marketing": "dt", "billing": "invoice_date", "support": "dt"}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(df: DataFrame, ids: list[str], pairs: list[tuple[str, list[Column]]],
             names: list[str]) -> DataFrame:
    """One output row per (label, values) pair from one aggregated row."""
    structs = [F.struct(F.lit(label).alias(names[0]),
                        *[v.alias(n) for v, n in zip(values, names[1:])])
               for label, values in pairs]
    return df.select(*ids, F.explode(F.array(*structs)).alias("__p")).select(*ids, "__p.*")


def feed_null_profile(std_tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and empty-string counts per column of every standardized table."""
    out = []
    for feed, df in std_tables.items():
        cols = [f for f in df.schema.fields if f.name != "ingestion_date"]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in cols:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
            empty = F.count_if(F.col(f.name) == "") if isinstance(f.dataType, T.StringType) \
                else F.lit(0).cast("bigint")
            aggs.append(empty.alias(f"e_{f.name}"))
        agg = df.agg(*aggs)
        pairs = [(f.name, [F.col(f"n_{f.name}"), F.col(f"e_{f.name}").cast("bigint")]) for f in cols]
        long = _unpivot(agg, ["rows"], pairs, ["column_name", "nulls", "empties"])
        out.append(long.select(F.lit(feed).alias("feed"), "column_name", "rows", "nulls", "empties"))
    return union_all(out)


def phone_class(col: Column) -> Column:
    return (F.when(col.isNull(), "missing")
            .when(col.rlike("[A-Za-z]"), "has_letters")
            .when(col.rlike(r"^\+1[0-9]{10}\z"), "e164")
            .otherwise("other"))


def phone_quality_breakdown(crm_std: DataFrame, billing_std: DataFrame) -> DataFrame:
    phones = (crm_std.select(F.lit("crm").alias("feed"), "phone")
              .unionByName(billing_std.select(F.lit("billing").alias("feed"), "phone")))
    return (phones.groupBy("feed", phone_class(F.col("phone")).alias("phone_class"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("phone").alias("distinct_phones")))


def unicode_normalized_email(col: Column) -> Column:
    """Lower-cased (Unicode), then stripped of Unicode white space at both ends."""
    return F.regexp_replace(F.lower(col), r"(?U)^\s+|\s+\z", "")


def feed_emails(std_tables: dict[str, DataFrame]) -> DataFrame:
    """(feed, email) for every standardized row with a non-NULL email."""
    return union_all([df.select(F.lit(feed).alias("feed"), F.col(EMAIL[feed]).alias("email"))
                      for feed, df in std_tables.items()]).filter(F.col("email").isNotNull())


def email_case_conflicts(std_tables: dict[str, DataFrame]) -> DataFrame:
    """Normalized emails spelled in more than one raw way."""
    # Pre-aggregate to one row per (normalized, raw, feed) so that a hot
    # address (a placeholder on many rows) is one row per task before the
    # final grouping, and the distinct count runs over spellings, not rows.
    spelled = (feed_emails(std_tables)
               .groupBy(unicode_normalized_email(F.col("email")).alias("normalized_email"),
                        "email", "feed")
               .agg(F.count(F.lit(1)).alias("n")))
    return (spelled.groupBy("normalized_email")
            .agg(F.count_distinct("email").alias("spellings"),
                 F.array_sort(F.collect_set("feed")).alias("feeds"),
                 F.sum("n").alias("rows"))
            .filter(F.col("spellings") >= 2))


def shared_email_groups(crm_valid: DataFrame, billing_valid: DataFrame,
                        support_valid: DataFrame) -> DataFrame:
    """Normalized emails used by rows of two or more accounts."""
    null_s = F.lit(None).cast("string")
    rows = (crm_valid.select("account_id", "email", "contact_id")
            .unionByName(billing_valid.select("account_id", "email", null_s.alias("contact_id")))
            .unionByName(support_valid.select("account_id", F.col("requester_email").alias("email"),
                                              null_s.alias("contact_id"))))
    grouped = (rows.filter(F.col("email").isNotNull())
               .groupBy(unicode_normalized_email(F.col("email")).alias("email"))
               .agg(F.array_sort(F.collect_set("account_id")).alias("account_ids"),
                    F.count_distinct("contact_id").alias("contacts"),
                    F.count(F.lit(1)).alias("rows")))
    return (grouped.withColumn("accounts", F.size("account_ids").cast("bigint"))
            .filter(F.col("accounts") >= 2)
            .select("email", "account_ids", "accounts", "contacts", "rows"))


def contact_point_conflicts(crm_valid: DataFrame, billing_valid: DataFrame,
                            support_valid: DataFrame) -> DataFrame:
    """Accounts whose valid records disagree on email or phone."""
    null_s = F.lit(None).cast("string")
    rows = (crm_valid.select("account_id", normalized_email(F.col("email")).alias("email"), "phone")
            .unionByName(billing_valid.select("account_id",
                                              normalized_email(F.col("email")).alias("email"),
                                              "phone"))
            .unionByName(support_valid.select(
                "account_id", normalized_email(F.col("requester_email")).alias("email"),
                null_s.alias("phone"))))
    grouped = (rows.filter(F.col("account_id").isNotNull()).groupBy("account_id")
               .agg(F.array_sort(F.collect_set("email")).alias("emails"),
                    F.array_sort(F.collect_set("phone")).alias("phones")))
    return grouped.filter((F.size("emails") > 1) | (F.size("phones") > 1))


def dq_rule_failure_counts(std_tables: dict[str, DataFrame]) -> DataFrame:
    """Failures per feed and rule part (NULL is no failure), with the feed's row count."""
    out = []
    for feed, df in std_tables.items():
        rules = feed_rules(feed)
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(expr).alias(f"f_{name}") for name, expr in rules])
        pairs = [(name, [F.col(f"f_{name}")]) for name, _ in rules]
        long = _unpivot(agg, ["rows"], pairs, ["rule", "failures"])
        out.append(long.select(F.lit(feed).alias("feed"), "rule", "failures", "rows"))
    return union_all(out)


def quarantine_reasons(std_tables: dict[str, DataFrame]) -> DataFrame:
    """Failing rule parts of every quarantined or undecided row."""
    out = []
    for feed, df in std_tables.items():
        p = feed_invalid(feed)
        status = F.when(p, "quarantine").when(p.isNull(), "undecided")
        reasons = F.when(p.isNull(), F.array(F.lit("country_missing"))).otherwise(failed_parts(feed))
        out.append(df.select(F.lit(feed).alias("feed"), F.col(RECORD_ID[feed]).alias("record_id"),
                             F.col(DATE[feed]).alias("dt"), status.alias("status"),
                             reasons.alias("reasons"))
                   .filter(F.col("status").isNotNull()))
    return union_all(out)


def dq_undecided_rows(std_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose three-valued rule is NULL: in neither the valid nor the quarantine table."""
    out = []
    for feed, df in std_tables.items():
        account = F.lit(None).cast("int") if feed == "marketing" else F.col("account_id")
        out.append(df.filter(feed_invalid(feed).isNull())
                   .select(F.lit(feed).alias("feed"), F.col(RECORD_ID[feed]).alias("record_id"),
                           F.col(DATE[feed]).alias("dt"), account.alias("account_id"),
                           F.col(EMAIL[feed]).alias("email")))
    return union_all(out)



def landing_row_counts(landings: dict[str, DataFrame]) -> DataFrame:
    out = []
    for feed, df in landings.items():
        dcol = F.col("invoice_date") if feed == "billing" else F.col("dt")
        is_record = (F.col("line_no") > 0) if feed == "marketing" else F.lit(True)
        out.append(df.agg(F.count_if(is_record).alias("rows"),
                          F.count_distinct("source_file").alias("files"),
                          F.min(dcol).alias("first_dt"), F.max(dcol).alias("last_dt"))
                   .select(F.lit(feed).alias("feed"), "*"))
    return union_all(out)


def landing_file_inventory(landings: dict[str, DataFrame]) -> DataFrame:
    from custodian.functions import utc_date
    out = []
    for feed, df in landings.items():
        dcol = F.col("invoice_date") if feed == "billing" else F.col("dt")
        is_record = (F.col("line_no") > 0) if feed == "marketing" else F.lit(True)
        files = df.groupBy("source_file").agg(F.min(dcol).alias("dt"),
                                              F.max("landed_at").alias("landed_at"),
                                              F.count_if(is_record).alias("records"))
        out.append(files.select(
            F.lit(feed).alias("feed"), "source_file", "dt", "landed_at", "records",
            F.datediff(utc_date(F.col("landed_at")), F.col("dt")).cast("int").alias("lag_days")))
    return union_all(out)


def corrupt_landing_lines(landings: dict[str, DataFrame]) -> DataFrame:
    """JSON landing lines that are not exactly one JSON object."""
    return union_all([
        df.filter(~is_single_json_object(F.col("value")))
          .select(F.lit(feed).alias("feed"), "source_file", "line_no", "dt", "landed_at", "value")
        for feed, df in landings.items()])


def rescued_field_values(bronzes: dict[str, DataFrame], known_paths: dict[str, list[str]]) -> DataFrame:
    """One row per line and rescued entry, with why it was rescued."""
    out = []
    for feed, df in bronzes.items():
        known = F.array(*[F.lit(p) for p in known_paths[feed]])
        out.append(df.filter(F.col("_rescued").isNotNull())
                   .select(F.lit(feed).alias("feed"), "source_file", "line_no",
                           F.explode("_rescued").alias("field_path", "raw_value"))
                   .withColumn("reason", F.when(F.array_contains(known, F.col("field_path")),
                                                "ill_typed").otherwise("unknown")))
    return union_all(out)


def _variant_kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .otherwise("number"))


def json_field_paths(lines: DataFrame, kind: Callable[[Column], Column] = _variant_kind,
                     keep: tuple[str, ...] = ("source_file", "line_no", "dt")) -> DataFrame:
    """(line columns to keep, field_path, kind) for every member of every JSON-object line.

    Objects are expanded level by level; the loop stops at the first level
    without nested objects (one small check per level).
    """
    base = (lines.filter(is_single_json_object(F.col("value")))
            .select(*keep, F.explode(F.from_json("value", "map<string,variant>")).alias("field_path", "v")))
    levels = []
    level = base
    while True:
        level = level.withColumn("kind", kind(F.col("v")))
        levels.append(level.drop("v"))
        nested = level.filter(F.col("kind") == "object")
        if nested.limit(1).count() == 0:
            return union_all(levels)
        level = nested.select(
            *keep, F.explode(F.col("v").cast("map<string,variant>")).alias("__k", "v"),
            "field_path").select(*keep,
                                 F.concat(F.col("field_path"), F.lit("."), F.col("__k")).alias("field_path"),
                                 "v")


def landing_schema_profile(landings: dict[str, DataFrame]) -> DataFrame:
    out = []
    for feed, df in landings.items():
        paths = json_field_paths(df)
        out.append(paths.groupBy("field_path")
                   .agg(F.array_sort(F.collect_set("kind")).alias("kinds"),
                        F.count(F.lit(1)).alias("lines"),
                        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
                   .select(F.lit(feed).alias("feed"), "*"))
    return union_all(out)


def landing_schema_null_keys(landings: dict[str, DataFrame]) -> DataFrame:
    """Per feed and field path: lines that hold it, that hold it as null, and that lack it."""
    out = []
    for feed, df in landings.items():
        considered = df.agg(F.count_if(is_single_json_object(F.col("value"))).alias("n"))
        paths = json_field_paths(df, keep=()).groupBy("field_path").agg(
            F.count(F.lit(1)).alias("present_lines"), F.count_if(F.col("kind") == "null").alias("null_lines"))
        out.append(paths.join(F.broadcast(considered)).select(  # one row
            F.lit(feed).alias("feed"), "field_path", "present_lines", "null_lines",
            (F.col("n") - F.col("present_lines")).alias("absent_lines")))
    return union_all(out)


def marketing_header_drift_report(marketing_landing: DataFrame) -> DataFrame:
    """Distinct header texts with the files, data lines and dates that use them."""
    from custodian.functions import split_csv_line
    files = (marketing_landing.groupBy("source_file")
             .agg(F.max(F.when(F.col("line_no") == 0, F.col("value"))).alias("header"),
                  F.count_if(F.col("line_no") > 0).alias("data_lines"),
                  F.min("dt").alias("dt_min"), F.max("dt").alias("dt_max")))
    return (files.filter(F.col("header").isNotNull()).groupBy("header")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("data_lines").alias("data_lines"),
                 F.min("dt_min").alias("first_dt"), F.max("dt_max").alias("last_dt"))
            .select("header", split_csv_line(F.col("header")).alias("columns"), "files",
                    "data_lines", "first_dt", "last_dt"))



# Reference SQL (DuckDB dialect) of the landing audits, an independent check.
LANDING_ROW_COUNTS_SQL = """
SELECT 'crm' AS feed, count(*) AS rows, count(DISTINCT source_file) AS files, min(dt) AS first_dt, max(dt) AS last_dt FROM crm_landing
UNION ALL
SELECT 'marketing', count(*) FILTER (WHERE line_no > 0), count(DISTINCT source_file), min(dt), max(dt) FROM marketing_landing
UNION ALL
SELECT 'billing', count(*), count(DISTINCT source_file), min(invoice_date), max(invoice_date) FROM billing_landing
UNION ALL
SELECT 'support', count(*), count(DISTINCT source_file), min(dt), max(dt) FROM support_landing
"""

LANDING_FILE_INVENTORY_SQL = """
WITH f AS (
  SELECT 'crm' AS feed, source_file, min(dt) AS dt, max(landed_at) AS landed_at, count(*) AS records FROM crm_landing GROUP BY source_file
  UNION ALL
  SELECT 'marketing', source_file, min(dt), max(landed_at), count(*) FILTER (WHERE line_no > 0) FROM marketing_landing GROUP BY source_file
  UNION ALL
  SELECT 'billing', source_file, min(invoice_date), max(landed_at), count(*) FROM billing_landing GROUP BY source_file
  UNION ALL
  SELECT 'support', source_file, min(dt), max(landed_at), count(*) FROM support_landing GROUP BY source_file)
SELECT feed, source_file, dt, landed_at, records,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - dt AS INTEGER) AS lag_days
FROM f
"""

PHONE_QUALITY_BREAKDOWN_SQL = r"""
WITH crm AS (
  SELECT coalesce(json_extract_string(value, '$.contact.phone_primary'),
                  json_extract_string(value, '$.contact.primary_phone')) AS phone
  FROM crm_landing
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
phones AS (
  SELECT 'crm' AS feed, phone FROM crm
  UNION ALL
  SELECT 'billing' AS feed, phone FROM billing_landing)
SELECT feed,
       CASE WHEN phone IS NULL THEN 'missing'
            WHEN regexp_matches(phone, '[A-Za-z]') THEN 'has_letters'
            WHEN regexp_matches(phone, '^\+1[0-9]{10}$') THEN 'e164'
            ELSE 'other' END AS phone_class,
       count(*) AS rows, count(DISTINCT phone) AS distinct_phones
FROM phones
GROUP BY ALL
"""

CORRUPT_LANDING_LINES_SQL = """
SELECT 'crm' AS feed, source_file, line_no, dt, landed_at, value FROM crm_landing
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
UNION ALL
SELECT 'support', source_file, line_no, dt, landed_at, value FROM support_landing
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""
