"""Linkage of the valid feeds into one wide table.

Three full outer equi-joins, in this order (the order is part of the
meaning): CRM with billing on account; then support on the *CRM* account
only; then marketing on the first non-NULL of the CRM, billing and support
email.  Nothing is deduplicated, so matches multiply rows.  Every side keeps
its columns under a source prefix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.operators.joins import full_outer_join
from custodian.operators.survivorship import account_email_keys, lead_customer_ids

CRM_LINK = [("account_id", "account_id"), ("contact_id", "contact_id"), ("email", "email"),
            ("phone", "phone"), ("first_name", "first_name"), ("last_name", "last_name"),
            ("address", "address"), ("city", "city"), ("postal_code", "postal_code"),
            ("country_code", "country_code"), ("updated_at", "updated_at"),
            ("ingestion_date", "ingestion_date")]
BILLING_LINK = [("account_id", "account_id"), ("customer_key", "customer_key"),
                ("email", "email"), ("phone", "phone"), ("first_name", "first_name"),
                ("last_name", "last_name"), ("address", "address"), ("city", "city"),
                ("postal_code", "postal_code"), ("country_code", "country_code"),
                ("invoice_id", "invoice_id"), ("amount", "amount"), ("currency", "currency"),
                ("status", "status"), ("invoice_date", "invoice_date"),
                ("ingestion_date", "ingestion_date")]
SUPPORT_LINK = [("account_id", "account_id"), ("ticket_id", "ticket_id"),
                ("requester_email", "email"), ("priority", "priority"), ("csat", "csat"),
                ("ticket_text", "ticket_text"), ("created_at", "created_at"),
                ("ingestion_date", "ingestion_date")]
MARKETING_LINK = [("lead_id", "lead_id"), ("email", "email"), ("first_name", "first_name"),
                  ("last_name", "last_name"), ("country_code", "country_code"),
                  ("region", "region"), ("utm_campaign", "campaign"),
                  ("created_at", "created_at"), ("ingestion_date", "ingestion_date")]


def prefix_columns(df: DataFrame, prefix: str, renames: list[tuple[str, str]]) -> DataFrame:
    """Keep provenance: ``[(source column, output name)]`` becomes ``prefix + name``."""
    return df.select(*[F.col(src).alias(prefix + dst) for src, dst in renames])


def link_on_fallback(linked: DataFrame, other: DataFrame, candidates: list[str],
                     other_key: str) -> DataFrame:
    """Full outer join on the first non-NULL candidate column against ``other_key``."""
    return full_outer_join(linked, other, F.coalesce(*[F.col(c) for c in candidates]),
                           F.col(other_key))


def unified_id(candidates: list[str], fallback: str) -> Column:
    """First non-NULL account among candidates as decimal text, else the fallback."""
    return F.coalesce(*[F.col(c).cast("string") for c in candidates], F.col(fallback))


def linkage_id() -> Column:
    """customer_unique_id of a linkage row."""
    return unified_id(["crm_account_id", "billing_account_id", "support_account_id"],
                      "marketing_email")


def _pad(df: DataFrame, like: list[DataFrame], order: list[str]) -> DataFrame:
    """Select ``order`` from ``df``, NULL-typed for columns it lacks."""
    types = {f.name: f.dataType for t in like for f in t.schema.fields}
    have = set(df.columns)
    return df.select(*[F.col(n) if n in have else F.lit(None).cast(types[n]).alias(n) for n in order])


def _padded(side: DataFrame, key: str, anchor_keys: DataFrame) -> DataFrame:
    """``side`` plus one all-NULL row for every anchor key it lacks, joinable on ``__join``.

    An inner join against the padded side equals a left outer join against
    the side itself, and inner joins can be split by adaptive execution on
    either input when a key is hot.
    """
    side_keys = side.select(F.col(key).alias("__join")).distinct()
    missing = anchor_keys.join(side_keys, "__join", "left_anti")
    pads = missing.select(*_nulls(side), "__join")
    return side.withColumn("__join", F.col(key)).unionByName(pads)


def _nulls(df: DataFrame) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]


def link_accounts(c: DataFrame, b: DataFrame, s: DataFrame) -> DataFrame:
    """CRM, billing and support linked on account, as two full outer joins in order.

    Both joins use the CRM account as the left key, so they reduce to CRM
    rows joined to billing and then support on account, plus billing and
    support rows of accounts without a CRM row (anti joins against distinct
    CRM accounts) and rows with a NULL account, which never match and bypass
    the shuffle.  The account joins are inner joins against sides padded with
    one NULL row per CRM account they lack, so an account holding a large
    share of any feed's rows is split across tasks.  Adaptive execution splits
    a join only if no later join relies on its partitions; the second join
    therefore compares accounts as bigint and shuffles for itself.
    """
    order = c.columns + b.columns + s.columns
    ck, bk, sk = F.col("crm_account_id"), F.col("billing_account_id"), F.col("support_account_id")
    c_nn = c.filter(ck.isNotNull())
    b_nn = b.filter(bk.isNotNull())
    s_nn = s.filter(sk.isNotNull())
    crm_keys = c_nn.select(ck.alias("__join")).distinct()
    with_billing = (c_nn.join(_padded(b_nn, "billing_account_id", crm_keys),
                              ck == F.col("__join"), "inner").drop("__join"))
    with_crm = (with_billing.join(_padded(s_nn, "support_account_id", crm_keys),
                                  ck.cast("bigint") == F.col("__join").cast("bigint"), "inner")
                .drop("__join"))
    billing_only = b_nn.join(crm_keys, bk == F.col("__join"), "left_anti")
    support_only = s_nn.join(crm_keys, sk == F.col("__join"), "left_anti")
    parts = [with_crm, c.filter(ck.isNull()), billing_only, b.filter(bk.isNull()),
             support_only, s.filter(sk.isNull())]
    out = _pad(parts[0], [c, b, s], order)
    for part in parts[1:]:
        out = out.unionByName(_pad(part, [c, b, s], order))
    return out


def link_leads(linked: DataFrame, leads: DataFrame, emails: DataFrame) -> DataFrame:
    """Full outer join of linked account rows and leads on the account rows' first email.

    ``emails`` holds exactly the emails that account rows are compared by, so the joined
    table is read once: an inner join gives all its rows, as leads are padded with one
    NULL row for every email that they lack and one for rows without an email.
    """
    def tagged(email: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), email), F.lit("-"))

    key = F.col("marketing_email")
    known = emails.select(F.col("email").alias("__email")).distinct()
    own = leads.filter(key.isNotNull()).select("*", tagged(key).alias("__join"))
    missing = known.join(leads.select(key).distinct(), F.col("__email") == key, "left_anti")
    none = leads.sparkSession.range(1).select(*_nulls(leads), F.lit("-").alias("__join"))
    side = own.unionByName(missing.select(*_nulls(leads), tagged(F.col("__email")).alias("__join"))).unionByName(none)
    first = F.coalesce("crm_email", "billing_email", "support_email")
    both = linked.join(side, tagged(first) == F.col("__join")).drop("__join")
    rest = leads.join(known, key == F.col("__email"), "left_anti")
    return both.unionByName(rest.select(*_nulls(linked), *leads.columns))


def customers_linkage_full(crm: DataFrame, billing: DataFrame, support: DataFrame,
                           marketing: DataFrame, as_of=None) -> DataFrame:
    """The 47-column linkage table over the four valid tables, whose emails are never NULL."""
    c = prefix_columns(crm, "crm_", CRM_LINK)
    b = prefix_columns(billing, "billing_", BILLING_LINK)
    s = prefix_columns(support, "support_", SUPPORT_LINK)
    m = prefix_columns(marketing, "marketing_", MARKETING_LINK)
    cbs = link_accounts(c, b, s)
    cbsm = link_leads(cbs, m, account_email_keys(crm, billing, support))
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return cbsm.select(*cbsm.columns, linkage_id().alias("customer_unique_id"),
                       stamp.alias("linkage_ingestion_date"))


def _counted(df: DataFrame, prefix: str, email: str) -> DataFrame:
    """Rows per (account, email) of a valid table, under its linkage prefix."""
    return (df.groupBy(F.col("account_id").alias(f"{prefix}_account_id"), F.col(email).alias(f"{prefix}_email"))
            .agg(F.count(F.lit(1)).alias(f"{prefix}_rows")))


def linkage_source_mix(crm: DataFrame, billing: DataFrame, support: DataFrame,
                       marketing: DataFrame) -> DataFrame:
    """Linkage rows and distinct ids per combination of sources present on a row.

    The linkage depends on accounts and emails alone, so it is made of their
    distinct pairs; each result row stands for the product of the rows behind it.
    """
    leads = (marketing.groupBy(F.col("email").alias("marketing_email"))
             .agg(F.count(F.lit(1)).alias("marketing_rows")))
    accounts = link_accounts(_counted(crm, "crm", "email"), _counted(billing, "billing", "email"),
                             _counted(support, "support", "requester_email"))
    linked = link_on_fallback(accounts, leads, ["crm_email", "billing_email", "support_email"],
                              "marketing_email")
    counts = {"C": F.col("crm_rows"), "B": F.col("billing_rows"), "S": F.col("support_rows"),
              "M": F.col("marketing_rows")}
    sources = F.concat(*[F.when(n.isNotNull(), letter).otherwise("") for letter, n in counts.items()])
    rows = reduce(lambda a, b: a * b, [F.coalesce(n, F.lit(1)) for n in counts.values()])
    return (linked.groupBy(sources.alias("sources"))
            .agg(F.sum(rows).alias("rows"), F.count_distinct(linkage_id()).alias("customer_ids")))


def customer_id_crosswalk(crm: DataFrame, billing: DataFrame, support: DataFrame,
                          marketing: DataFrame) -> DataFrame:
    """Distinct (source, record_id, customer_unique_id) of the records in the linkage."""
    def own(df: DataFrame, source: str, record: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(record).alias("record_id"),
                         F.col("account_id").cast("string").alias("customer_unique_id"))

    leads = lead_customer_ids(marketing.select("lead_id", "email").distinct(),
                              account_email_keys(crm, billing, support))
    return (own(crm, "crm", "contact_id").unionByName(own(billing, "billing", "invoice_id"))
            .unionByName(own(support, "support", "ticket_id"))
            .unionByName(leads.select(F.lit("marketing").alias("source"), F.col("lead_id").alias("record_id"),
                                      "customer_unique_id"))
            .filter(F.col("record_id").isNotNull()).distinct())


def lead_account_matches(crm: DataFrame, billing: DataFrame, support: DataFrame,
                         marketing: DataFrame) -> DataFrame:
    """Marketing emails the linkage attaches to accounts, with the ids they reach."""
    leads = (marketing.filter(F.col("lead_id").isNotNull())
             .groupBy(F.col("email").alias("marketing_email"))
             .agg(F.count_distinct("lead_id").alias("lead_ids")))
    ids = (account_email_keys(crm, billing, support).groupBy(F.col("email").alias("marketing_email"))
           .agg(F.array_sort(F.collect_list("customer_unique_id")).alias("customer_ids")))
    return (leads.join(ids, "marketing_email")
            .select("marketing_email", F.size("customer_ids").cast("bigint").alias("accounts"),
                    "customer_ids", "lead_ids"))


def orphan_account_records(crm_valid: DataFrame, billing_valid: DataFrame,
                           support_valid: DataFrame) -> DataFrame:
    """Accounts with valid invoices or tickets but no valid CRM contact."""
    inv = billing_valid.groupBy("account_id").agg(F.count(F.lit(1)).alias("invoice_rows"))
    tix = support_valid.groupBy("account_id").agg(F.count(F.lit(1)).alias("ticket_rows"))
    crm_accounts = crm_valid.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    both = inv.join(tix, "account_id", "full").filter(F.col("account_id").isNotNull())
    return (both.join(crm_accounts, "account_id", "left_anti")
            .select("account_id",
                    F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
                    F.coalesce("ticket_rows", F.lit(0)).cast("bigint").alias("ticket_rows")))


def linkage_key_skew(crm: DataFrame, billing: DataFrame, support: DataFrame,
                     marketing: DataFrame) -> DataFrame:
    """Rows on either side of every key of the three linkage joins, and the rows they make.

    The joined rows are never built: only the keys that later joins use are carried,
    with the number of rows that each combination stands for.
    """
    def matches(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        """left and right hold (key, rows)."""
        sides = (left.select("key", F.col("rows").alias("l"), F.lit(0).cast("bigint").alias("r"))
                 .unionByName(right.select("key", F.lit(0).cast("bigint").alias("l"), F.col("rows").alias("r"))))
        sums = sides.groupBy("key").agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"))
        n, m = F.col("left_rows"), F.col("right_rows")
        return sums.select(F.lit(name).alias("join_name"), F.col("key").cast("string").alias("join_key"), n, m,
                           F.when((n > 0) & (m > 0) & F.col("key").isNotNull(), n * m).otherwise(n + m)
                           .alias("output_rows"))

    def side(df: DataFrame, key: str, rows: Column) -> DataFrame:
        return df.select(F.col(key).alias("key"), rows.cast("bigint").alias("rows"))

    c, b, s = (_counted(crm, "crm", "email"), _counted(billing, "billing", "email"),
               _counted(support, "support", "requester_email"))
    one = F.lit(1)
    no_support = s.limit(0)
    crm_billing = link_accounts(c, b, no_support)
    accounts = link_accounts(c, b, s)
    product = F.coalesce("crm_rows", one) * F.coalesce("billing_rows", one)
    email = F.coalesce("crm_email", "billing_email", "support_email")
    return (matches("billing", side(c, "crm_account_id", F.col("crm_rows")),
                    side(b, "billing_account_id", F.col("billing_rows")))
            .unionByName(matches("support", side(crm_billing, "crm_account_id", product),
                                 side(s, "support_account_id", F.col("support_rows"))))
            .unionByName(matches("marketing",
                                 side(accounts.withColumn("key", email), "key",
                                      product * F.coalesce("support_rows", one)),
                                 side(marketing, "email", one))))
