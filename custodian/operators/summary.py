"""Customer-level summaries that avoid the linkage table's row multiplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import draw


def customer_summary(candidates: DataFrame, invoices: DataFrame) -> DataFrame:
    """Record counts per source and billed totals per currency for every customer id."""
    records = (candidates.filter(F.col("record_id").isNotNull())
               .select("customer_unique_id", "source", "record_id").distinct())
    counts = (records.groupBy("customer_unique_id")
              .agg(*[F.count_if(F.col("source") == s).alias(n)
                     for s, n in (("crm", "contacts"), ("billing", "invoices"),
                                  ("support", "tickets"), ("marketing", "leads"))]))
    ids = candidates.select("customer_unique_id").distinct()
    counts = ids.join(counts, "customer_unique_id", "left").select(
        "customer_unique_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                for n in ("contacts", "invoices", "tickets", "leads")])
    per_currency = (invoices.filter(F.col("account_id").isNotNull())
                    .groupBy(F.col("account_id").cast("string").alias("customer_unique_id"),
                             "currency")
                    .agg(F.sum("amount").cast("decimal(22,2)").alias("total"),
                         F.count_if(F.col("status") == "PAST_DUE").alias("past_due")))
    billed = (per_currency.groupBy("customer_unique_id")
              .agg(F.map_from_entries(F.array_sort(F.collect_list(
                  F.when(F.col("currency").isNotNull(),
                         F.struct("currency", F.coalesce("total", F.lit(0).cast("decimal(22,2)"))))))
              ).alias("billed"),
                  F.sum("past_due").alias("past_due_invoices")))
    empty = F.create_map().cast("map<string,decimal(22,2)>")
    return (counts.join(billed, "customer_unique_id", "left")
            .select("customer_unique_id", "contacts", "invoices", "tickets", "leads",
                    F.coalesce("billed", empty).alias("billed"),
                    F.coalesce("past_due_invoices", F.lit(0)).cast("bigint").alias("past_due_invoices")))


def customer_360(golden: DataFrame, summary: DataFrame) -> DataFrame:
    """Golden record joined one-to-one with the customer summary."""
    return golden.join(summary, "customer_unique_id", "inner").select(
        "customer_unique_id", "email", "phone", "first_name", "last_name", "updated_at",
        "contacts", "invoices", "tickets", "leads", "billed", "past_due_invoices")


def sample_accounts(crm_std: DataFrame, fraction_threshold: int = 42949673,
                    tag: str = "sample|42") -> DataFrame:
    """Repeatable account sample: keyed draw below a threshold keeps all rows of an account."""
    keep = draw(tag, F.col("account_id")) < F.lit(fraction_threshold)
    return (crm_std.filter(F.col("account_id").isNotNull() & keep)
            .drop("ingestion_date"))


def ticket_issue(text: Column) -> tuple[Column, Column, Column]:
    """Whether the first line names an issue, what follows its ``: ``, and the issue.

    The issue ends with its last letter or digit; it is empty without one, and NULL
    without ``: ``.
    """
    first_line = F.substring_index(text, "\n", 1)
    has_sep = F.instr(first_line, ": ") > 0
    after = F.substring(first_line, F.instr(first_line, ": ") + 2, 1 << 30)
    return has_sep, after, F.when(has_sep, F.regexp_extract(after, r"(?s)^(.*[A-Za-z0-9])", 1))


def support_issues(tickets: DataFrame) -> DataFrame:
    """(ticket_id, issue, issue_state) once per ticket; the state is named, empty or missing."""
    latest = (tickets.filter("ticket_id IS NOT NULL").groupBy("ticket_id")
              .agg(F.max(F.struct("created_at", "ticket_text")).alias("t")))
    issue = ticket_issue(F.col("t.ticket_text"))[2]
    state = F.when(F.col("issue").isNull(), "missing").when(F.col("issue") == "", "empty").otherwise("named")
    return latest.select("ticket_id", issue.alias("issue")).withColumn("issue_state", state)


def support_ticket_profile(support_valid: DataFrame) -> DataFrame:
    """Tickets per issue and priority, with decoration, long bodies, merges and csat."""
    best = F.max(F.struct("created_at", "ticket_text", "priority", "merge_ref", "csat"))
    tickets = (support_valid.filter(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
               .agg(best.alias("t")).select("ticket_id", "t.*"))
    has_sep, after, issue = ticket_issue(F.col("ticket_text"))
    rest_after_issue = F.substring(after, F.length(issue) + 1, 1 << 30)
    decorated = has_sep & F.coalesce(rest_after_issue.rlike(r"\S"), F.lit(False))
    csat_num = F.when(F.col("csat").rlike(r"^[1-5]\z"), F.col("csat").cast("int"))
    return (tickets.select(issue.alias("issue"), F.lower("priority").alias("priority"),
                           decorated.alias("decorated"),
                           F.col("ticket_text").contains("\n").alias("long_body"),
                           F.col("merge_ref").isNotNull().alias("merged"), csat_num.alias("csat_n"))
            .groupBy("issue", "priority")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("decorated").alias("decorated"),
                 F.count_if("long_body").alias("long_body"), F.count_if("merged").alias("merged"),
                 F.avg("csat_n").alias("csat_avg")))


def campaign_lead_conversion(latest_leads: DataFrame, crm_valid: DataFrame,
                             billing_valid: DataFrame) -> DataFrame:
    """Latest leads per campaign and region, matched to CRM contacts and billed accounts."""
    from custodian.functions import normalized_email
    crm = crm_valid.select(normalized_email(F.col("email")).alias("__e"), "account_id") \
        .filter(F.col("__e").isNotNull())
    billed_accounts = billing_valid.select("account_id").distinct().withColumn("__billed", F.lit(True))
    email_flags = (crm.join(billed_accounts, "account_id", "left").groupBy("__e")
                   .agg(F.max(F.coalesce("__billed", F.lit(False))).alias("__billed")))
    leads = latest_leads.withColumn("__e", normalized_email(F.col("email")))
    joined = leads.join(email_flags, "__e", "left")
    return (joined.groupBy("utm_campaign", "region")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count_if(F.col("email").isNotNull()).alias("with_email"),
                 F.count_if(F.col("__billed").isNotNull()).alias("matched"),
                 F.count_if(F.coalesce("__billed", F.lit(False))).alias("billed")))
