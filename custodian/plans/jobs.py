"""Batch jobs over a landing root: one function per published result.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
landing tables, and returns a lazy DataFrame.  Streaming and table-writing
jobs live in :mod:`custodian.streaming`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.functions import utc_date
from custodian.operators import approx as A
from custodian.operators import as_of as AO
from custodian.operators import attribution as AT
from custodian.operators import backlog as BK
from custodian.operators import billing as BL
from custodian.operators import bronze as B
from custodian.operators import consent as CO
from custodian.operators import corrections as CR
from custodian.operators import graph as G
from custodian.operators import history as H
from custodian.operators import linkage as LK
from custodian.operators import matching as MM
from custodian.operators import persons as PM
from custodian.operators import profiles as P
from custodian.operators import quality as Q
from custodian.operators import registry as RG
from custodian.operators import repair as RP
from custodian.operators import schemas as SC
from custodian.operators import similarity as SIM
from custodian.operators import standardize as S
from custodian.operators import stewardship as ST
from custodian.operators import summary as SM
from custodian.operators import survivorship as SV
from custodian.plans.layers import Layers, standardize_landing
from custodian.session import checkpoint_root, job_folder, run_folder, stored
from custodian.streaming import summaries as SU
from custodian.sources.landing import FEEDS, TEXT_FEEDS, read_review_decisions, read_table
from custodian.streaming.sources import path_exists

JSON_FEEDS = ("crm", "support")


def _silver(layers: Layers) -> dict[str, DataFrame]:
    return {f: layers.std(f) for f in FEEDS}


def _valid(layers: Layers) -> list[DataFrame]:
    return [layers.valid(f) for f in ("crm", "billing", "support", "marketing")]


# --- silver tables -----------------------------------------------------------

def std_crm_contacts(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).std("crm")


def std_marketing(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).std("marketing")


def std_billing(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).std("billing")


def std_support(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).std("support")


def crm_valid_contacts(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).valid("crm")


def crm_quarantine_contacts(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).quarantine("crm")


def marketing_valid_leads(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).valid("marketing")


def marketing_quarantine_leads(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).quarantine("marketing")


def billing_valid_invoices(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).valid("billing")


def billing_quarantine_invoices(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).quarantine("billing")


def support_valid_tickets(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).valid("support")


def support_quarantine_tickets(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).quarantine("support")


def marketing_header_repair(spark: SparkSession, root: str) -> DataFrame:
    """std_marketing with fields bound through each month's header synonyms."""
    layers = Layers(spark, root)
    return S.std_marketing(B.repaired_marketing_fields(layers.landing("marketing")))


# --- data quality ------------------------------------------------------------

def dq_undecided_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.dq_undecided_rows(_silver(Layers(spark, root, materialize=True)))


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    return P.quarantine_reasons(_silver(Layers(spark, root, materialize=True)))


def dq_rule_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.dq_rule_failure_counts(_silver(Layers(spark, root, materialize=True)))


def feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.feed_null_profile(_silver(Layers(spark, root, materialize=True)))


def phone_quality_breakdown(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    return P.phone_quality_breakdown(layers.std("crm"), layers.std("billing"))


def email_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return P.email_case_conflicts(_silver(Layers(spark, root, materialize=True)))


def file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    rows = P.union_all([SU.record_statuses(f, layers.landing(f), ("source_file",)) for f in FEEDS])
    return (SU.status_counts(rows, ["feed", "source_file"])
            .withColumnRenamed("rows", "records"))


def daily_quality_summary_batch(spark: SparkSession, root: str) -> DataFrame:
    """The final state of the streaming daily quality summary, computed in batch."""
    layers = Layers(spark, root)
    rows = P.union_all([SU.record_statuses(f, layers.landing(f)) for f in FEEDS])
    return SU.status_counts(rows, ["feed", "dt"])


def quarantine_backlog(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    std = {feed: layers.std(feed) for feed in ("crm", "billing", "support")}
    return BK.quarantine_backlog(std | {"marketing": stored(marketing_header_repair(spark, root), "repaired_leads")})


# --- landing audits ----------------------------------------------------------

def _landings(layers: Layers, feeds=FEEDS) -> dict[str, DataFrame]:
    return {f: layers.landing(f) for f in feeds}


def landing_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.landing_row_counts(_landings(Layers(spark, root)))


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return P.landing_file_inventory(_landings(Layers(spark, root)))


def corrupt_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return P.corrupt_landing_lines(_landings(Layers(spark, root), JSON_FEEDS))


def rescued_field_values(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    bronzes = {f: layers.bronze(f, ("dt", "source_file", "line_no")) for f in JSON_FEEDS}
    known = {"crm": B.CRM_SPEC.known_paths(), "support": B.SUPPORT_SPEC.known_paths()}
    return P.rescued_field_values(bronzes, known)


def landing_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.landing_schema_profile(_landings(Layers(spark, root), JSON_FEEDS))


def marketing_header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return P.marketing_header_drift_report(Layers(spark, root).landing("marketing"))


# --- linkage -----------------------------------------------------------------

def customers_linkage_full(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).linkage()


def linkage_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return LK.linkage_source_mix(*_valid(Layers(spark, root, materialize=True)))


def customer_id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return LK.customer_id_crosswalk(*_valid(Layers(spark, root, materialize=True)))


def lead_account_matches(spark: SparkSession, root: str) -> DataFrame:
    return LK.lead_account_matches(*_valid(Layers(spark, root, materialize=True)))


def linkage_key_skew(spark: SparkSession, root: str) -> DataFrame:
    return LK.linkage_key_skew(*_valid(Layers(spark, root, materialize=True)))


def orphan_account_records(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    return LK.orphan_account_records(layers.valid("crm"), layers.valid("billing"),
                                     layers.valid("support"))


# --- survivorship and customer views -----------------------------------------

def customer_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).candidates()


def golden_customer_records(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, materialize=True).golden()


def invoice_dedup(spark: SparkSession, root: str) -> DataFrame:
    return BL.invoice_dedup(Layers(spark, root, materialize=True).valid("billing"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    return SM.customer_summary(layers.candidates(), BL.invoice_dedup(layers.valid("billing")))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    summary = SM.customer_summary(layers.candidates(), BL.invoice_dedup(layers.valid("billing")))
    return SM.customer_360(layers.golden(), summary)


def account_monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    return BL.account_monthly_billing(BL.invoice_dedup(Layers(spark, root, materialize=True).valid("billing")))


def past_due_exposure(spark: SparkSession, root: str) -> DataFrame:
    return BL.past_due_exposure(BL.invoice_dedup(Layers(spark, root, materialize=True).valid("billing")))


def top_customers_by_billed_amount(spark: SparkSession, root: str) -> DataFrame:
    return BL.top_customers_by_billed_amount(BL.invoice_dedup(Layers(spark, root, materialize=True).valid("billing")))


def approx_distinct_emails(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_emails(P.feed_emails(_silver(Layers(spark, root, materialize=True))))


def approx_invoice_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_invoice_amount_quantiles(BL.invoice_dedup(Layers(spark, root, materialize=True).valid("billing")))


def approx_top_email_domains(spark: SparkSession, root: str) -> DataFrame:
    return A.top_email_domains(P.feed_emails(_silver(Layers(spark, root, materialize=True))))


# --- histories ---------------------------------------------------------------

def latest_contact_version(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_contact_version(Layers(spark, root).std("crm"))


def latest_lead_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_lead_snapshot(marketing_header_repair(spark, root))


def marketing_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return H.marketing_snapshot_diff(marketing_header_repair(spark, root))


def contact_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return H.contact_history_scd2(H.contact_versions(Layers(spark, root, materialize=True).std("crm")))


# --- profiles and reviews ----------------------------------------------------

def sample_accounts(spark: SparkSession, root: str) -> DataFrame:
    return SM.sample_accounts(Layers(spark, root, materialize=True).std("crm"))


def _one_ticket_each(support_valid: DataFrame) -> DataFrame:
    best = F.max(F.struct("created_at", "ticket_text", "account_id", "merge_ref"))
    return (support_valid.filter(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
            .agg(best.alias("t")).select("ticket_id", "t.account_id", "t.merge_ref"))


def support_ticket_profile(spark: SparkSession, root: str) -> DataFrame:
    return SM.support_ticket_profile(Layers(spark, root, materialize=True).valid("support"))


def campaign_lead_conversion(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    return SM.campaign_lead_conversion(latest_lead_snapshot(spark, root), layers.valid("crm"),
                                       layers.valid("billing"))


def shared_email_groups(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    return P.shared_email_groups(layers.valid("crm"), layers.valid("billing"),
                                 layers.valid("support"))


def contact_point_conflicts(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, materialize=True)
    return P.contact_point_conflicts(layers.valid("crm"), layers.valid("billing"),
                                     layers.valid("support"))


def support_merge_roots(spark: SparkSession, root: str) -> DataFrame:
    return G.support_merge_roots(_one_ticket_each(Layers(spark, root, materialize=True).valid("support")))


def _identity_inputs(layers: Layers, lead_attrs: tuple[str, ...] = ("email",)) -> list[DataFrame]:
    leads = S.std_marketing(B.repaired_marketing_fields(layers.landing("marketing")))
    return [*(layers.valid(f) for f in ("crm", "billing", "support")),
            stored(H.latest_leads(leads, lead_attrs), "latest_leads")]


def _identity_nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.identity_nodes(*_identity_inputs(Layers(spark, root, materialize=True)))


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return G.identity_clusters(_identity_nodes(spark, root))


def cluster_golden_records(spark: SparkSession, root: str) -> DataFrame:
    """Golden records per identity cluster, one candidate per node."""
    contacts, invoices, tickets, leads = _identity_inputs(Layers(spark, root, materialize=True), H.LEAD_ATTRS)
    clusters = G.identity_clusters(G.identity_nodes(contacts, invoices, tickets, leads))
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    from custodian.functions import date_start_utc
    crm = contacts.select(
        F.lit("crm").alias("source"), F.col("contact_id").alias("record_id"),
        F.col("updated_at").alias("record_time"), "email", "phone", "first_name", "last_name",
        "updated_at")
    bil = invoices.select(
        F.lit("billing").alias("source"), F.col("invoice_id").alias("record_id"),
        date_start_utc(F.col("invoice_date")).alias("record_time"), "email", "phone",
        "first_name", "last_name", null_t.alias("updated_at"))
    sup = tickets.select(
        F.lit("support").alias("source"), F.col("ticket_id").alias("record_id"),
        F.col("created_at").alias("record_time"), F.col("requester_email").alias("email"),
        null_s.alias("phone"), null_s.alias("first_name"), null_s.alias("last_name"),
        null_t.alias("updated_at"))
    mkt = leads.filter(F.col("email").isNotNull()).select(
        F.lit("marketing").alias("source"), F.col("lead_id").alias("record_id"),
        F.col("created_at").alias("record_time"), "email", null_s.alias("phone"), "first_name",
        "last_name", null_t.alias("updated_at"))
    rows = crm.unionByName(bil).unionByName(sup).unionByName(mkt)
    attrs = ("record_time", "email", "phone", "first_name", "last_name", "updated_at")
    one = (rows.filter(F.col("record_id").isNotNull()).groupBy("source", "record_id")
           .agg(F.max(F.struct(*attrs)).alias("r"))
           .select("source", "record_id", *[F.col(f"r.{a}").alias(a) for a in attrs]))
    cand = one.join(clusters.select("source", "record_id", "cluster_id"), ["source", "record_id"])
    gold = SV.golden_record(cand, "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("records"))
    return gold.join(sizes, "cluster_id").select(
        "cluster_id", "records", "email", "phone", "first_name", "last_name", "updated_at")


def name_typo_pairs(spark: SparkSession, root: str) -> DataFrame:
    crm = Layers(spark, root).std("crm")
    values = (crm.select(F.lit("first").alias("name_part"), F.col("first_name").alias("name"))
              .unionByName(crm.select(F.lit("last").alias("name_part"),
                                      F.col("last_name").alias("name"))))
    return SIM.name_typo_pairs(values)


def fuzzy_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_contact_version(spark, root)
    return SIM.fuzzy_duplicate_candidates(Q.valid_rows(latest, "crm"))


def contact_match_features(spark: SparkSession, root: str) -> DataFrame:
    pairs = MM.labeled_pairs(read_review_decisions(spark, root))
    contacts = MM.contact_values(Layers(spark, root).std("crm"))
    return MM.pair_features(pairs, contacts)


def contact_match_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit on non-hold-out pairs, save the model when a path is given, score all pairs."""
    checkpoint_root(spark)
    features = contact_match_features(spark, root).checkpoint(eager=True)
    model = MM.fit_match_model(features)
    model.write().overwrite().save(model_path or run_folder(spark, "contact_match_model"))
    return MM.score_pairs(model, features)


def invoice_contact_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with the contact details that were in force on their day."""
    return AO.invoice_contact_as_of(invoice_dedup(spark, root), contact_history_scd2(spark, root))


def marketing_consent_list(spark: SparkSession, root: str) -> DataFrame:
    return CO.marketing_consent_list(latest_lead_snapshot(spark, root), Layers(spark, root).landing("crm"))


def survivorship_policy_preview(spark: SparkSession, root: str, current: str = SV.CURRENT_RULES,
                                proposed: str = SV.BILLING_FIRST_RULES) -> DataFrame:
    """What a proposed rule file would change in the golden records; both are given as text."""
    return SV.policy_preview(Layers(spark, root, materialize=True).candidates(), current, proposed)


def landing_schema_null_keys(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return P.landing_schema_null_keys(_landings(layers, JSON_FEEDS) | {
        "support_history": read_table(spark, root, "support_history_landing")})


def support_issue_empty(spark: SparkSession, root: str) -> DataFrame:
    """The issue that each valid ticket names, those of the former help desk included."""
    past = Q.valid_rows(standardize_landing("support", read_table(spark, root, "support_history_landing")), "support")
    return SM.support_issues(Layers(spark, root).valid("support").unionByName(past))


def infer_landing_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the text feeds against the types stored on the first run.

    The first run infers them from the files that landed on a feed's first day.
    """
    layers, base, out = Layers(spark, root), job_folder(spark, root, "landing_schemas"), []
    for feed in TEXT_FEEDS:
        lines = layers.landing(feed)
        columns = (SC.csv_columns if feed == "marketing" else SC.json_columns)(lines)
        path = f"{base}/{feed}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            first = lines.agg(F.min("landed_at")).select(F.date_add(utc_date(F.col("min(landed_at)")), 1)).first()[0]
            early = columns.filter(utc_date(F.col("landed_at")) < F.lit(first))
            SC.inferred_types(early, SC.HINTS.get(feed, {})).write.mode("overwrite").parquet(path)
        out.append(SC.compare_columns(columns, spark.read.parquet(path)).select(F.lit(feed).alias("feed"), "*"))
    return P.union_all(out)


def person_master(spark: SparkSession, root: str) -> DataFrame:
    """A person id for every CRM contact, matched as the stewards' decisions teach."""
    checkpoint_root(spark)
    model = MM.fit_match_model(contact_match_features(spark, root).checkpoint())
    return PM.person_master(latest_contact_version(spark, root).checkpoint(), model)


def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per campaign, month and currency, by the last campaign before each invoice."""
    return AT.campaign_revenue(invoice_dedup(spark, root), marketing_header_repair(spark, root))


def source_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Details that CRM and billing should correct, written to one folder per source system."""
    layers = Layers(spark, root, materialize=True)
    details = CR.current_details(H.latest_contact_version(layers.std("crm")), layers.std("billing"))
    rows, path = CR.source_corrections(details, layers.golden()), run_folder(spark, "source_corrections")
    rows.write.partitionBy("source").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """Rows that aren't valid, repaired from their account; those that pass now are written per feed."""
    layers, base, out = Layers(spark, root, materialize=True), run_folder(spark, "quarantine_repair"), []
    checkpoint_root(spark)
    values = RP.account_values(layers.valid("crm"), layers.valid("billing")).checkpoint()
    for feed in ("crm", "billing", "support"):
        std = layers.std(feed)
        RP.repaired_rows(feed, std, values).write.parquet(f"{base}/repaired_{feed}")
        rows = spark.read.parquet(f"{base}/repaired_{feed}")
        rows.filter("released").select(*std.columns).write.parquet(f"{base}/released_{feed}")
        none = F.lit(None).cast("string")
        email, phone, country = (F.col("requester_email"), none, none) if feed == "support" else map(F.col, RP.FILLED)
        record, day = BK.RECORD_IDS[feed]
        out.append(rows.select(F.lit(feed).alias("feed"), F.col(record).alias("record_id"), F.col(day).alias("dt"), "account_id",
                               email.alias("email"), phone.alias("phone"), country.alias("country_code"), "filled", "released"))
    return P.union_all(out)


def steward_ruled_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every record's identity cluster, and its group once the stewards' verdicts are obeyed.

    Rejected pairs that confirmed ones connect are written to a table for the stewards.
    """
    checkpoint_root(spark)
    nodes = _identity_nodes(spark, root).checkpoint()
    verdicts = ST.verdict_pairs(MM.labeled_pairs(read_review_decisions(spark, root)), nodes).checkpoint()
    groups, contradictions = ST.steward_groups(nodes, verdicts)
    contradictions.write.parquet(run_folder(spark, "contradicting_verdicts"))
    return groups


def _landed_month() -> Column:
    return F.trunc(utc_date(F.col("landed_at")), "month").alias("month")


def _landed_identities(layers: Layers) -> list[DataFrame]:
    """What identity clusters read of the valid rows, with the month (UTC) in which it first landed.

    Leads have their latest state of every month.  All releases read these tables, so each
    landing line is parsed once.
    """
    out = []
    for feed, columns in (("crm", ("contact_id", "account_id", "email", "phone")),
                          ("billing", ("invoice_id", "account_id", "email", "phone")),
                          ("support", ("ticket_id", "account_id", "requester_email"))):
        rows = Q.valid_rows(layers.std(feed, lineage=True), feed).select(*columns, _landed_month())
        out.append(stored(rows.groupBy(*columns).agg(F.min("month").alias("month")), f"landed_{feed}"))
    # A lead can be read once the header of its file has landed too.
    lines = layers.landing("marketing")
    opened = stored(lines.filter("line_no = 0").groupBy("source_file").agg(F.min("landed_at").alias("opened")), "opened_files")
    lines = lines.join(opened, "source_file").withColumn("landed_at", F.greatest("landed_at", "opened"))
    leads = S.std_marketing(B.repaired_marketing_fields(lines, ("dt", "landed_at")), carry=("landed_at",))
    states = (leads.filter(F.col("lead_id").isNotNull()).groupBy("lead_id", _landed_month())
              .agg(F.max(F.struct("dt", "email")).alias("s")).select("lead_id", "month", "s.*"))
    return [*out, stored(states, "landed_leads")]


def customer_id_registry(spark: SparkSession, root: str) -> DataFrame:
    """Lasting customer ids, released once for every month (UTC) in which records landed.

    Each release's ids by record are kept in a table of their own.  A release is never made
    again, so the job is due when a month is over.
    """
    layers, base, made, landed = Layers(spark, root), job_folder(spark, root, "customer_ids"), [], None
    months = P.union_all([layers.landing(f).select(_landed_month()).distinct() for f in FEEDS])
    held = spark.createDataFrame([], RG.HELD)
    for month, in months.distinct().orderBy("month").collect():
        nodes, merges = f"{base}/{month}/nodes", f"{base}/{month}/replaced"
        if not path_exists(spark, f"{nodes}/_SUCCESS"):
            landed = landed or _landed_identities(layers)
            crm, billing, support, leads = (rows.filter(F.col("month") <= F.lit(month)) for rows in landed)
            clusters = G.identity_clusters(G.identity_nodes(crm, billing, support, H.latest_leads(leads, ("email",))))
            ids, replaced = RG.carried_ids(held, stored(clusters.select("node", "cluster_id"), "released_clusters"), month)
            replaced.write.mode("overwrite").parquet(merges)
            ids.write.mode("overwrite").parquet(nodes)
        held = spark.read.parquet(nodes)
        made.append((month, held, spark.read.parquet(merges)))
    return RG.id_registry(made)


CHANGE_COLUMNS = {
    "crm": ("account_id", "email", "phone", "first_name", "last_name", "updated_at"),
    "billing": ("account_id", "email", "phone", "first_name", "last_name", "invoice_date"),
    "support": ("account_id", "requester_email", "created_at"),
    "marketing": ("email", "first_name", "last_name", "created_at"),
}


def gold_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Golden attribute changes per landing day (UTC date of arrival)."""
    from custodian.operators.changelog import gold_change_log as changes

    layers = Layers(spark, root)
    # Each table is read for its values, its keys and its days: written once, no line is parsed again.
    valid = {f: stored(Q.valid_rows(layers.std(f, lineage=True), f).select(*columns, "landed_at"), f"dated_{f}")
             for f, columns in CHANGE_COLUMNS.items()}
    return changes(valid["crm"], valid["billing"], valid["support"], valid["marketing"])
