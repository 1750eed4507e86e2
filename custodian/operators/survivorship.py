"""Survivorship: one golden record per customer.

Candidates are the union of the four valid tables (not the linkage table,
whose rows multiply), each under the customer id the linkage gives it.  A
policy maps each golden attribute to a rule; all rules of a policy run in one
``groupBy(...).agg(...)``.  Each rule is a ``max`` over a struct whose first
field says the value is present, so a NULL never wins, and whose last field
is the value itself, so the final tie-break is the greatest value.  ``max``
over structs aggregates partially on the map side, so a customer with very
many candidates costs one row per map task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import date_start_utc, utc_text

CANDIDATE_COLUMNS = ("customer_unique_id", "source", "record_id", "record_time", "email",
                     "phone", "first_name", "last_name", "updated_at")


@dataclass(frozen=True)
class Rule:
    """``kind`` is most_recent, longest_string, prefer_source or latest.

    ``priority`` lists sources from best to worst; unlisted sources share the
    rank after the last listed one.
    """

    kind: str
    priority: tuple[str, ...] = ()


DEFAULT_POLICY: dict[str, Rule] = {
    "email": Rule("most_recent", ("crm", "marketing", "support", "billing")),
    "phone": Rule("longest_string"),
    "first_name": Rule("prefer_source", ("crm", "support")),
    "last_name": Rule("prefer_source", ("crm", "support")),
    "updated_at": Rule("latest"),
}


#: The rules behind DEFAULT_POLICY in the form of a rule file.
CURRENT_RULES = """
survivorship:
  email: {rule: most_recent, source_priority: [crm, web, support]}
  phone: {rule: longest_string}
  first_name: {rule: prefer_source, source_priority: [crm, support]}
  last_name: {rule: prefer_source, source_priority: [crm, support]}
  updated_at: {rule: most_recent}
"""
#: A proposal that trusts billing first.
BILLING_FIRST_RULES = """
survivorship:
  email: {rule: prefer_source, source_priority: [billing, crm]}
  phone: {rule: most_recent}
  first_name: {rule: prefer_source, source_priority: [billing, crm]}
  last_name: {rule: prefer_source, source_priority: [billing, crm]}
  updated_at: {rule: most_recent}
"""


def load_policy(text: str) -> dict[str, Rule]:
    """Policy from YAML text of the form ``attr: {rule: name, source_priority: [..]}``.

    The attributes may stand below a top-level key ``survivorship``.  The source
    name ``web`` means the marketing feed.  An unknown rule is an error.
    """
    import yaml

    raw = yaml.safe_load(text) or {}
    raw = raw.get("survivorship", raw) or {}
    aliases = {"web": "marketing"}
    kinds = {"most_recent": "most_recent", "longest_string": "longest_string",
             "longest": "longest_string", "prefer_source": "prefer_source"}
    policy = {}
    for attr, spec in raw.items():
        spec = spec or {}
        rule = spec.get("rule", "most_recent")
        if rule not in kinds:
            raise ValueError(f"unknown survivorship rule for {attr}: {rule}")
        kind = kinds[rule]
        prio = tuple(aliases.get(s, s) for s in spec.get("source_priority", []) or [])
        if attr == "updated_at" and kind == "most_recent" and not prio:
            kind = "latest"
        policy[attr] = Rule(kind, prio)
    return policy


def source_rank(priority: tuple[str, ...], source: Column) -> Column:
    """Higher is better: the first listed source ranks highest."""
    n = len(priority)
    expr = F.lit(0)
    if priority:
        expr = F.when(source == priority[0], F.lit(n))
        for i, name in enumerate(priority[1:], start=1):
            expr = expr.when(source == name, F.lit(n - i))
        expr = expr.otherwise(F.lit(0))
    return expr


def _key(value: Column, *order: Column) -> Column:
    return F.struct(value.isNotNull().alias("present"),
                    *[o.alias(f"k{i}") for i, o in enumerate(order)],
                    value.alias("value"))


def _pick(value: Column, *order: Column) -> Column:
    return F.max(_key(value, *order))["value"]


def _time_keys(ts: Column) -> list[Column]:
    return [ts.isNotNull(), ts]


def survive_most_recent(value: Column, ts: Column, source: Column,
                        source_priority: tuple[str, ...] = ()) -> Column:
    """Latest record time wins (NULL time is oldest); source priority breaks ties."""
    return _pick(value, *_time_keys(ts), source_rank(source_priority, source))


def survive_longest_string(value: Column, ts: Column) -> Column:
    """Longest value in characters wins, then the latest record time."""
    return _pick(value, F.length(value), *_time_keys(ts))


def survive_prefer_source(value: Column, ts: Column, source: Column,
                          source_priority: tuple[str, ...]) -> Column:
    """Best-ranked source wins, then the latest record time."""
    return _pick(value, source_rank(source_priority, source), *_time_keys(ts))


def rule_key(attr: str, rule: Rule, ts: str = "record_time", source: str = "source") -> Column:
    """The struct whose maximum over a customer's candidates carries the winning value."""
    v, t, s = F.col(attr), F.col(ts), F.col(source)
    if rule.kind == "most_recent":
        return _key(v, *_time_keys(t), source_rank(rule.priority, s))
    if rule.kind == "longest_string":
        return _key(v, F.length(v), *_time_keys(t))
    if rule.kind == "prefer_source":
        return _key(v, source_rank(rule.priority, s), *_time_keys(t))
    if rule.kind == "latest":
        return _key(v)
    raise ValueError(f"unknown rule {rule.kind!r}")


def rule_column(attr: str, rule: Rule, ts: str = "record_time", source: str = "source") -> Column:
    v, t, s = F.col(attr), F.col(ts), F.col(source)
    if rule.kind == "most_recent":
        return survive_most_recent(v, t, s, rule.priority)
    if rule.kind == "longest_string":
        return survive_longest_string(v, t)
    if rule.kind == "prefer_source":
        return survive_prefer_source(v, t, s, rule.priority)
    if rule.kind == "latest":
        return F.max(v)
    raise ValueError(f"unknown rule {rule.kind!r}")


def golden_record(records: DataFrame, key: str = "customer_unique_id",
                  policy: dict[str, Rule] | None = None) -> DataFrame:
    """One row per key; each attribute is chosen by its own rule."""
    policy = policy or DEFAULT_POLICY
    aggs = [rule_column(attr, rule).alias(attr) for attr, rule in policy.items()]
    return records.groupBy(key).agg(*aggs)


def policy_preview(records: DataFrame, current: str, proposed: str,
                   key: str = "customer_unique_id") -> DataFrame:
    """(key, attribute, old_value, new_value) of all golden values that a proposed rule file changes.

    Both files are evaluated in one aggregation.  An attribute that one of them lacks is NULL there.
    """
    sides = {"old": load_policy(current), "new": load_policy(proposed)}
    gold = records.groupBy(key).agg(*[
        rule_column(attr, rule).alias(f"{side}_{attr}") for side, policy in sides.items() for attr, rule in policy.items()])

    def shown(side: str, attr: str) -> Column:
        if attr not in sides[side]:
            return F.lit(None).cast("string")
        value = F.col(f"{side}_{attr}")
        return utc_text(value) if attr == "updated_at" else value.cast("string")

    pairs = [F.struct(F.lit(a).alias("attribute"), shown("old", a).alias("old_value"), shown("new", a).alias("new_value"))
             for a in sorted({*sides["old"], *sides["new"]})]
    return (gold.select(key, F.explode(F.array(*pairs)).alias("p")).select(key, "p.*")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def account_email_keys(crm_valid: DataFrame, billing_valid: DataFrame,
                       support_valid: DataFrame) -> DataFrame:
    """Distinct (customer_unique_id, email) pairs that marketing leads are matched on.

    The linkage compares a lead with the first non-NULL of the CRM, billing and
    support email of a linked row.  A row carries the CRM email whenever its
    account has a valid CRM contact; billing and support rows of other accounts
    carry their own email.  Working on distinct pairs avoids the linkage's
    row multiplication.
    """
    crm_accounts = crm_valid.select("account_id").distinct()
    crm = crm_valid.select(F.col("account_id"), F.col("email"))
    bil = (billing_valid.join(crm_accounts, "account_id", "left_anti")
           .select("account_id", "email"))
    sup = (support_valid.join(crm_accounts, "account_id", "left_anti")
           .select("account_id", F.col("requester_email").alias("email")))
    return (crm.unionByName(bil).unionByName(sup)
            .filter(F.col("email").isNotNull())
            .select(F.col("account_id").cast("string").alias("customer_unique_id"), "email")
            .distinct())


def lead_customer_ids(marketing_valid: DataFrame, keys: DataFrame) -> DataFrame:
    """Every valid lead row with each customer id it is linked under.

    A lead that matched no account keeps its own email as its id.
    """
    matched = marketing_valid.join(keys.withColumnRenamed("email", "__key"),
                                   F.col("email") == F.col("__key"), "left")
    return matched.withColumn("customer_unique_id",
                              F.coalesce(F.col("customer_unique_id"), F.col("email"))).drop("__key")


def customer_candidates(crm_valid: DataFrame, billing_valid: DataFrame, support_valid: DataFrame,
                        marketing_valid: DataFrame) -> DataFrame:
    """Every valid source record under the customer id the linkage gives it."""
    null_s = F.lit(None).cast("string")
    null_t = F.lit(None).cast("timestamp")
    crm = crm_valid.select(
        F.col("account_id").cast("string").alias("customer_unique_id"), F.lit("crm").alias("source"),
        F.col("contact_id").alias("record_id"), F.col("updated_at").alias("record_time"),
        "email", "phone", "first_name", "last_name", "updated_at")
    bil = billing_valid.select(
        F.col("account_id").cast("string").alias("customer_unique_id"),
        F.lit("billing").alias("source"), F.col("invoice_id").alias("record_id"),
        date_start_utc(F.col("invoice_date")).alias("record_time"),
        "email", "phone", "first_name", "last_name", null_t.alias("updated_at"))
    sup = support_valid.select(
        F.col("account_id").cast("string").alias("customer_unique_id"),
        F.lit("support").alias("source"), F.col("ticket_id").alias("record_id"),
        F.col("created_at").alias("record_time"), F.col("requester_email").alias("email"),
        null_s.alias("phone"), null_s.alias("first_name"), null_s.alias("last_name"),
        null_t.alias("updated_at"))
    keys = account_email_keys(crm_valid, billing_valid, support_valid)
    mkt = lead_customer_ids(marketing_valid, keys).select(
        "customer_unique_id", F.lit("marketing").alias("source"),
        F.col("lead_id").alias("record_id"), F.col("created_at").alias("record_time"),
        "email", null_s.alias("phone"), "first_name", "last_name", null_t.alias("updated_at"))
    return crm.unionByName(bil).unionByName(sup).unionByName(mkt)
