"""Per-day changes of golden records, computed from arrival days without replays.

The golden record of a customer on day D is the survivorship over the
candidates that had arrived by D, under the customer ids the linkage gives on
D.  Because every rule is a ``max`` over a struct, a customer's golden record
only grows with new candidates, except where a candidate stops belonging to
the customer.  That happens in exactly one way: a lead matched through a
billing or support email of an account without a CRM contact moves away when
the account's first CRM contact arrives.  So per customer:

* permanent contributions (own rows, and leads matched through a CRM email)
  give a running maximum over arrival days;
* temporary contributions (leads matched through billing or support emails)
  give a second running maximum that ends on the account's first CRM day;
* a lead-only customer id (the lead's email) exists while no account holds
  that email as a matching key, tracked as a running count of key openings
  and closings.

Golden values are evaluated only on the days something can change for a
customer, and consecutive values are compared attribute by attribute.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions import date_start_utc, utc_date, utc_text
from custodian.operators.survivorship import DEFAULT_POLICY, rule_key

ATTRS = ("email", "phone", "first_name", "last_name", "updated_at")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dated_candidates(crm: DataFrame, billing: DataFrame, support: DataFrame) -> DataFrame:
    """Own-account candidates with their arrival day (``avail``)."""
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    day = utc_date(F.col("landed_at")).alias("avail")
    return _union([
        crm.select(F.col("account_id").cast("string").alias("id"), F.lit("crm").alias("source"),
                   F.col("updated_at").alias("record_time"), "email", "phone", "first_name",
                   "last_name", "updated_at", day),
        billing.select(F.col("account_id").cast("string").alias("id"), F.lit("billing").alias("source"),
                       date_start_utc(F.col("invoice_date")).alias("record_time"), "email", "phone",
                       "first_name", "last_name", null_t.alias("updated_at"), day),
        support.select(F.col("account_id").cast("string").alias("id"), F.lit("support").alias("source"),
                       F.col("created_at").alias("record_time"), F.col("requester_email").alias("email"),
                       null_s.alias("phone"), null_s.alias("first_name"), null_s.alias("last_name"),
                       null_t.alias("updated_at"), day),
    ])


def key_intervals(crm: DataFrame, billing: DataFrame, support: DataFrame) -> DataFrame:
    """(id, email, start, end) when a linked row of account ``id`` compares leads on ``email``.

    CRM emails match from their first arrival on (``end`` NULL); billing and
    support emails of an account match from their first arrival until the
    account's first CRM contact arrives.
    """
    day = utc_date(F.col("landed_at"))
    crm_first = crm.groupBy(F.col("account_id").cast("string").alias("id")) \
        .agg(F.min(day).alias("crm_first"))
    crm_keys = (crm.filter(F.col("email").isNotNull())
                .groupBy(F.col("account_id").cast("string").alias("id"), "email")
                .agg(F.min(day).alias("start")).withColumn("end", F.lit(None).cast("date")))
    other = _union([billing.select("account_id", "email", "landed_at"),
                    support.select("account_id", F.col("requester_email").alias("email"),
                                   "landed_at")]).filter(F.col("email").isNotNull())
    other_keys = (other.groupBy(F.col("account_id").cast("string").alias("id"), "email")
                  .agg(F.min(day).alias("start"))
                  .join(crm_first, "id", "left")
                  .select("id", "email", "start", F.col("crm_first").alias("end"))
                  .filter(F.col("end").isNull() | (F.col("start") < F.col("end"))))
    return crm_keys.unionByName(other_keys)


def lead_rows(marketing: DataFrame) -> DataFrame:
    null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    return marketing.select(F.lit("marketing").alias("source"), F.col("created_at").alias("record_time"),
                            "email", null_s.alias("phone"), "first_name", "last_name",
                            null_t.alias("updated_at"), utc_date(F.col("landed_at")).alias("avail"))


def gold_change_log(crm: DataFrame, billing: DataFrame, support: DataFrame,
                    marketing: DataFrame, policy=None) -> DataFrame:
    """Changes (change_dt, customer_unique_id, attribute, old_value, new_value).

    Inputs are the valid tables with their ``landed_at`` carried along.
    """
    policy = policy or DEFAULT_POLICY
    own = dated_candidates(crm, billing, support)
    keys = key_intervals(crm, billing, support)
    leads = lead_rows(marketing)
    matched = leads.join(keys, "email")
    start = F.greatest(F.col("avail"), F.col("start"))
    live = F.col("end").isNull() | (start < F.col("end"))
    lead_contrib = matched.filter(live).select(
        "id", "source", "record_time", "email", "phone", "first_name", "last_name", "updated_at",
        start.alias("avail"), F.col("end"))
    contrib = _union([
        own.withColumns({"end": F.lit(None).cast("date"), "lead_only": F.lit(False)}),
        lead_contrib.withColumn("lead_only", F.lit(False)),
        leads.select(F.lit(True).alias("lead_only"), F.col("email").alias("id"), "source", "record_time", "email", "phone",
                     "first_name", "last_name", "updated_at", "avail",
                     F.lit(None).cast("date").alias("end")),
    ]).withColumn("kind", F.when(F.col("end").isNull(), "p").otherwise("t"))
    # Partial maxima per id, day and kind; ``end`` is one day per account for temporaries.
    daily = (contrib.groupBy("id", "lead_only", "avail", "kind")
             .agg(*[F.max(rule_key(a, policy[a])).alias(f"k_{a}") for a in ATTRS],
                  F.max("end").alias("end")))
    # Lead-only ids exist while no account holds their email as a key.
    openings = keys.select(F.col("email").alias("id"), F.col("start").alias("day"), F.lit(1).alias("d"))
    closings = keys.filter(F.col("end").isNotNull()).select(
        F.col("email").alias("id"), F.col("end").alias("day"), F.lit(-1).alias("d"))
    email_ids = leads.select(F.col("email").alias("id")).distinct()
    key_events = (openings.unionByName(closings).join(email_ids, "id", "left_semi")
                  .groupBy("id", F.lit(True).alias("lead_only"), "day").agg(F.sum("d").alias("d")))
    ends = daily.filter(F.col("kind") == "t").select("id", "lead_only", F.col("end").alias("day"))
    step = ["id", "lead_only", "day"]
    days = _union([daily.select("id", "lead_only", F.col("avail").alias("day")), ends,
                   key_events.select(*step)]).distinct()
    p = daily.filter(F.col("kind") == "p").select("id", "lead_only", F.col("avail").alias("day"),
                                                 *[F.col(f"k_{a}").alias(f"p_{a}") for a in ATTRS])
    t = daily.filter(F.col("kind") == "t").select("id", "lead_only", F.col("avail").alias("day"),
                                                 *[F.col(f"k_{a}").alias(f"t_{a}") for a in ATTRS],
                                                 F.col("end").alias("t_end"))
    grid = (days.join(p, step, "left").join(t, step, "left")
            .join(key_events, step, "left"))
    w = Window.partitionBy("id", "lead_only").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.select(
        *step,
        *[F.max(f"p_{a}").over(w).alias(f"rp_{a}") for a in ATTRS],
        *[F.max(f"t_{a}").over(w).alias(f"rt_{a}") for a in ATTRS],
        F.max("t_end").over(w).alias("t_end"),
        F.sum(F.coalesce("d", F.lit(0))).over(w).alias("active"),
        F.max(F.when(F.col("p_email").isNotNull() | F.col("t_email").isNotNull(), F.lit(1)))
        .over(w).alias("seen"))
    exists = F.col("seen").isNotNull() & (~F.col("lead_only") | (F.col("active") == 0))
    values = []
    for a in ATTRS:
        temp = F.when(F.col("t_end").isNull() | (F.col("day") < F.col("t_end")), F.col(f"rt_{a}"))
        best = F.greatest(F.col(f"rp_{a}"), temp)["value"]
        text = utc_text(best) if a == "updated_at" else best
        values.append(F.when(exists, text).alias(a))
    states = grid.select(*step, *values)
    w2 = Window.partitionBy("id", "lead_only").orderBy("day")
    states = states.select("id", "day", *ATTRS, *[F.lag(a).over(w2).alias(f"old_{a}") for a in ATTRS])
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"old_{a}").alias("old_value"),
                               F.col(a).alias("new_value")) for a in ATTRS])
    return (states.select(F.col("day").alias("change_dt"), F.col("id").alias("customer_unique_id"),
                          F.explode(pairs).alias("c"))
            .select("change_dt", "customer_unique_id", "c.attribute", "c.old_value", "c.new_value")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))
