"""Latest states and histories of contacts and leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTACT_ATTRS = ("account_id", "email", "phone", "first_name", "last_name", "address", "city",
                 "postal_code", "country_code")
LEAD_ATTRS = ("email", "first_name", "last_name", "country_code", "region", "utm_campaign",
              "created_at")


def latest_contact_version(crm_std: DataFrame) -> DataFrame:
    """Most recent row per contact: latest updated_at, then dt, then greatest attributes.

    Struct comparison puts NULL lowest, which is the order the rule wants, and
    the ``max`` aggregates partially before the shuffle.
    """
    # Two partial aggregations instead of a distinct count: first one row per
    # (contact, updated_at), then one row per contact.
    per_version = (crm_std.filter(F.col("contact_id").isNotNull())
                   .groupBy("contact_id", "updated_at")
                   .agg(F.max(F.struct("dt", *CONTACT_ATTRS)).alias("v"),
                        F.count(F.lit(1)).alias("n")))
    best = F.max(F.struct("updated_at", *[F.col(f"v.{c}").alias(c) for c in ("dt", *CONTACT_ATTRS)]))
    agg = (per_version.groupBy("contact_id")
           .agg(best.alias("b"), F.count("updated_at").alias("versions"),
                F.sum("n").cast("bigint").alias("lines")))
    return agg.select(F.col("b.account_id"), F.col("b.address"), F.col("b.city"), "contact_id",
                      F.col("b.email"), F.col("b.first_name"), F.col("b.last_name"),
                      F.col("b.phone"), F.col("b.country_code"), F.col("b.postal_code"),
                      F.col("b.updated_at"), F.col("b.dt"), "versions", "lines")


def lead_day_states(leads: DataFrame) -> DataFrame:
    """One row per lead and snapshot day: the greatest row of that day."""
    best = F.max(F.struct(*LEAD_ATTRS))
    return (leads.filter(F.col("lead_id").isNotNull()).groupBy("lead_id", "dt")
            .agg(best.alias("s"))
            .select("lead_id", "dt", *[F.col(f"s.{a}").alias(a) for a in LEAD_ATTRS]))


def latest_lead_snapshot(leads: DataFrame) -> DataFrame:
    """Latest state of every lead across daily full snapshots."""
    states = lead_day_states(leads)
    best = F.max(F.struct("dt", *LEAD_ATTRS))
    agg = (states.groupBy("lead_id")
           .agg(best.alias("b"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                F.count("dt").alias("snapshots")))
    return agg.select("lead_id", *[F.col(f"b.{a}").alias(a) for a in LEAD_ATTRS],
                      "first_dt", "last_dt", "snapshots")


def latest_leads(leads: DataFrame, attrs: tuple[str, ...] = LEAD_ATTRS) -> DataFrame:
    """``latest_lead_snapshot`` without its day counts: one partial aggregation, and no row per day in the shuffle.

    ``attrs`` may be the first few of LEAD_ATTRS, as ties are broken in their order.
    """
    return (leads.filter(F.col("lead_id").isNotNull()).groupBy("lead_id")
            .agg(F.max(F.struct("dt", *attrs)).alias("b")).select("lead_id", "b.*"))


def marketing_snapshot_diff(leads: DataFrame) -> DataFrame:
    """Day-over-day lead changes between consecutive snapshot days.

    Each day's states are joined with the previous snapshot day's states,
    shifted forward by one snapshot.  The list of days is one row per day and
    is broadcast; the state join is on (lead, day), a unique key per side.
    """
    states = lead_day_states(leads)
    days = states.select("dt").distinct()
    # One row per snapshot day: small enough to broadcast whatever the data size.
    nxt = (days.withColumn("next_dt", F.lead("dt").over(Window.orderBy("dt")))
           .filter(F.col("next_dt").isNotNull()))
    prev = (states.join(F.broadcast(nxt), "dt")
            .select("lead_id", F.col("next_dt").alias("dt"),
                    *[F.col(a).alias(f"p_{a}") for a in LEAD_ATTRS], F.lit(True).alias("p_here")))
    later_days = nxt.select(F.col("next_dt").alias("dt"))
    cur = (states.join(F.broadcast(later_days), "dt", "left_semi")
           .select("lead_id", "dt", *LEAD_ATTRS, F.lit(True).alias("c_here")))
    both = cur.join(prev, ["lead_id", "dt"], "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"p_{a}")), F.lit(a))
                                        for a in LEAD_ATTRS]))
    kind = (F.when(F.col("p_here").isNull(), "added")
            .when(F.col("c_here").isNull(), "removed")
            .when(F.size(changed) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (both.select("dt", "lead_id", kind.alias("change_type"),
                        F.when(kind == "changed", changed).otherwise(empty).alias("changed_columns"))
            .filter(F.col("change_type").isNotNull()))


def contact_versions(crm_std: DataFrame) -> DataFrame:
    """One row per (contact_id, updated_at): the greatest attribute tuple, NULL lowest."""
    return (crm_std.filter(F.col("contact_id").isNotNull() & F.col("updated_at").isNotNull())
            .groupBy("contact_id", "updated_at")
            .agg(F.max(F.struct(*CONTACT_ATTRS)).alias("a"))
            .select("contact_id", "updated_at", *[F.col(f"a.{c}").alias(c) for c in CONTACT_ATTRS]))


def contact_history_scd2(versions: DataFrame) -> DataFrame:
    """Type-2 history from contact versions: unchanged versions fold into the
    previous one; each remaining version is valid until the next one."""
    w = Window.partitionBy("contact_id").orderBy("updated_at")
    same = None
    for c in CONTACT_ATTRS:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.lag("updated_at").over(w).isNull()
    kept = versions.withColumn("__keep", first | ~same).filter("__keep")
    w2 = Window.partitionBy("contact_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w2)
    return kept.select("contact_id", *CONTACT_ATTRS, F.col("updated_at").alias("valid_from"),
                       nxt.alias("valid_to"), nxt.isNull().alias("is_current"))
