"""Consent and language of lead emails, from CRM fields that aren't in the pinned schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import is_single_json_object, normalized_email, once, parse_iso_utc


def crm_preferences(lines: DataFrame) -> DataFrame:
    """(email, updated_at, consent, language) per CRM line; consent and language keep their JSON type.

    A text "true" is no consent, so both come from typed values rather than from rescued text.
    """
    def typed(value: Column, kind: str) -> Column:
        return once(value, lambda v: F.when(F.schema_of_variant(v) == kind.upper(), F.try_variant_get(v, "$", kind)))

    members = lines.filter(is_single_json_object(F.col("value"))).select(F.from_json("value", "map<string,variant>").alias("m"))

    def inner(name: str, member: str) -> Column:
        return F.try_variant_get(F.col("m")[name], f"$.{member}", "variant")

    return members.select(
        normalized_email(F.try_variant_get(F.col("m")["contact"], "$.email", "string")).alias("email"),
        parse_iso_utc(F.try_variant_get(F.col("m")["updated_at"], "$", "string")).alias("updated_at"),
        typed(inner("consent", "email"), "boolean").alias("consent"),
        typed(F.col("m")["preferred_language"], "string").alias("language"))


def marketing_consent_list(latest_leads: DataFrame, crm_lines: DataFrame) -> DataFrame:
    """One row per lead email: leads, consent (granted, refused, unknown), consent_at, preferred_language.

    The latest statement counts, one without a time as the oldest.  Of statements made
    at the same time, one refusal is enough.
    """
    leads = (latest_leads.select(normalized_email(F.col("email")).alias("email")).filter("email <> ''")
             .groupBy("email").agg(F.count(F.lit(1)).alias("leads")))
    said = crm_preferences(crm_lines).filter("email <> '' AND (consent IS NOT NULL OR language <> '')")
    latest = said.groupBy("email").agg(
        F.max(F.when(F.col("consent").isNotNull(), F.struct("updated_at", (~F.col("consent")).alias("refused")))).alias("c"),
        F.max(F.when(F.col("language") != "", F.struct("updated_at", "language"))).alias("l"))
    consent = F.when(F.col("c.refused"), "refused").when(~F.col("c.refused"), "granted").otherwise("unknown")
    return leads.join(latest, "email", "left").select(
        "email", "leads", consent.alias("consent"), F.col("c.updated_at").alias("consent_at"),
        F.col("l.language").alias("preferred_language"))
