"""Data-quality rules and the valid / quarantine / undecided split.

A feed's rule is an OR of named parts, evaluated with SQL three-valued
logic.  A row is valid when the rule is false, quarantined when it is true
and undecided when it is NULL (a NULL country code with no other failure).
The three outputs together are exactly the input, as bags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import has_ascii_letter


def rule_required(column: str) -> Column:
    """Fails on NULL; the empty string passes."""
    return F.col(column).isNull()


def rule_denied_values(column: str, values: list[str]) -> Column:
    """Fails on a listed value, case-sensitively; NULL gives NULL."""
    return F.col(column).isin(*values)


def rule_denied_pattern(column: str, regex: str) -> Column:
    """Fails when the pattern occurs anywhere in the value; NULL gives NULL."""
    return F.col(column).rlike(regex)


def _contact_rules() -> list[tuple[str, Column]]:
    return [
        ("account_id_missing", rule_required("account_id")),
        ("email_missing", rule_required("email")),
        ("country_denied", rule_denied_values("country_code", ["XX"])),
        ("phone_missing", rule_required("phone")),
        ("phone_has_letters", has_ascii_letter(F.col("phone"))),
    ]


def feed_rules(feed: str) -> list[tuple[str, Column]]:
    """Named rule parts of a feed, in reporting order."""
    if feed in ("crm", "billing"):
        return _contact_rules()
    if feed == "marketing":
        return [
            ("lead_id_missing", rule_required("lead_id")),
            ("email_missing", rule_required("email")),
            ("country_denied", rule_denied_values("country_code", ["XX"])),
        ]
    if feed == "support":
        return [
            ("account_id_missing", rule_required("account_id")),
            ("requester_email_missing", rule_required("requester_email")),
            ("ticket_text_missing", rule_required("ticket_text")),
            ("ticket_id_missing", rule_required("ticket_id")),
        ]
    raise ValueError(f"unknown feed {feed!r}")


def invalid_predicate(rules: list[tuple[str, Column]]) -> Column:
    """Three-valued OR of the rule parts."""
    return reduce(lambda a, b: a | b, [r for _, r in rules])


def feed_invalid(feed: str) -> Column:
    return invalid_predicate(feed_rules(feed))


def valid_rows(std: DataFrame, feed: str) -> DataFrame:
    return std.filter(~feed_invalid(feed))


def quarantine_rows(std: DataFrame, feed: str) -> DataFrame:
    return std.filter(feed_invalid(feed))


def undecided_rows(std: DataFrame, feed: str) -> DataFrame:
    return std.filter(feed_invalid(feed).isNull())


def split_by_rules(std: DataFrame, rules: list[tuple[str, Column]]) -> dict[str, DataFrame]:
    """valid, quarantine and undecided DataFrames over one input."""
    p = invalid_predicate(rules)
    return {"valid": std.filter(~p), "quarantine": std.filter(p), "undecided": std.filter(p.isNull())}


def rule_status(feed: str) -> Column:
    """'valid', 'quarantine' or 'undecided' per row."""
    p = feed_invalid(feed)
    return F.when(p.isNull(), "undecided").when(p, "quarantine").otherwise("valid")


def failed_parts(feed: str) -> Column:
    """array<string> of the rule parts that are true, in order."""
    parts = [F.when(expr, F.lit(name)) for name, expr in feed_rules(feed)]
    return F.array_compact(F.array(*parts))
