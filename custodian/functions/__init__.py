"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from custodian.functions.text import (
    ascii_digits, has_ascii_letter, lower_text, normalized_email, strict_int, strip_space,
)
from custodian.functions.jsonl import (
    json_map, is_single_json_object, json_kind, once, unique_members,
)
from custodian.functions.csvline import split_csv_line
from custodian.functions.draws import draw, pct
from custodian.functions.instants import (
    parse_iso_utc, parse_loose_utc, date_start_utc, utc_date, utc_hour_start, utc_text,
    utc_wall_clock,
)

__all__ = [
    "ascii_digits", "has_ascii_letter", "lower_text", "normalized_email", "strict_int",
    "strip_space", "json_map", "is_single_json_object", "json_kind", "once",
    "unique_members",
    "split_csv_line",
    "draw", "pct", "parse_iso_utc", "parse_loose_utc", "date_start_utc", "utc_date",
    "utc_hour_start", "utc_text", "utc_wall_clock",
]
