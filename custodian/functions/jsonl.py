"""JSON-line expressions: exact object detection and kind classification.

Spark's JSON reader stops after the first value of a line and ignores what
follows, so ``{"a":1} x`` would parse.  A line counts as one JSON object only
when (1) it parses as an object, (2) wrapped in brackets it parses as an array
of exactly one element, and (3) its brackets balance once string literals are
removed.  All three checks run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, escapes included, written as an unrolled loop with
# possessive quantifiers so that long texts do not recurse per character.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


#: Only what the JSON standard allows counts as JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it.

    A filter on a parsed field is pushed below the parsing, where Spark writes out every
    mention in full; nested ones would multiply to hundreds of parses per line.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_map(col: Column) -> Column:
    """Top-level members as map<string,string>: strings unquoted, other values
    as compact JSON text.  NULL when the text does not start with an object."""
    return F.from_json(col, "map<string,string>", STRICT)


def unique_entries(entries: Column) -> Column:
    """Entries (key, value) without those whose key comes again later: the last one counts."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))


def unique_members(members: Column) -> Column:
    """A parsed map in which every key occurs once."""
    def unique(m: Column) -> Column:
        keys = F.map_keys(m)
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys),
                      F.map_from_entries(unique_entries(F.map_entries(m)))).otherwise(m)
    return once(members, unique)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def is_single_json_object(col: Column) -> Column:
    """True when the text is exactly one JSON object (white space allowed around it)."""
    skeleton = F.regexp_replace(col, _STRING_LITERAL, '""')
    wrapped = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", STRICT)
    balanced = once(skeleton, lambda s: (_count(s, "{") == _count(s, "}")) & (_count(s, "[") == _count(s, "]")))
    return F.coalesce(
        json_map(col).isNotNull()
        & once(wrapped, lambda w: (F.size(w) == 1) & F.get(w, F.lit(0)).isNotNull())
        & balanced,
        F.lit(False),
    )


def json_kind(text: Column) -> Column:
    """Kind of a JSON value given as compact text (as map parsing returns it).

    A NULL text is a JSON null.  Map parsing returns strings unquoted, so any
    text that is not an object, array, number, boolean or null was a string.
    """
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.startswith("{") & F.from_json(text, "map<string,string>").isNotNull(), "object")
        .when(text.startswith("[") & F.from_json(text, "array<string>").isNotNull(), "array")
        .otherwise("string")
    )
