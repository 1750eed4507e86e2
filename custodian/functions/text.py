"""String normalization and classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: ASCII white space at either end of a string.
_EDGE_SPACE = r"^\s+|\s+\z"


def lower_text(col: Column) -> Column:
    """Unicode-aware lower case; never trims."""
    return F.lower(col)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalized_email(col: Column) -> Column:
    """Email as compared across feeds: lower-cased, then stripped of white space."""
    return strip_space(F.lower(col))


def strict_int(col: Column) -> Column:
    """Text read as an int: NULL unless optional sign and digits within int range.

    Spark's cast trims spaces and accepts other forms, so the text is checked
    first; ``try_cast`` turns out-of-range values into NULL.
    """
    text = col.cast("string")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))


def has_ascii_letter(col: Column) -> Column:
    """True when the text contains an ASCII letter; NULL for NULL."""
    return col.rlike("[A-Za-z]")


def ascii_digits(col: Column) -> Column:
    """The ASCII digits of a text, in order."""
    return F.regexp_replace(col, "[^0-9]", "")
