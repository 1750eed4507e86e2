"""RFC 4180 field splitting of one CSV line, as a JVM expression.

Fields are comma separated; a field may be double-quoted, with inner quotes
doubled.  An empty unquoted field is NULL, a quoted empty field is the empty
string, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run (doubled quotes allowed) or unquoted text, starting
# right after the start of the line or a comma.  The look-behind does not
# consume the comma, so an empty field after a comma is still found.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def split_csv_line(col: Column) -> Column:
    """array<string> of the line's fields, unquoted."""
    raw = F.regexp_extract_all(col, F.lit(_FIELD), 1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        body = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, body).when(field == "", F.lit(None).cast("string")).otherwise(field)

    # Most lines have no quotes; splitting those at their commas gives the same fields faster.
    plain = F.transform(F.split(col, ",", -1), lambda field: F.nullif(field, F.lit("")))
    return F.when(col.contains('"'), F.transform(raw, unquote)).otherwise(plain)
