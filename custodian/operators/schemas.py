"""Column types of the landing feeds: inferred on the first run, stored and compared with later records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.operators.bronze import with_file_header
from custodian.operators.profiles import json_field_paths

#: Paths whose type is stated rather than inferred.
HINTS = {"crm": {"updated_at": "timestamp"}, "support": {"created_at": "timestamp"}}


def value_type(v: Column) -> Column:
    """boolean, bigint, double or string of a JSON value; object for one with members; null."""
    t = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), "null").when(t.startswith("OBJECT"), "object").when(t == "BOOLEAN", "boolean")
            .when(t == "BIGINT", "bigint").when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "double")
            .otherwise("string"))


def json_columns(lines: DataFrame) -> DataFrame:
    """(column_path, kind, landed_at) of every value in the lines that has no members of its own."""
    paths = json_field_paths(lines, value_type, ("landed_at",))
    return paths.filter("kind <> 'object'").select(F.col("field_path").alias("column_path"), "kind", "landed_at")


def csv_columns(lines: DataFrame) -> DataFrame:
    """The same for CSV lines: each record holds the names of its file's header, all text."""
    return with_file_header(lines).select(F.explode(F.array_distinct("_header")).alias("column_path"),
                                          F.lit("string").alias("kind"), "landed_at")


def inferred_types(columns: DataFrame, hints: dict[str, str]) -> DataFrame:
    """(column_path, data_type): the narrowest type that holds all non-null values of a path.

    Kinds are merged on the executors; booleans mixed with numbers, and paths without any
    value, are text.
    """
    kinds = F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))
    stated = F.lit(None).cast("string")
    for path, data_type in hints.items():
        stated = F.when(F.col("column_path") == path, data_type).otherwise(stated)
    alone = F.when(F.size("kinds") == 1, F.get("kinds", F.lit(0)))
    numbers = F.when(F.array_sort("kinds") == F.array(F.lit("bigint"), F.lit("double")), "double")
    return (columns.groupBy("column_path").agg(kinds.alias("kinds"))
            .select("column_path", F.coalesce(stated, alone, numbers, F.lit("string")).alias("data_type")))


def compare_columns(columns: DataFrame, stored: DataFrame) -> DataFrame:
    """(column_path, pinned, data_type, records) of all columns against the stored types."""
    held = columns.groupBy("column_path").agg(F.count(F.lit(1)).alias("records"))
    return held.join(stored, "column_path", "left").select(
        "column_path", F.col("data_type").isNotNull().alias("pinned"), "data_type", "records")
