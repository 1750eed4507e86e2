"""Reusable defect operators: each takes clean rows and corrupts a share of them.

``rate`` is a fraction in [0, 1]; ``tag`` names the draw so that unrelated
defects are independent.  Rows are selected by ``key``, the row's identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.functions import draw


def _hit(tag: str, key: Column, rate: float) -> Column:
    return (draw(tag, key) % 10000) < F.lit(int(round(rate * 10000)))


def pick_category(values: list[str], d: Column) -> Column:
    """One of the values by a draw; repeated values act as weights."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (d % len(values) + 1).cast("int"))


def expand_children(df: DataFrame, key: str, count: Column | int, child_key: str,
                    sep: str = "-") -> DataFrame:
    """Explode each row into ``count`` children with ids ``<key><sep><n>``."""
    n = F.lit(count) if isinstance(count, int) else count
    return (df.withColumn("__n", F.explode(F.sequence(F.lit(1), n)))
            .withColumn(child_key, F.concat(F.col(key).cast("string"), F.lit(sep),
                                            F.col("__n").cast("string")))
            .drop("__n"))


def inject_nulls(df: DataFrame, column: str, rate: float, key: str, tag: str) -> DataFrame:
    return df.withColumn(column, F.when(_hit(tag, F.col(key), rate), F.lit(None))
                         .otherwise(F.col(column)))


def inject_shared_values(df: DataFrame, column: str, value: Column, rate: float, key: str,
                         tag: str) -> DataFrame:
    """Replace a share of values by ``value`` (for example an address shared across accounts)."""
    return df.withColumn(column, F.when(_hit(tag, F.col(key), rate), value).otherwise(F.col(column)))


def inject_typos(df: DataFrame, column: str, rate: float, key: str, tag: str) -> DataFrame:
    """Swap an interior character with its predecessor, drop it or replace it.

    NULL values and values shorter than three characters pass through.
    """
    v, k = F.col(column), F.col(key)
    length = F.length(v)
    pos = (draw(f"{tag}|pos", k) % F.greatest(length - 2, F.lit(1)) + 2).cast("int")  # 2..len-1
    kind = draw(f"{tag}|kind", k) % 3
    before = F.substring(v, F.lit(1), pos - 2)
    prev_c = F.substring(v, pos - 1, F.lit(1))
    cur_c = F.substring(v, pos, F.lit(1))
    after = F.substring(v, pos + 1, F.lit(1 << 30))
    letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"),
                         (draw(f"{tag}|chr", k) % 26 + 1).cast("int"), F.lit(1))
    swapped = F.concat(before, cur_c, prev_c, after)
    dropped = F.concat(before, prev_c, after)
    replaced = F.concat(before, prev_c, letter, after)
    typo = F.when(kind == 0, swapped).when(kind == 1, dropped).otherwise(replaced)
    apply = v.isNotNull() & (length >= 3) & _hit(tag, k, rate)
    return df.withColumn(column, F.when(apply, typo).otherwise(v))


def inject_case_noise(df: DataFrame, column: str, rate: float, key: str, tag: str,
                      styles: tuple[str, ...] = ("upper", "lower", "title")) -> DataFrame:
    funcs = {"upper": F.upper, "lower": F.lower, "title": F.initcap}
    v, k = F.col(column), F.col(key)
    choice = draw(f"{tag}|style", k) % len(styles)
    styled = F.lit(None).cast("string")
    for i, s in reversed(list(enumerate(styles))):
        styled = F.when(choice == i, funcs[s](v)).otherwise(styled)
    return df.withColumn(column, F.when(_hit(tag, k, rate), styled).otherwise(v))


def inject_time_drift(df: DataFrame, column: str, day: Column, key: str, tag: str) -> DataFrame:
    """A random minute from 08:00 UTC of ``day``, shifted by up to twelve hours either way."""
    k = F.col(key)
    base = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + 8 * 3600
                               + (draw(f"{tag}|min", k) % 600) * 60)
    shift = (draw(f"{tag}|h", k) % 25 - 12).cast("int")
    return df.withColumn(column, F.timestamp_add("HOUR", shift, base))


def inject_bad_phones(df: DataFrame, column: str, key: str, tag: str,
                      null_rate: float = 0.05, letter_rate: float = 0.10) -> DataFrame:
    """NULL for a share of rows, a letter among the digits for a share of the rest, else +1 and 10 digits."""
    k = F.col(key)
    digits = F.lpad((draw(f"{tag}|d", k) % 10000000000).cast("string"), 10, "0")
    clean = F.concat(F.lit("+1"), digits)
    letter = F.char(draw(f"{tag}|l", k) % 26 + 97)
    letters = F.overlay(clean, letter, (draw(f"{tag}|at", k) % 10 + 3).cast("int"), F.lit(1))
    out = (F.when(_hit(f"{tag}|null", k, null_rate), F.lit(None).cast("string"))
           .when(_hit(f"{tag}|letters", k, letter_rate), letters).otherwise(clean))
    return df.withColumn(column, out)


def inject_late_rows(df: DataFrame, rate: float, key: str, tag: str, day: str = "dt") -> DataFrame:
    """Copy a share of each day's rows into the next day's delivery."""
    late = df.filter(_hit(tag, F.col(key), rate)).withColumn(day, F.date_add(F.col(day), 1))
    return df.unionByName(late)


def inject_duplicates(df: DataFrame, rate: float, key: str, tag: str,
                      mutate: dict[str, Column] | None = None) -> DataFrame:
    """Re-append a share of rows, optionally with columns changed (an upper-cased address)."""
    dup = df.filter(_hit(tag, F.col(key), rate))
    if mutate:
        dup = dup.withColumns(mutate)
    return df.unionByName(dup)


def inject_field_rename(df: DataFrame, struct_col: str, old: str, new: str, value: Column,
                        after: Column) -> DataFrame:
    """Nest ``value`` under ``old`` before the cutover and under ``new`` from it on."""
    return df.withColumn(struct_col, F.col(struct_col).withField(
        old, F.when(~after, value)).withField(new, F.when(after, value)))


def header_variant(month: Column, variants: list[list[str]]) -> Column:
    """Header names used in a month: variant (month - 1) mod len(variants)."""
    arr = F.array(*[F.array(*[F.lit(n) for n in v]) for v in variants])
    return F.element_at(arr, (F.pmod(month - 1, F.lit(len(variants))) + 1).cast("int"))


def inject_header_drift(df: DataFrame, month_col: str, variants: list[list[str]]) -> DataFrame:
    """Attach the header names of each row's month as ``_header``."""
    return df.withColumn("_header", header_variant(F.col(month_col), variants))
