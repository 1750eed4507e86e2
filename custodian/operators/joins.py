"""Join operators that stay balanced under skewed and NULL keys.

Spark plans a full outer equi-join as one sort-merge join whose partitions
adaptive execution cannot split, so one hot key (a placeholder email on a
tenth of all rows, say) lands in a single task.  ``full_outer_join`` returns
the same bag of rows from three parts that can each be split or
pre-aggregated:

* matched pairs come from an inner join, where adaptive skew handling splits
  a hot key on either side;
* unmatched rows of each side come from an anti join against the *distinct*
  keys of the other side.  Partial aggregation collapses a hot key to one row
  per map task before the shuffle, and the anti join's streamed side can be
  split.  Rows with a NULL key never match, so the anti join keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_like(df: DataFrame, names: list[str]) -> list[Column]:
    return [F.lit(None).cast(df.schema[n].dataType).alias(n) for n in names]


def full_outer_join(left: DataFrame, right: DataFrame, left_key: Column,
                    right_key: Column) -> DataFrame:
    """Bag-equal to ``left.join(right, left_key == right_key, "full")``.

    Column names of the two sides must be disjoint.  Output columns are the
    left columns followed by the right columns.
    """
    lcols, rcols = left.columns, right.columns
    clash = set(lcols) & set(rcols)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    lk, rk = "__left_key", "__right_key"
    lt = left.withColumn(lk, left_key)
    rt = right.withColumn(rk, right_key)
    matched = lt.join(rt, F.col(lk) == F.col(rk), "inner").select(*lcols, *rcols)
    r_keys = rt.select(F.col(rk)).filter(F.col(rk).isNotNull()).distinct()
    l_keys = lt.select(F.col(lk)).filter(F.col(lk).isNotNull()).distinct()
    left_only = lt.join(r_keys, F.col(lk) == F.col(rk), "left_anti")
    right_only = rt.join(l_keys, F.col(rk) == F.col(lk), "left_anti")
    return (matched
            .unionByName(left_only.select(*lcols, *_nulls_like(right, rcols)))
            .unionByName(right_only.select(*_nulls_like(left, lcols), *rcols)))


def left_outer_join(left: DataFrame, right: DataFrame, left_key: Column,
                    right_key: Column) -> DataFrame:
    """Bag-equal to ``left.join(right, left_key == right_key, "left")``.

    Built from an inner join (splittable on either side) and an anti join of
    the left side against the right side's distinct keys, so a key that is hot
    on the right side does not put all of its rows into one task either.
    """
    lcols, rcols = left.columns, right.columns
    clash = set(lcols) & set(rcols)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    lk, rk = "__left_key", "__right_key"
    lt = left.withColumn(lk, left_key)
    rt = right.withColumn(rk, right_key)
    matched = lt.join(rt, F.col(lk) == F.col(rk), "inner").select(*lcols, *rcols)
    r_keys = rt.select(F.col(rk)).filter(F.col(rk).isNotNull()).distinct()
    left_only = lt.join(r_keys, F.col(lk) == F.col(rk), "left_anti")
    return matched.unionByName(left_only.select(*lcols, *_nulls_like(right, rcols)))
