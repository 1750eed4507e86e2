"""Counts, unions, keyed samples, buckets, limits and struct helpers."""

from pyspark.sql import functions as F

from custodian.operators import relational as R
from custodian.operators.standardize import flatten_struct, normalize_case


def test_row_counts_and_union(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    counts = {r["table_name"]: r["rows"] for r in R.row_counts({"a": a, "b": b}).collect()}
    assert counts == {"a": 2, "b": 1}
    both = R.union_by_name(a, b)
    assert both.count() == 3 and both.filter(F.col("v").isNull()).count() == 1


def test_keyed_sample_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    one = R.sample_rows(df, "k", 0.1, 42)
    other = R.sample_rows(df.repartition(13), "k", 0.1, 42)
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
    assert 120 < one.count() < 280


def test_buckets_are_never_negative(spark):
    df = R.hash_bucket(spark.range(500).withColumnRenamed("id", "k"), "k", 7)
    assert df.agg(F.min("bucket"), F.max("bucket")).first() == (0, 6)


def test_ordered_limit_is_repeatable(spark):
    df = spark.range(100).withColumnRenamed("id", "k").repartition(5)
    assert [r["k"] for r in R.limit_rows(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_flatten_and_case(spark):
    df = spark.createDataFrame([(1, ("A@X", "Ana"))], "id int, c struct<email:string,name:string>")
    flat = normalize_case(flatten_struct(df, "c"), ["email"])
    row = flat.first()
    assert flat.columns == ["id", "email", "name"] and row["email"] == "a@x" and row["name"] == "Ana"
