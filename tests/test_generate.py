"""Generated feeds run through the whole pipeline and keep their planted defects."""

import datetime as dt
import re

from pyspark.sql import functions as F

from custodian.generate import defects as D


def test_each_defect_does_what_it_says(spark):
    """Made-up people; a rate of 1 corrupts every row, a rate of 0 none."""
    day = dt.date(2025, 1, 31)
    df = spark.createDataFrame([(i, "Ann Lee", day) for i in range(60)], "k int, name string, dt date")
    name = F.col("name")

    def names(rows):
        return {r["name"] for r in rows.collect()}

    assert names(D.inject_nulls(df, "name", 1.0, "k", "t")) == {None}
    assert names(D.inject_nulls(df, "name", 0.0, "k", "t")) == {"Ann Lee"}
    assert names(D.inject_shared_values(df, "name", F.lit("x"), 1.0, "k", "t")) == {"x"}
    assert names(D.inject_case_noise(df, "name", 1.0, "k", "t")) == {"ANN LEE", "ann lee", "Ann Lee"}
    hours = [r.at.hour + 24 * (r.at.date() - day).days
             for r in D.inject_time_drift(df, "at", F.col("dt"), "k", "t").withColumn(
                 "at", F.col("at").cast("timestamp_ntz")).collect()]
    assert min(hours) >= 8 - 12 and max(hours) < 18 + 12 and len(set(hours)) > 5
    phones = [r.p for r in D.inject_bad_phones(df, "p", "k", "t", 0.3, 0.5).collect()]
    assert None in phones
    assert any(p and re.fullmatch(r"\+1\d{10}", p) for p in phones)
    assert any(p and re.fullmatch(r"\+1(?=.{10}$)\d*[a-z]\d*", p) for p in phones)
    late = D.inject_late_rows(df, 1.0, "k", "t")
    assert {(str(r.dt), r["count"]) for r in late.groupBy("dt").count().collect()} == {
        ("2025-01-31", 60), ("2025-02-01", 60)}
    twice = D.inject_duplicates(df, 1.0, "k", "t", {"name": F.upper(name)})
    assert twice.count() == 120 and names(twice) == {"Ann Lee", "ANN LEE"}
    nested = D.inject_field_rename(df.withColumn("s", F.struct("k")), "s", "old", "new", name, F.col("k") >= 30)
    assert {(r.s.old, r.s.new) for r in nested.filter("k < 30").collect()} == {("Ann Lee", None)}
    assert {(r.s.old, r.s.new) for r in nested.filter("k >= 30").collect()} == {(None, "Ann Lee")}
    months = spark.createDataFrame([(m,) for m in (1, 2, 3, 12)], "m int")
    drifted = D.inject_header_drift(months, "m", [["a"], ["b"]]).collect()
    assert [r._header for r in drifted] == [["a"], ["b"], ["a"], ["b"]]
    children = D.expand_children(df.limit(1), "k", 3, "child").collect()
    assert [r.child for r in children] == [f"{children[0].k}-{n}" for n in (1, 2, 3)]


def test_typos_keep_short_and_null_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["ab", None, "alexander"] * 50)],
                               "k int, name string")
    out = D.inject_typos(df, "name", 1.0, "k", "t").collect()
    for r in out:
        if r["k"] % 3 == 0:
            assert r["name"] == "ab"
        elif r["k"] % 3 == 1:
            assert r["name"] is None
        else:
            assert r["name"] != "alexander" and abs(len(r["name"]) - 9) <= 1


def test_accounts_of_one_key_file_are_made_by_several_tasks(spark, tmp_path):
    from custodian.plans.generation import ACCOUNTS_PER_TASK, generate_base_customers
    keys = spark.range(3 * ACCOUNTS_PER_TASK).withColumnRenamed("id", "c_custkey")
    keys.coalesce(1).write.parquet(str(tmp_path / "customer.parquet"))
    made = generate_base_customers(spark, str(tmp_path))
    assert made.rdd.getNumPartitions() > 3
    assert made.select("account_id").distinct().count() == 3 * ACCOUNTS_PER_TASK
