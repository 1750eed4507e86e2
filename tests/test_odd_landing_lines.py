"""Landing lines that are odd but must neither stop a load nor be lost."""

import pytest
from pyspark.sql import functions as F

from custodian.functions import is_single_json_object, strict_int
from custodian.operators import bronze
from custodian.operators.graph import pair_components
from custodian.operators.similarity import shingles
from custodian.operators.survivorship import DEFAULT_POLICY, load_policy
from tests.helpers import lines


def test_repeated_unknown_keys_keep_the_last(spark):
    text = '{"ticket_id":"1-1","x":"a","x":"b","priority":"low"}'
    row = bronze.bronze_support(lines(spark, "support", [("f", text)])).first()
    assert (row.ticket_id, row._rescued, row._corrupt_record) == ("1-1", {"x": "b"}, None)


def test_repeated_and_empty_headers_are_rescued(spark):
    feed = lines(spark, "marketing", [("f", "lead_id,x,,x,email"), ("f", "1-L,a,b,c,e@x.test")])
    row = bronze.bronze_marketing(feed).first()
    assert (row.lead_id, row.email, row._rescued) == ("1-L", "e@x.test", {"_c1": "a", "_c2": "b", "x": "c"})


def test_only_standard_json_and_whole_numbers(spark):
    texts = ["{'a':'x'}", '{"a":NaN}', '{"a":1}', "12\n", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_single_json_object(F.col("t")), strict_int(F.col("t"))).collect()
    assert [r[0] for r in got[:3]] == [False, False, True]
    assert [r[1] for r in got[3:]] == [None, 12]


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in pair_components(chain).collect()} == {0}


def test_short_text_has_no_shingles(spark):
    df = spark.createDataFrame([("",), ("ab",), ("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(shingles(F.col("t"))).collect()] == [[], [], ["abc"], []]


def test_policy_text_with_top_level_key():
    text = """
survivorship:
  email: {rule: most_recent, source_priority: [crm, web, support, billing]}
  phone: {rule: longest_string}
  first_name: {rule: prefer_source, source_priority: [crm, support]}
  last_name: {rule: prefer_source, source_priority: [crm, support]}
  updated_at: {rule: most_recent}
"""
    assert load_policy(text) == DEFAULT_POLICY
    with pytest.raises(ValueError):
        load_policy("email: {rule: newest}")
