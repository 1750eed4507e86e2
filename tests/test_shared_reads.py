"""Costly steps run once: results read written tables and not their input again."""

import itertools
import random

from custodian.operators import bronze
from custodian.operators.graph import identity_clusters
from custodian.operators.similarity import jaccard_pairs
from custodian.plans import jobs
from tests.helpers import lines

NODES = "node string, source string, record_id string, account_id int, email string, digits string"


def test_clusters_read_their_records_once(spark, tmp_path):
    rows = [(f"crm:{i}", "crm", str(i), i // 3 if i < 9 else None, "a@x.test" if i in (2, 3) else None, None) for i in range(11)]
    spark.createDataFrame(rows, NODES).write.parquet(str(tmp_path / "nodes"))
    found = identity_clusters(spark.read.parquet(str(tmp_path / "nodes")))
    assert not [f for f in found.inputFiles() if str(tmp_path) in f]
    assert {r.node: (r.cluster_id, r.cluster_size) for r in found.collect()} == {
        **{f"crm:{i}": ("crm:0", 6) for i in range(6)}, **{f"crm:{i}": ("crm:6", 3) for i in (6, 7, 8)},
        "crm:9": ("crm:9", 1), "crm:10": ("crm:10", 1)}


def test_cluster_records_parse_no_landing_line_again(spark, small_root):
    assert not [f for f in jobs.cluster_golden_records(spark, small_root).inputFiles() if "_landing.parquet" in f]


def test_similar_sets_equal_brute_force(spark, tmp_path):
    draw = random.Random(5)
    bases = [draw.sample("abcdefghijklmnopqrstuvwxyz", n) for n in (1, 2, 3, 5, 9, 12, 20)]
    sets = [sorted({t if draw.random() > 0.06 else draw.choice("0123") for t in b}) for b in bases for _ in range(12)]
    rows = [(f"{i:03}", i % 5, s) for i, s in enumerate(sets)]
    spark.createDataFrame(rows, "id string, grp int, tokens array<string>").write.parquet(str(tmp_path / "sets"))
    for threshold in (0.5, 0.8):
        found = jaccard_pairs(spark.read.parquet(str(tmp_path / "sets")), threshold)
        assert not [f for f in found.inputFiles() if str(tmp_path) in f]
        want = {(a, b): len({*x} & {*y}) / len({*x} | {*y}) for (a, g, x), (b, h, y) in itertools.combinations(rows, 2) if g != h}
        assert sorted(tuple(r) for r in found.collect()) == sorted((*k, v) for k, v in want.items() if v >= threshold)


def test_releases_parse_the_landing_lines_once(spark, small_root, monkeypatch, tmp_path):
    parsed, parse = [], bronze.repaired_marketing_fields
    monkeypatch.setattr(bronze, "repaired_marketing_fields", lambda *a: parsed.append(1) or parse(*a))
    monkeypatch.setattr(jobs, "job_folder", lambda *a: str(tmp_path / "ids"))
    ids = jobs.customer_id_registry(spark, small_root)
    assert ids.select("last_release").distinct().count() >= 1 and len(list((tmp_path / "ids").iterdir())) > 1
    assert len(parsed) == 1


def test_marketing_lines_do_not_work_out_their_header_again(spark):
    rows = lines(spark, "marketing", [("a.csv", "lead_id,Email,x,x"), ("a.csv", "1,a@b.test,2,3,4"), ("a.csv", "5,c@d.test")])
    found = bronze.bronze_marketing(rows)
    assert "slice(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.lead_id: r._rescued for r in found.collect()} == {
        "1": {"Email": "a@b.test", "_c2": "2", "x": "3", "_c4": "4"}, "5": {"Email": "c@d.test"}}


def test_golden_changes_parse_no_landing_line_again(spark, small_root):
    assert not [f for f in jobs.gold_change_log(spark, small_root).inputFiles() if "_landing.parquet" in f]


def test_backlog_parses_no_landing_line_again(spark, small_root):
    assert not [f for f in jobs.quarantine_backlog(spark, small_root).inputFiles() if "_landing.parquet" in f]


def test_header_places_are_worked_out_once_per_header(spark):
    headers = spark.createDataFrame([(["email", "x", "lead_id", "email"],)], "_header array<string>")
    assert bronze.spare_fields(headers).first()["_places"] == [2, 0, -1, -1, -1, -1, -1, -1]
