"""Lasting customer ids over several releases."""

import datetime as dt

from pyspark.sql import functions as F

from custodian.operators import registry
from custodian.plans import jobs

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def test_ids_follow_most_of_their_records(spark):
    clusters = {
        JAN: {"a": "abc", "d": "de", "f": "fg", "h": "h", "k": "kl"},
        FEB: {"a": "a", "b": "bcde", "f": "f", "g": "g", "0": "0kl"},  # abc splits and meets de; fg splits evenly; h is gone
        MAR: {"0": "0kl", "a": "abcdef", "g": "g"},
    }
    held, releases = spark.createDataFrame([], registry.HELD), []
    for release, found in clusters.items():
        rows = spark.createDataFrame([(n, c) for c, nodes in found.items() for n in nodes], "node string, cluster_id string")
        held, replaced = registry.carried_ids(held, rows, release)
        held = held.checkpoint()
        releases.append((release, held, replaced.checkpoint()))
    got = {r[0]: tuple(r)[1:] for r in registry.id_registry(releases).collect()}
    assert got == {
        "2025-01:a": (JAN, MAR, 6, "2025-01:a"), "2025-01:d": (JAN, JAN, 2, "2025-01:a"), "2025-01:f": (JAN, FEB, 1, "2025-01:a"),
        "2025-01:h": (JAN, JAN, 1, None), "2025-01:k": (JAN, MAR, 3, "2025-01:k"),
        "2025-02:a": (FEB, FEB, 1, "2025-01:a"), "2025-02:g": (FEB, MAR, 1, "2025-02:g")}


def test_last_release_holds_every_cluster_and_is_kept(spark, odd_root):
    ids = jobs.customer_id_registry(spark, odd_root).checkpoint()
    last = ids.agg(F.max("last_release")).first()[0]
    clusters = jobs.identity_clusters(spark, odd_root)
    assert ids.filter(F.col("last_release") == last).agg(F.count("*"), F.sum("records")).first() == \
        clusters.agg(F.count_distinct("cluster_id"), F.count("*")).first()
    assert ids.exceptAll(jobs.customer_id_registry(spark, odd_root)).isEmpty()
