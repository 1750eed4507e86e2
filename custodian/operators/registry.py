"""Customer ids that outlive the clusters they were given to.

Clusters are named by their smallest record, so their names change as records arrive.  A
lasting id moves with most of the records that held it, from one release to the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD = "node string, master_id string, first_release date"


def carried_ids(held: DataFrame, clusters: DataFrame, release: dt.date) -> tuple[DataFrame, DataFrame]:
    """The next release's (node, master_id, first_release), and (master_id, replaced_by) of merged ids.

    ``held`` is the release before.  An id goes to the cluster with most of its nodes, then
    the smallest ``cluster_id``.  Of several ids in a cluster the one released first stays,
    then the smallest; a cluster without one gets a new id.
    """
    votes = held.join(clusters, "node").groupBy("master_id", "first_release", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    homes = votes.groupBy("master_id", "first_release").agg(F.min(F.struct(-F.col("n"), "cluster_id"))["cluster_id"].alias("cluster_id"))
    stay = homes.groupBy("cluster_id").agg(F.min(F.struct("first_release", "master_id")).alias("stay"))
    ids = clusters.select("cluster_id").distinct().join(stay, "cluster_id", "left").select(
        "cluster_id", F.coalesce("stay.master_id", F.concat(F.lit(f"{release:%Y-%m}:"), "cluster_id")).alias("master_id"),
        F.coalesce("stay.first_release", F.lit(release)).alias("first_release"))
    replaced = homes.join(stay, "cluster_id").filter("master_id <> stay.master_id").select("master_id", F.col("stay.master_id").alias("replaced_by"))
    return clusters.join(ids, "cluster_id").select("node", "master_id", "first_release"), replaced


def id_registry(releases: list[tuple[dt.date, DataFrame, DataFrame]]) -> DataFrame:
    """One row per id ever given: when it was held, its records at the end, and the id that stands for it now.

    ``releases`` holds (date, held, replaced) in order, as ``carried_ids`` returns them.
    """
    known = None
    for release, held, replaced in releases:
        now = held.groupBy("master_id", "first_release").agg(F.count(F.lit(1)).alias("records")).select(
            "master_id", "first_release", F.lit(release).alias("last_release"), "records", F.col("master_id").alias("current_id"))
        if known is not None:
            alive = now.select(F.col("master_id").alias("current_id"), F.lit(True).alias("alive"))
            moved = (known.join(now.select("master_id"), "master_id", "left_anti")
                     .join(replaced.withColumnRenamed("master_id", "current_id"), "current_id", "left")
                     .withColumn("current_id", F.coalesce("replaced_by", "current_id")).join(alive, "current_id", "left")
                     .withColumn("current_id", F.when(F.col("alive"), F.col("current_id"))))
            now = now.unionByName(moved.select(now.columns))
        known = now
    return known
