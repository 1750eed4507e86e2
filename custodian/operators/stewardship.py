"""Identity groups that obey the data stewards' verdicts.

Records linked by shared values or by a confirmed match belong together, unless a
rejected match would come together with them.  Where no rejected match lies between linked
records, all of them are one group.  Elsewhere, too, most records are in no rejected match:
whatever connects only those is one group.  Such a group then joins one contested
neighbour, if it has any.  Only contested records are left to be merged step by step,
and there are at most two for each verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.operators.graph import _cut, connected_components, linking_values, pair_components
from custodian.session import stored


def verdict_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(a, b, label) for judged contact pairs that are both nodes; a contact and itself are no pair."""
    known = nodes.select("node").distinct()
    named = pairs.select(F.concat(F.lit("crm:"), "left_contact_id").alias("a"),
                         F.concat(F.lit("crm:"), "right_contact_id").alias("b"), "label").filter("a <> b")
    return (named.join(known.withColumnRenamed("node", "a"), "a", "left_semi")
            .join(known.withColumnRenamed("node", "b"), "b", "left_semi"))


def _merged_contested(links: DataFrame, apart: DataFrame) -> DataFrame:
    """(node, root): merges linked nodes until every link left would unite a pair that is kept apart.

    ``links`` and ``apart`` hold unordered pairs as a < b.  In each round a link is used if
    it comes first, in an order drawn anew, at both of its ends; so at least one is, and no
    two merges of a round meet.
    """
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while True:
        links = _cut(links.join(apart, ["a", "b"], "left_anti"))
        if links.isEmpty():
            return roots
        draw = F.struct(F.xxhash64("a", "b", F.lit(turn)).alias("h"), "a", "b")
        ends = links.select(F.col("a").alias("end"), draw.alias("link")).union(links.select("b", draw))
        first = ends.groupBy("end").agg(F.min("link").alias("link"))
        used = _cut(first.groupBy("link").count().filter("count = 2").select(F.col("link.b").alias("old"), F.col("link.a").alias("new")))

        def moved(pairs: DataFrame) -> DataFrame:
            for end in ("a", "b"):
                pairs = (pairs.join(used.withColumnRenamed("old", end), end, "left")
                         .withColumn(end, F.coalesce("new", end)).drop("new"))
            return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct()

        links, apart = moved(links), _cut(moved(apart))
        roots = _cut(roots.join(used, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")))
        turn += 1


def _contested_groups(keys: DataFrame, values: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, group_id) for every node of ``keys``, and the rejected pairs that confirmed ones connect.

    ``values`` has the (node, value) pairs that link the nodes, ``verdicts`` only pairs of them.
    """
    sure = pair_components(verdicts.filter("label").select("a", "b"))
    bonds = _cut(keys.join(sure, "node", "left").select("node", F.coalesce("component", "node").alias("bond")))
    values = _cut(values.join(bonds, "node").select("bond", "value").distinct())

    rejected = (verdicts.filter("NOT label").join(bonds.toDF("a", "left_bond"), "a").join(bonds.toDF("b", "right_bond"), "b"))
    contradictions = rejected.filter("left_bond = right_bond").select("a", "b")
    apart = _cut(rejected.filter("left_bond <> right_bond")
                 .select(F.least("left_bond", "right_bond").alias("a"), F.greatest("left_bond", "right_bond").alias("b")).distinct())
    contested = apart.select(F.col("a").alias("bond")).union(apart.select("b")).distinct()

    free = bonds.select("bond").distinct().join(contested, "bond", "left_anti")
    free_values = values.join(contested, "bond", "left_anti")
    linked = connected_components(free_values.toDF("node", "value")).toDF("bond", "calm")
    calm = _cut(free.join(linked, "bond", "left").select("bond", F.coalesce("calm", "bond").alias("calm")))
    hosts = values.join(contested, "bond", "left_semi").groupBy("value").agg(F.min("bond").alias("host"))
    homes = (free_values.join(calm, "bond").join(hosts, "value").groupBy("calm").agg(F.min("host").alias("host")))
    placed = _cut(calm.join(homes, "calm", "left").select("bond", F.coalesce("host", "calm").alias("place"))
                  .unionByName(contested.withColumn("place", F.col("bond"))))

    held = (values.join(placed, "bond").join(contested.withColumnRenamed("bond", "place"), "place", "left_semi")
            .select("value", "place").distinct())
    links = (held.withColumnRenamed("place", "a").join(held.withColumnRenamed("place", "b"), "value")
             .filter("a < b").select("a", "b").distinct())
    roots = _merged_contested(links, apart).toDF("place", "root")
    grouped = (bonds.join(placed, "bond").join(roots, "place", "left")
               .select("node", F.coalesce("root", "place").alias("root")))
    least = grouped.groupBy("root").agg(F.min("node").alias("group_id"))
    return grouped.join(least, "root").select("node", "group_id"), contradictions


def steward_groups(nodes: DataFrame, verdicts: DataFrame, max_share: int = 100) -> tuple[DataFrame, DataFrame]:
    """(node, cluster_id, group_id) for every node, and the rejected pairs that confirmed ones connect.

    ``verdicts`` comes from ``verdict_pairs``.  ``cluster_id`` is that of ``identity_clusters``
    and ``group_id`` the group's smallest node.  A group is connected by links among its own
    nodes, and no two linked groups could be united without bringing a rejected pair together.
    Which of several such groupings comes out is fixed by the node names.

    Clusters and the confirmed matches between them make wholes.  A whole without a rejected
    pair is one group, so only the nodes of the others are looked at again.
    """
    values = stored(linking_values(nodes, max_share), "linking_values")
    clusters = stored(nodes.select("node").distinct().join(connected_components(values), "node", "left")
                      .select("node", F.coalesce("label", "node").alias("cluster_id")), "steward_clusters")
    judged = _cut(verdicts.join(clusters.toDF("a", "left_cluster"), "a").join(clusters.toDF("b", "right_cluster"), "b"))
    wholes = pair_components(judged.filter("label").select("left_cluster", "right_cluster")).toDF("cluster_id", "whole")

    def whole_of(rows: DataFrame, cluster: str, name: str) -> DataFrame:
        return (rows.join(wholes.withColumnRenamed("cluster_id", cluster), cluster, "left")
                .withColumn(name, F.coalesce("whole", cluster)).drop("whole"))

    judged = whole_of(whole_of(judged, "left_cluster", "left_whole"), "right_cluster", "right_whole")
    judged = _cut(judged.filter("left_whole = right_whole").select("a", "b", "label", F.col("left_whole").alias("group_id")))
    disputed = judged.filter("NOT label").select("group_id").distinct()
    placed = stored(whole_of(clusters, "cluster_id", "group_id"), "steward_wholes")
    open_nodes = _cut(placed.join(disputed, "group_id", "left_semi").select("node", "cluster_id"))
    groups, contradictions = _contested_groups(
        open_nodes.select("node"), values.join(open_nodes, "node", "left_semi"),
        judged.join(disputed, "group_id", "left_semi").select("a", "b", "label"))
    settled = placed.join(disputed, "group_id", "left_anti").select("node", "cluster_id", "group_id")
    return settled.unionByName(open_nodes.join(groups, "node")), contradictions
