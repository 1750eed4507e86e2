"""Graph work on records: merge chains and identity clusters.

Both are iterative joins.  Every iteration's result is checkpointed to the
session's checkpoint folder, which cuts the lineage (the plan stays small and
a lost executor only recomputes one iteration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.functions import ascii_digits, normalized_email
from custodian.session import checkpoint_root, stored


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def support_merge_roots(tickets: DataFrame) -> DataFrame:
    """Resolve merge chains by pointer doubling.

    ``tickets`` has one row per ticket with ``ticket_id``, ``account_id`` and
    ``merge_ref``.  After round k every unfinished ticket has jumped 2^k
    pointers, so chains of length n finish in about log2(n) rounds.  Tickets
    still unfinished when the jump length exceeds the number of tickets are on
    or lead into a cycle; their root is the smallest ticket of that cycle.
    """
    n = F.regexp_extract("merge_ref", r"^merged-into:([0-9]+)\z", 1)
    ptr = F.when(F.col("merge_ref").rlike(r"^merged-into:[0-9]+\z"),
                 F.concat(F.col("account_id").cast("string"), F.lit("-"), n))
    nodes = tickets.select("ticket_id", ptr.alias("target"))
    ids = nodes.select(F.col("ticket_id").alias("target"), F.lit(True).alias("exists"))
    typed = nodes.join(ids, "target", "left")
    # kind: 'root' (points nowhere), 'dangling' (points to a missing ticket), 'link'.
    typed = typed.select("ticket_id", "target",
                         F.when(F.col("target").isNull(), "root")
                         .when(F.col("exists").isNull(), "dangling").otherwise("link").alias("kind"))
    typed = _cut(typed)
    total = typed.count()
    # state: ticket -> (cur, steps, end kind or NULL while unfinished, min id on path)
    state = typed.select(
        "ticket_id",
        F.when(F.col("kind") == "link", F.col("target")).otherwise(F.col("ticket_id")).alias("cur"),
        F.when(F.col("kind") == "link", 1).otherwise(0).alias("steps"),
        F.when(F.col("kind") != "link", F.col("kind")).alias("end"),
        F.least(F.col("ticket_id"), F.coalesce(F.col("target"), F.col("ticket_id"))).alias("path_min"))
    state = _cut(state)
    jump = 1
    while True:
        open_rows = state.filter(F.col("end").isNull()).limit(1).count()
        if open_rows == 0 or jump > total:
            break
        nxt = state.select(F.col("ticket_id").alias("n_id"), F.col("cur").alias("n_cur"),
                           F.col("steps").alias("n_steps"), F.col("end").alias("n_end"),
                           F.col("path_min").alias("n_min"))
        joined = state.join(nxt, F.col("cur") == F.col("n_id"), "left")
        is_open = F.col("end").isNull()
        state = joined.select(
            "ticket_id",
            F.when(is_open, F.col("n_cur")).otherwise(F.col("cur")).alias("cur"),
            F.when(is_open, F.col("steps") + F.col("n_steps")).otherwise(F.col("steps")).alias("steps"),
            F.when(is_open, F.col("n_end")).otherwise(F.col("end")).alias("end"),
            F.when(is_open, F.least("path_min", "n_min")).otherwise(F.col("path_min")).alias("path_min"))
        state = _cut(state)
        jump *= 2
    # Open tickets landed inside their cycle; a node inside a cycle saw the
    # whole cycle once the jump covered every ticket.
    cyc = state.filter(F.col("end").isNull())
    cycle_min = cyc.select(F.col("ticket_id").alias("c_id"), F.col("path_min").alias("c_min"))
    opened = (cyc.join(cycle_min, F.col("cur") == F.col("c_id"), "left")
              .select("ticket_id", F.col("c_min").alias("root_ticket_id"),
                      F.lit("cycle").alias("status"), F.lit(None).cast("int").alias("hops")))
    done = state.filter(F.col("end").isNotNull())
    status = (F.when(F.col("steps") == 0, F.col("end"))
              .when(F.col("end") == "root", "resolved").otherwise("dangling"))
    finished = done.select("ticket_id", F.col("cur").alias("root_ticket_id"),
                           F.when(status == "root", "root").otherwise(status).alias("status"),
                           F.col("steps").cast("int").alias("hops"))
    return finished.unionByName(opened)


def pair_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge list: its component's smallest node.

    ``pairs`` has two columns of one type; self-links only make their node
    known.  Alternates large-star and small-star steps: each node links its
    larger neighbours, then its smaller ones, to the smallest it knows.  Paths
    halve in every round, so a chain of n nodes takes about log2(n) rounds, and
    the edge list never grows.  Ends when a round changes no edge.
    """
    first, second = pairs.columns
    nodes = pairs.select(F.col(first).alias("node")).union(pairs.select(second)).distinct()
    edges = _cut(pairs.filter(F.col(first) != F.col(second))
                 .select(F.greatest(first, second).alias("hi"), F.least(first, second).alias("lo"))
                 .distinct())
    state = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("at", "to")
        least = both.groupBy("at").agg(F.min("to").alias("low"))
        large = (both.join(least, "at").filter(F.col("to") > F.col("at"))
                 .select(F.col("to").alias("hi"), F.least("at", "low").alias("lo")).distinct())
        low = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(low, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("low").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")))).alias("e"))
        edges = _cut(small.select("e.hi", "e.lo").filter(F.col("hi") > F.col("lo")).distinct())
        # Equal edge lists have equal counts and checksums.
        found = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                                F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first())
        if found == state:
            break
        state = found
    return (nodes.join(edges, F.col("node") == F.col("hi"), "left")
            .select("node", F.coalesce("lo", "node").alias("component")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node (``label``) of each component of a bipartite node-value graph.

    A node links its values to the smallest of them, and the components are those
    of the values: most nodes of a component hold the same few values, so there
    are far fewer links between values than between nodes.
    """
    edges = stored(edges.select("node", "value"), "component_edges")
    home = edges.groupBy("node").agg(F.min("value").alias("home"))
    links = stored(edges.join(home, "node").select("home", "value").distinct(), "component_links")
    groups = pair_components(links).toDF("home", "group")
    placed = stored(home.join(groups, "home").select("node", "group"), "component_nodes")
    return (placed.join(placed.groupBy("group").agg(F.min("node").alias("label")), "group")
            .select("node", "label"))


def identity_nodes(crm_valid: DataFrame, billing_valid: DataFrame, support_valid: DataFrame,
                   latest_leads: DataFrame) -> DataFrame:
    """(node, source, record_id, account, email, digits) for every identity node."""
    def digits(c):
        d = ascii_digits(F.col(c))
        return F.when(F.length(d) >= 10, d)

    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    parts = [
        crm_valid.select(F.lit("crm").alias("source"), F.col("contact_id").alias("record_id"),
                         "account_id", normalized_email(F.col("email")).alias("email"),
                         digits("phone").alias("digits")),
        billing_valid.select(F.lit("billing").alias("source"), F.col("invoice_id").alias("record_id"),
                             "account_id", normalized_email(F.col("email")).alias("email"),
                             digits("phone").alias("digits")),
        support_valid.select(F.lit("support").alias("source"), F.col("ticket_id").alias("record_id"),
                             "account_id", normalized_email(F.col("requester_email")).alias("email"),
                             null_s.alias("digits")),
        latest_leads.filter(F.col("email").isNotNull()).select(
            F.lit("marketing").alias("source"), F.col("lead_id").alias("record_id"),
            null_i.alias("account_id"), normalized_email(F.col("email")).alias("email"),
            null_s.alias("digits")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.filter(F.col("record_id").isNotNull())
            .withColumn("node", F.concat(F.col("source"), F.lit(":"), F.col("record_id"))))


def linking_values(nodes: DataFrame, max_share: int = 100) -> DataFrame:
    """(node, value) for accounts, normalized emails and phone digits that link their nodes.

    An email or digit string held by more than ``max_share`` nodes is a
    placeholder or shared inbox and makes no links.
    """
    vals = nodes.select("node", F.explode(F.array(
        F.when(F.col("account_id").isNotNull(),
               F.concat(F.lit("a:"), F.col("account_id").cast("string"))),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.col("email"))),
        F.when(F.col("digits").isNotNull(), F.concat(F.lit("p:"), F.col("digits"))))).alias("value")
    ).filter(F.col("value").isNotNull()).distinct()
    overshared = (vals.groupBy("value").agg(F.count(F.lit(1)).alias("holders"))
                  .filter(~F.col("value").startswith("a:") & (F.col("holders") > max_share)))
    return vals.join(overshared, "value", "left_anti").select("node", "value")


def identity_clusters(nodes: DataFrame, max_share: int = 100) -> DataFrame:
    """Connected components over the values that link nodes."""
    nodes = stored(nodes, "identity_nodes")  # parsing the landing lines is the dear part
    labels = connected_components(linking_values(nodes, max_share))
    # A node without a linking value is a cluster of its own.
    ids = stored(nodes.select("node", "source", "record_id").distinct().join(labels, "node", "left")
                 .withColumn("cluster_id", F.coalesce("label", "node")).drop("label"), "identity_clusters")
    sized = ids.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return ids.join(sized, "cluster_id").select("node", "source", "record_id", "cluster_id", "cluster_size")
