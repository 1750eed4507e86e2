"""Balanced label propagation: documents move to the shards of what they are linked with.

Shards have quotas that differ by at most one row.  In every round the members of a
group vote for the shard that holds most of them, shards accept members up to their
quota, small groups first, and everything else fills the room that is left, groups
side by side.  Groups stand for their links, so a group of any size costs one row a
member, never a row a pair.

Positions come from range-partitioned sorts of narrow rows.  Equal keys are split by a
hash of the document, so a group with a third of all rows is many tasks' work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.tables import corpus_table, stored


def with_position(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's 0-based place in the order of columns `order`, gapless and distributed."""
    tie = F.xxhash64("doc_id").alias("_tie")
    rows = stored(df.select("*", tie).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie")
                  .withColumn("_at", F.monotonically_increasing_id()), "sorted_rows")
    # The upper bits of _at number the partition, the lower 33 count within it.
    part = F.shiftright("_at", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_tie", "_at", "_part", "_start"))


def _first_shard(place: Column, room: list[int]) -> Column:
    """The shard whose room holds place 0, 1, 2 ... of those left over."""
    ends, total = [], 0
    for free in room:
        total += free
        ends.append(total)
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= place))


def _cut(state: DataFrame) -> int:
    """Members outside the shard that holds most of their group."""
    held = state.filter("grp is not null").groupBy("grp", "shard").agg(F.count(F.lit(1)).alias("n"))
    most = held.groupBy("grp").agg((F.sum("n") - F.max("n")).alias("away"))
    return most.agg(F.coalesce(F.sum("away"), F.lit(0))).first()[0]


def propagate(members: DataFrame, shards: int) -> DataFrame:
    """Add `shard` to rows with a group number `grp` (NULL: linked with nothing).

    Row counts of shards differ by at most one.  Rounds go on while they reduce the
    members that are away from most of their group.
    """
    total = members.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    # Hash order is a fair first deal; a round then settles it to the quotas.
    state = members.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    best, kept = None, None
    while True:
        held = state.filter("grp is not null").groupBy("grp", "shard").agg(F.count(F.lit(1)).alias("n"))
        votes = held.groupBy("grp").agg(
            F.max_by("shard", F.struct("n", F.xxhash64("grp", "shard"))).alias("want"), F.sum("n").alias("links")
        ).filter("links > 1")
        asked = with_position(state.join(votes, "grp", "left").fillna(shards, ["want"]).fillna(0, ["links"]),
                              ["want", "links", "grp"], "place")
        firsts = {r["want"]: (r["first"], r["n"]) for r in
                  asked.groupBy("want").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
        first = F.array(*[F.lit(firsts.get(s, (0, 0))[0]) for s in range(shards + 1)])
        size = F.array(*map(F.lit, [*quota, 0]))
        accepted = F.col("place") - first[F.col("want")] < size[F.col("want")]
        room = [q - min(q, firsts.get(s, (0, 0))[1]) for s, q in enumerate(quota)]
        settled = asked.filter(accepted).withColumn("shard", F.col("want").cast("int"))
        rest = with_position(asked.filter(~accepted).withColumn("single", F.col("links") == 0).drop("place"),
                             ["single", "grp"], "place")
        rest = rest.withColumn("shard", _first_shard(F.col("place"), room).cast("int"))
        columns = [*members.columns, "shard"]
        state = stored(settled.select(columns).union(rest.select(columns)), "shard_round")
        away = _cut(state)
        if best is not None and away >= best:
            return kept
        best, kept = away, state
        if not away:
            return kept


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    Documents with equal texts are linked.  `size` is the text's UTF-8 bytes plus 16
    for its header; `slot` counts a shard's rows from 0 without gaps.  NULL texts have
    no bytes and no links; repeated rows keep their number; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("grp")), "shard_members")
    placed = with_position(propagate(rows, shards), ["shard", "grp"], "place")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))


def with_shard(docs: DataFrame, shards: int) -> DataFrame:
    """The documents with a column `shard`, which replaces one of that name; rows that repeat a doc_id stay together."""
    placed = shard_documents(docs, shards).groupBy(F.col("doc_id").alias("id")).agg(F.min("shard").alias("shard"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c.lower() != "shard"]).alias("row"))
    return rows.join(placed, F.col("row.doc_id").eqNullSafe(F.col("id")), "left").select("row.*", "shard")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """`documents` in 40 shards of equal row counts, copies of a text side by side."""
    placed = shard_documents(corpus_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
