"""Temperature mixing: draws sources by weights flatter than their sizes, within a token budget.

A source's weight is its token share to the power of an exponent between 0 (all
sources alike) and 1 (by size).  The exponent is bisected to the flattest mix that
repeats no source too often, or to a wanted entropy.  A source is then read block by
block in a new permutation for every pass, until its part of the budget is spent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.tables import corpus_table, stored

#: Documents in a block, all sources together.
BLOCK_DOCS = 20_000

#: Exponents tried in one pass over the sources.
_SECTIONS = 16


def _tokens(text: str) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")
    return F.when(words[0] == "", 0).otherwise(F.size(words)).cast("long")


def _bisect(sources: DataFrame, meets: Callable[[float], Column], rounds: int = 5) -> float:
    """The smallest exponent of [0, 1] for which the aggregate `meets` holds; 1 if none does.

    `meets` has to stay true once it is.  Each round cuts the interval in 16.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS)]
        holds = sources.agg(*[meets(a).alias(f"m{i}") for i, a in enumerate(tried)]).first()
        first = next((i for i, ok in enumerate(holds) if ok), _SECTIONS)
        if not first:
            return low
        low, high = tried[first - 1], tried[first] if first < _SECTIONS else high
    return high


def repetition_exponent(sources: DataFrame, budget: float | None, max_repeats: float) -> float:
    """The flattest mix in which no source is read more than `max_repeats` times.

    Without a budget, the largest source is read once.
    """
    share = F.col("share")
    if budget is None:
        return _bisect(sources, lambda a: F.max(share) ** (1 - a) <= max_repeats * F.min(share) ** (1 - a) * (1 + 1e-9))
    return _bisect(sources, lambda a: budget * F.max(share ** (a - 1)) <= max_repeats * F.sum(share ** a) * (1 + 1e-9))


def entropy_exponent(sources: DataFrame, target: float) -> float:
    """The exponent whose weights have `target` times the entropy of equal weights."""
    def below(a: float) -> Column:
        part = F.col("share") ** a
        total = F.sum(part)
        return F.log(total) - F.sum(part * F.log(part)) / total <= target * F.log(F.count(F.lit(1)))
    return _bisect(sources, below)


def mixing_plan(docs: DataFrame, budget: float | None = 1.0, max_repeats: float = 4.0,
                target_entropy: float | None = None, seed: int = 0, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """(source, block, weight, passes, place, upto): how often each block is read.

    `budget` is a multiple of the corpus's tokens; None is the least with which every
    source is read in full, the largest once and smaller ones more often.  A block is read `passes` times
    whole; in one more pass, documents whose hash is at most `upto` are read (NULL:
    none).  `place` is the block's turn in that last pass.
    """
    rows = stored(_dealt(docs, None, seed).withColumn("tokens", _tokens("text")).drop("text"), "mixing_rows")
    total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    rows = rows.withColumn("block", _block(max(1, -(-total[0] // block_docs))))
    blocks = stored(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing_blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("held"))
    shares = sources.filter("held > 0").withColumn("share", F.col("held") / F.lit(max(total[1], 1)))
    power = repetition_exponent(shares, budget, max_repeats) if target_entropy is None \
        else entropy_exponent(shares, target_entropy)
    norm, largest = shares.agg(F.coalesce(F.sum(F.col("share") ** power), F.lit(1.0)),
                               F.coalesce(F.max("share"), F.lit(1.0))).first()
    least = F.col("held") if budget is None else F.lit(0)  # rounding takes nothing from a full reading
    if budget is None:
        budget = norm * largest ** (1 - power)
    weighed = shares.withColumn("weight", F.col("share") ** power / norm) \
        .withColumn("quota", F.greatest(F.round(F.col("weight") * (budget * total[1])).cast("long"), least)) \
        .select("source", "weight", F.floor(F.col("quota") / F.col("held")).alias("passes"),
                (F.col("quota") % F.col("held")).alias("left"))
    turn = Window.partitionBy("source").orderBy(F.xxhash64("block", "passes", F.lit(seed)), "block")
    plan = stored(blocks.join(weighed, "source").withColumn("place", F.row_number().over(turn))
                  .withColumn("end", F.sum("tokens").over(turn.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("budget", F.col("left") - F.col("end") + F.col("tokens")), "mixing_turns")
    # The block in which the budget ends is read up to a document.  A first pass includes
    # that document, so that a source of few documents isn't left out.
    cut = plan.filter("budget > 0 and budget < tokens").select("source", "block", "passes", "budget")
    inner = Window.partitionBy("source").orderBy("hash").rangeBetween(Window.unboundedPreceding, 0)
    upto = (rows.join(cut, ["source", "block"]).withColumn("spent", F.sum("tokens").over(inner))
            .groupBy("source", "block").agg(F.coalesce(F.min(F.expr("if(passes = 0 and spent >= budget, hash, null)")),
                                                       F.max(F.expr("if(spent <= budget, hash, null)"))).alias("upto")))
    whole = F.when(F.col("budget") >= F.col("tokens"), F.lit((1 << 63) - 1))
    # Once written, Spark knows its size and spares the documents a shuffle where it is small.
    return stored(plan.join(upto, ["source", "block"], "left").select(
        "source", "block", "weight", "passes", "place", F.coalesce(whole, "upto").alias("upto")), "mixing_plan")


def _dealt(docs: DataFrame, blocks: int | None, seed: int) -> DataFrame:
    out = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text",
                      F.xxhash64("doc_id", F.lit(seed)).alias("hash"))
    return out if blocks is None else out.withColumn("block", _block(blocks))


def _block(blocks: int) -> Column:
    # Not the hash itself, whose order decides within a block.
    return F.pmod(F.xxhash64("hash"), F.lit(blocks))


def mix_documents(docs: DataFrame, budget: float | None = 1.0, max_repeats: float = 4.0,
                  target_entropy: float | None = None, seed: int = 0, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The mix: a row per reading of a document, with all its columns and `mix`.

    `mix` has the source's weight, the pass (from 0) and the block's turn in it.  The
    budget is met up to one document a source.  NULL sources are one source, "".
    Sources without any token have no weight and are left out.  Repeated rows are
    drawn alike.  A column named `mix` is replaced.
    """
    plan = mixing_plan(docs, budget, max_repeats, target_entropy, seed, block_docs)
    blocks = max(1, -(-docs.count() // block_docs))
    own = F.struct(*[docs[c] for c in docs.columns if c != "mix"]).alias("row")
    hashed = docs.select(own, F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                         F.xxhash64("doc_id", F.lit(seed)).alias("hash")).withColumn("block", _block(blocks))
    drawn = hashed.join(plan, ["source", "block"]).withColumn(
        "times", F.col("passes") + F.when(F.col("hash") <= F.col("upto"), 1).otherwise(0)).filter("times > 0")
    return drawn.select("row", "weight", "place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1))
                        .alias("pass")).select("row.*", F.struct("weight", "pass", "place").alias("mix"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A mix in which every source of `documents` is read in full and smaller ones up to four times."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "source", "text")
    # Counted before the mix, so once for all readings of a document.
    return mix_documents(docs.withColumn("n_tokens", _tokens("text")), budget=None).select(
        "doc_id", "source", "n_tokens", "mix.weight", "mix.pass", "mix.place")
