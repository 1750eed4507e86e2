"""Exact Jaccard self-join of word n-gram sets with PartEnum signatures.

Two sets at or above a Jaccard threshold differ in few features.  The feature
domain is cut into partitions and each set gets signatures over subsets of
them, so that every sufficiently similar pair shares a signature (Arasu, Ganti
and Kaushik, VLDB 2006).  Shared signatures give candidates; sets decide.

How work stays in proportion to the input:

* Equal sets are one class from the start; only classes are compared.
* A set needs as many shared signatures with a partner as its partitions exceed
  the pair's greatest possible difference.  It can therefore leave out that many
  of its signatures, less one: first the lightest, then the most widely shared.
  A passage that many documents share makes no candidates by itself.
* A group of classes under one signature is first compared with a single pivot.
  Large families of near copies become connected that way.  Only pairs that are
  still in different components are looked at again, in blocks of bounded size,
  and most are ruled out by a parity sketch that never rules out a link.

Feature and class hashes have 64 bits; results are exact up to their collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.shingles import SPACED, WordHasher, mix, shingle_hashes
from custodian.llm.tables import corpus_table, stored
from custodian.operators.graph import pair_components

#: Classes of one signature compared with each other in one piece of work.
BLOCK = 1024

_BAND_BITS = 6


@lru_cache(maxsize=8)
def size_bands(percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, largest size, greatest difference of a linked pair) per band.

    Bands double in size, so similar sets are in the same band or in neighbours.
    """
    bands, low = [], 1
    while low < 1 << 40:
        bands.append((low, 2 * low, (100 - percent) * 4 * low // (100 + percent)))
        low = 2 * low + 1
    return bands


def bands_of(size: int, percent: int) -> list[int]:
    """The set's own band and, if a linked partner can be there, the next one."""
    bands = size_bands(percent)
    own = next(i for i, (_, high, _) in enumerate(bands) if size <= high)
    return [own, own + 1] if 100 * size >= percent * bands[own + 1][0] else [own]


def spare_signatures(band: int, percent: int) -> int:
    """How many of a set's signatures in this band can be left out by their spread."""
    differ = size_bands(percent)[band][2]
    return -(-differ // 4) if differ > 3 else 0


def signatures(features: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Signatures of a sorted, non-empty feature set in a band; the last bits name the band.

    Bands of small sets enumerate subsets of few partitions; bands of larger ones
    have one signature per partition, which keeps their number linear in size.
    Two linked sets have at least one more in common than can be spared.
    """
    _, high, differ = size_bands(percent)[band]
    if not differ:
        return np.empty(0, np.uint64)
    spare = spare_signatures(band, percent)
    parts = differ + 1 + spare if spare else differ + 3
    part = ((features >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    sums, counts = np.zeros(parts, np.uint64), np.bincount(part.astype(np.int64), minlength=parts)
    filled = np.flatnonzero(counts)
    sums[filled] = np.add.reduceat(mix(features), np.searchsorted(part, filled.astype(np.uint64)))
    sums = mix(sums + np.arange(1, parts + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if not spare:
        out = np.array([sums[list(c)].sum(dtype=np.uint64) for c in combinations(range(parts), 3)], np.uint64)
    else:
        size = len(features)
        most = (100 - percent) * (size + min(100 * size // percent, high)) // (100 + percent)
        out = sums[np.lexsort((sums, -counts))[:most + 1 + spare]]
    out = mix(out + np.uint64(band))
    return (out >> np.uint64(_BAND_BITS) << np.uint64(_BAND_BITS)) | np.uint64(band)


def parity_sketch(features: np.ndarray, bits: int) -> np.ndarray:
    """A bit per bucket: whether it holds an odd number of features.

    Sketches differ in at most as many bits as the sets do in features.
    """
    odd = np.bincount((features & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little")


def _sketch_bits(band: int) -> int:
    """A power of two about four times the size: enough that few features meet in a bucket."""
    return 1 << max(6, band + 3)


def _feature_sets(texts: pa.Array, hasher: WordHasher, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, hashes, bounds in hasher.pieces(texts):
        for i in range(len(bounds) - 1):
            yield first + i, np.unique(shingle_hashes(hashes[bounds[i]:bounds[i + 1]], words))


def _set_key(features: np.ndarray) -> int:
    total = mix(features).sum(dtype=np.uint64) + np.uint64(len(features))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _describe(words: int):
    """doc_id, text -> doc_id, n_shingles, key (NULL for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            sizes, keys = [], []
            for _, features in _feature_sets(batch["text"], hasher, words):
                sizes.append(len(features))
                keys.append(_set_key(features) if len(features) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "key"])
    return run


def _sign(words: int, percent: int):
    """text -> sig, key.  Equal sets of one task are signed once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(SPACED), set()
        for batch in batches:
            sigs, keys, rows = [], [], 0
            for _, features in _feature_sets(batch["text"], hasher, words):
                key = _set_key(features) if len(features) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                for band in bands_of(len(features), percent):
                    sigs.append(signatures(features, band, percent))
                    keys.append(key)
                    rows += len(sigs[-1])
                if rows > 1 << 18:
                    yield _signed(sigs, keys)
                    sigs, keys, rows = [], [], 0
            if rows:
                yield _signed(sigs, keys)
    return run


def _signed(sigs: list[np.ndarray], keys: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(sigs).view(np.int64)),
         pa.array(np.repeat(np.array(keys, np.int64), [len(s) for s in sigs]))], ["sig", "key"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by sig and key, the distinct ones whose sig has several keys."""
    held, joined = None, False  # the last distinct row, and whether its sig has had another
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        sig, key = batch["sig"].to_numpy(), batch["key"].to_numpy()
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])
        at = np.flatnonzero(new)
        if not len(at):
            continue
        same = sig[at[1:]] == sig[at[:-1]]
        several = np.zeros(len(at), bool)
        several[1:] |= same
        several[:-1] |= same
        several[0] |= joined
        held, joined = batch.slice(int(at[-1]), 1), bool(several[-1])
        if several[:-1].any():
            yield batch.take(pa.array(at[:-1][several[:-1]]))
    if held is not None and joined:
        yield held


def _features(words: int, percent: int):
    """key, text -> key, features and sketch as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACED)
        for batch in batches:
            found = [(f.tobytes(), parity_sketch(f, _sketch_bits(bands_of(len(f), percent)[-1])).tobytes())
                     for _, f in _feature_sets(batch["text"], hasher, words)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([f for f, _ in found], pa.binary()),
                 pa.array([s for _, s in found], pa.binary())], ["key", "features", "sketch"])
    return run


def _linked(percent: int):
    """a, b and their features -> the pairs at or above the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["fa"], batch["fb"], strict=True):
                x = np.frombuffer(left.as_buffer(), np.uint64)
                y = np.frombuffer(right.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.searchsorted(y, x)
                both = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut batches of sorted rows into one batch per value of `columns`."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not len(batch):
            continue
        change = np.zeros(len(batch) - 1, bool)
        for c in columns:
            values = batch[c].to_numpy()
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        held = batch.slice(cuts[-1])
    if held is not None:
        yield held


def _near_across(percent: int):
    """Blocks of one signature -> pairs of different components that can be linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, ["sig", "low", "high"]):
            key, size = block["key"].to_numpy(), block["n_shingles"].to_numpy()
            component, part = block["component"].to_numpy(), block["part"].to_numpy()
            width = min(len(s.as_buffer()) for s in block["sketch"])
            sketch = np.stack([_folded(np.frombuffer(s.as_buffer(), np.uint8), width)
                               for s in block["sketch"]]).view(np.uint64)
            low, high = int(block["low"][0].as_py()), int(block["high"][0].as_py())
            found = set()
            for i in np.flatnonzero(part == low):
                other = (component != component[i]) & ((part == high) if low != high else (key > key[i]))
                other = np.flatnonzero(other)
                apart = np.bitwise_count(sketch[other] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                near = other[apart * (100 + percent) <= (100 - percent) * (size[other] + size[i])]
                found.update((min(key[i], key[j]), max(key[i], key[j])) for j in near)
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _folded(sketch: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketch.reshape(-1, width), axis=0)


def _candidate_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(sig, key, weight): classes under the signatures they can't spare."""
    signed = docs.select("text").mapInArrow(_sign(words, percent), "sig long, key long")
    shared = stored(signed.repartition("sig").sortWithinPartitions("sig", "key")
                    .mapInArrow(_shared, signed.schema), "shared_signatures")
    holders = shared.groupBy("sig").agg(F.count(F.lit(1)).alias("holders"))
    band = F.col("sig").bitwiseAND(F.lit((1 << _BAND_BITS) - 1)).cast("int")
    spare = F.array(*[F.lit(spare_signatures(b, percent)) for b in range(len(size_bands(percent)))])[band]
    own = Window.partitionBy("key", band)
    return (shared.join(holders, "sig")
            .withColumn("place", F.row_number().over(own.orderBy("holders", "sig")))
            .withColumn("weight", F.count(F.lit(1)).over(own))
            .filter(F.col("place") <= F.col("weight") - spare)
            .select("sig", "key", "weight"))


def _verified(pairs: DataFrame, features: DataFrame, percent: int) -> DataFrame:
    left = features.select(F.col("key").alias("a"), F.col("features").alias("fa"))
    right = features.select(F.col("key").alias("b"), F.col("features").alias("fb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "fa", "fb").mapInArrow(
        _linked(percent), "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words are runs of characters other than white space, A-Z read as a-z.  A
    document's set holds its distinct runs of `words` words; a shorter text is
    one run.  Two documents link when their sets' Jaccard similarity is at least
    `percent` / 100, and component_id is the smallest doc_id that links reach.
    NULL and empty texts have no set and link with nothing; repeated rows keep
    their number; other columns are ignored.  `docs` needs unique, non-NULL ids.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(docs.mapInArrow(_describe(words), "doc_id long, n_shingles long, key long"), "shingle_sets")
    classes = sets.filter("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))

    groups = stored(_candidate_groups(docs, words, percent), "signature_groups")
    pivots = groups.groupBy("sig").agg(F.max(F.struct("weight", "key")).alias("pivot"),
                                       F.count(F.lit(1)).alias("members")).filter("members > 1")
    pairs = stored(groups.join(pivots, "sig").filter(F.col("key") != F.col("pivot.key"))
                   .select(F.least("key", "pivot.key").alias("a"), F.greatest("key", "pivot.key").alias("b"))
                   .distinct(), "candidate_pairs")
    compared = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    features = stored(docs.join(compared.join(classes, "key").select("doc_id", "key"), "doc_id")
                      .select("key", "text")
                      .mapInArrow(_features(words, percent), "key long, features binary, sketch binary"),
                      "candidate_sets")
    links = stored(_verified(pairs, features, percent), "links")
    components = pair_components(links)

    # What the pivots left apart: signatures whose classes are in several components.
    placed = (groups.join(pivots.filter("members > 2").select("sig", "members"), "sig")
              .join(components.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    open_sigs = placed.groupBy("sig").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .filter("x <> y").select("sig")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    cut = (placed.join(open_sigs, "sig").join(features.select("key", "sketch"), "key")
           .join(classes.select("key", "n_shingles"), "key")
           .withColumn("part", F.pmod(F.xxhash64("key"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("sig", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                   "part", "key", "component", "n_shingles", "sketch"))
    rest = (cut.repartition("sig", "low", "high").sortWithinPartitions("sig", "low", "high")
            .mapInArrow(_near_across(percent), "a long, b long").distinct())
    more = stored(_verified(rest, features, percent), "links")
    if not more.isEmpty():
        components = pair_components(links.union(more))

    placed = classes.join(components.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (sets.join(placed.join(smallest, "component").select("key", "component_id"), "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_component(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns unchanged, without near duplicates of a smaller doc_id.

    Documents without words, those with a NULL doc_id and rows that repeat a doc_id all stay.
    """
    found = near_duplicate_components(docs, words, percent)
    copies = found.filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of `documents` over 4-word shingles at 0.85."""
    return near_duplicate_components(corpus_table(spark, root, "documents"), words=4, percent=85)
