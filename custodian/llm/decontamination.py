"""Finds benchmark passages in documents with a prefix-filtered containment join.

Every run of `window` benchmark words is looked for.  A run's three-word shingles
are ordered by rarity, and only the rarest, its prefix token, is joined with the
documents: a text that lacks it can't hold the run.  A match fixes where the run
would begin, so texts too short on either side are dropped by position alone, and
the words of the rest are compared one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.shingles import ALPHANUMERIC, WordHasher, shingle_hashes
from custodian.llm.tables import corpus_table

#: Characters of benchmark text in one broadcast index (about 100 MB); further text gets further ones.
INDEX_CHARS = 4_000_000

_TOKEN_WORDS = 3
_FILTER_BITS = 22


class PassageIndex:
    """The windows of one length, by their prefix token."""

    def __init__(self, windows: dict[tuple[int, ...], set[str]], rarity: Counter):
        self.windows = np.array(list(windows), np.uint64)
        self.items = [sorted(i) for i in windows.values()]
        n, self.length = self.windows.shape
        self.token_words = min(_TOKEN_WORDS, self.length)
        tokens = np.stack([shingle_hashes(w, self.token_words) for w in self.windows])
        spread = np.array([[rarity[t] for t in row] for row in tokens.tolist()])
        self.offsets = np.array([min(range(len(s)), key=lambda i: (s[i], t[i]))
                                 for s, t in zip(spread.tolist(), tokens.tolist(), strict=True)])
        chosen = tokens[np.arange(n), self.offsets]
        order = np.argsort(chosen, kind="stable")
        self.windows, self.offsets = self.windows[order], self.offsets[order]
        self.items = [self.items[i] for i in order]
        self.tokens, self.first = np.unique(chosen[order], return_index=True)
        self.last = np.append(self.first[1:], n)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.tokens & np.uint64(len(self.maybe) - 1)] = True

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(starts, windows) of all occurrences that lie within one text."""
        none = np.empty(0, np.int64)
        if len(words) < self.length:
            return none, none
        tokens = shingle_hashes(words, self.token_words)
        at = np.flatnonzero(self.maybe[tokens & np.uint64(len(self.maybe) - 1)])
        slot = np.minimum(np.searchsorted(self.tokens, tokens[at]), len(self.tokens) - 1)
        hit = self.tokens[slot] == tokens[at]
        at, slot = at[hit], slot[hit]
        many = self.last[slot] - self.first[slot]
        window = np.repeat(self.first[slot] - np.cumsum(many) + many, many) + np.arange(many.sum())
        start = np.repeat(at, many) - self.offsets[window]
        text = np.searchsorted(bounds, np.repeat(at, many), side="right") - 1
        fits = (start >= bounds[text]) & (start + self.length <= bounds[text + 1])
        start, window = start[fits], window[fits]
        for i in range(self.length):
            same = words[start + i] == self.windows[window, i]
            start, window = start[same], window[same]
        return start, window


def build_index(items: list[tuple[str, str]], window: int) -> list[PassageIndex]:
    """Indexes of the items' windows, one for each length that occurs."""
    hasher = WordHasher(ALPHANUMERIC)
    found: dict[int, dict[tuple[int, ...], set[str]]] = {}
    rarity: Counter = Counter()
    for first, words, bounds in hasher.pieces(pa.array([t for _, t in items], pa.string())):
        for i in range(len(bounds) - 1):
            own = words[bounds[i]:bounds[i + 1]]
            if not len(own):
                continue
            length = min(window, len(own))
            rarity.update(shingle_hashes(own, min(_TOKEN_WORDS, length)).tolist())
            for w in np.lib.stride_tricks.sliding_window_view(own, length).tolist():
                found.setdefault(length, {}).setdefault(tuple(w), set()).add(items[first + i][0])
    return [PassageIndex(windows, rarity) for windows in found.values()]


def _indexes(items: DataFrame, window: int) -> Iterator:
    """Broadcast indexes over blocks of items, each of bounded size."""
    sc, block, chars = items.sparkSession.sparkContext, [], 0
    rows = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= INDEX_CHARS:
            yield sc.broadcast(build_index(block, window))
            block, chars = [], 0
    yield sc.broadcast(build_index(block, window))


def _scan(texts: pa.Array, indexes: list[PassageIndex], hasher: WordHasher) -> Iterator[tuple[int, list, set]]:
    """Per text: its number of words, [start, end) of merged hits, and items found."""
    for _, words, bounds in hasher.pieces(texts):
        edge, items = np.zeros(len(words) + 1, np.int64), {}
        for index in indexes:
            start, window = index.find(words, bounds)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + index.length, -1)
            text = np.searchsorted(bounds, start, side="right") - 1
            for t, w in np.unique(np.stack([text, window]), axis=1).T.tolist():
                items.setdefault(t, set()).update(index.items[w])
        covered = np.cumsum(edge[:-1]) > 0
        for i in range(len(bounds) - 1):
            spans = []
            if i in items:
                own = np.diff(covered[bounds[i]:bounds[i + 1]].astype(np.int8), prepend=0, append=0)
                spans = np.stack([np.flatnonzero(own == 1), np.flatnonzero(own == -1)], axis=1).tolist()
            yield int(bounds[i + 1] - bounds[i]), spans, items.get(i, set())


def _merged(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(a + b):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


_FOUND = "doc_id long, text string, n_words long, spans array<array<long>>, items array<string>"


def _mark(index) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            found = list(_scan(batch["text"], index.value, hasher))
            spans, items = [s for _, s, _ in found], [i for _, _, i in found]
            if "spans" in batch.schema.names:
                spans = [_merged(a, b) for a, b in zip(batch["spans"].to_pylist(), spans, strict=True)]
                items = [i.union(b) for i, b in zip(items, batch["items"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"])
    return run


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, spans of benchmark words, items found there.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as
    a-z.  Items of fewer than `window` words are looked for whole; items without
    words, NULL items and NULL texts match nothing.  Spans are merged [start, end)
    word positions; items are distinct and sorted.  Repeated rows keep their
    number, and other columns are ignored.
    """
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for index in _indexes(items, window):
        out = out.mapInArrow(_mark(index), _FOUND)
    return out.drop("text")


def _without(index) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            yield batch.filter(pa.array([not items for _, _, items in _scan(batch["text"], index.value, hasher)],
                                        pa.bool_()))
    return run


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark passage."""
    for index in _indexes(items, window):
        docs = docs.mapInArrow(_without(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items found."""
    found = benchmark_passages(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))
