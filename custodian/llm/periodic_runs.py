"""Periodic runs: stretches of a text in which the same words come round again and again.

The first phase of Baier's suffix sorter groups positions by the longest Lyndon word that
starts there.  Done once with words in ascending and once in descending order, it finds a
Lyndon root of every run: a word that is followed by itself.  Each root is then extended
to both sides as long as words one period apart agree.

A run of three or more periods repeats every eight of its words, so only stretches whose
eight-word sequences occur again in the same text are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_WORDS = 24
MIN_PERIODS = 3

#: Texts are worked on together up to this many bytes; a longer one alone.
_CHUNK_BYTES = 8 << 20


def lyndon_groups(words: list[int]) -> tuple[list[int], list[int]]:
    """For every position its group and the length of the longest Lyndon word starting there.

    Positions are in one group if these Lyndon words are equal.  Groups are taken from the
    highest down; each lengthens the words of the nearest lower positions before its
    members, which move to a new group just above their old one.
    """
    size = len(words)
    first: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        first.setdefault(word, []).append(i)
    members = [first[word] for word in sorted(first)]
    width = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * size
    for g, positions in enumerate(members):
        for i in positions:
            group[i] = g
    # Neighbours among the positions whose group is still to come; the last entry is a stop.
    left, right = list(range(-1, size)), list(range(1, size + 2))
    g = len(members) - 1
    while g >= 0:
        repeats: dict[int, int] = {}
        for i in members[g]:
            if group[i] == g:
                before, after = left[i], right[i]
                left[after] = before
                if before >= 0:
                    right[before] = after
                    repeats[before] = repeats.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in repeats.items():
            moved.setdefault((-times, group[i]), []).append(i)
        for (times, old), positions in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = len(members)
            members.append(positions)
            width.append(width[old] - times * width[g])
            for i in positions:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        g = below[g]
    return group, [width[g] for g in group]


def find_runs(words: list[int], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> set[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs of at least `min_words` words and `min_periods` >= 3 periods."""
    size, found = len(words), set()
    for ordered in (words, [-word for word in words]):
        group, length = lyndon_groups(ordered)
        for root in range(size):
            period = length[root]
            second = root + period
            if second >= size or group[second] != group[root] or (root >= period and group[root - period] == group[root]):
                continue
            start, end = root, second + period
            while end < size and words[end] == words[end - period]:
                end += 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            if end - start >= max(min_words, min_periods * period):
                found.add((start, end - start, period))
    return found


def _again(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    buckets = (values >> np.uint64(42)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(buckets, minlength=1 << 22)[buckets] > 1)
    _, place, count = np.unique(values[maybe], return_inverse=True, return_counts=True)
    out = np.zeros(len(values), bool)
    out[maybe[count[place] > 1]] = True
    return out


def _candidates(words: np.ndarray, text: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """[start, end) of all stretches that can hold a run; `text` numbers the text of each word.

    All sequences of a third of `min_words` words within a run occur in it twice.  Those are
    compared by hash: a collision only adds a stretch.
    """
    span = min_words // MIN_PERIODS
    if len(words) < min_words:
        return []
    mixed = np.random.default_rng(0).integers(1, 1 << 63, int(words.max()) + 1, np.uint64)[words]
    total = np.zeros(len(words) - span + 1, np.uint64)
    for k in range(span):
        total = total * np.uint64(0x9E3779B97F4A7C15) + mixed[k:len(mixed) - span + 1 + k]
    total = (total ^ (total >> np.uint64(29))) + text[:len(total)].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    inside = text[:len(total)] == text[span - 1:]
    marked = np.concatenate([[False], _again(total) & inside, [False]])
    edges = np.flatnonzero(marked[1:] != marked[:-1]).reshape(-1, 2)
    # Sequences of different texts lie apart, as none crosses a border.
    edges = edges[edges[:, 1] - edges[:, 0] > min_words - span]
    return [(int(a), int(b) + span - 1) for a, b in edges]


def _runs_of_texts(texts: pa.Array, min_words: int) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(flat, "")
    flat, owner = flat.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    words = flat.dictionary_encode().indices.to_numpy()
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    keep = np.ones(len(words), bool)
    for low, high in _candidates(words, owner, min_words):
        number = int(owner[low])
        for start, length, period in find_runs(words[low:high].tolist(), min_words):
            keep[low + start + period:low + start + length] = False
            runs[number].append((low + start - int(starts[number]), length, period))
    kept = np.concatenate([[0], np.cumsum(keep)])[starts].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), flat.filter(pa.array(keep))), " ")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    strongest = [max(r, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])) if r else None for r in runs]

    def struct(r: tuple[int, int, int]) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), r, strict=True))

    return pa.RecordBatch.from_arrays(
        [pa.array(np.diff(starts), pa.int64()), pa.array([[struct(r) for r in sorted(own, key=lambda x: (x[0], x[2]))]
                                                          for own in runs], pa.list_(run)),
         pa.array([r and struct(r) for r in strongest], run), collapsed], ["n_words", "runs", "strongest", "collapsed"])


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = int(size[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + _CHUNK_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of `docs`: doc_id, n_words, runs, strongest, collapsed.

    Words are separated by ASCII white space and compared exactly.  A run has at least
    `min_words` words (9 or more) and three periods, and can't be extended to either side.
    `runs` lists start (word number from 0), length and period, in order of start and
    period; `strongest` is the run of most periods, the first one of equals, or NULL.
    `collapsed` is the text with only the first period of every run, words joined by
    one space.  NULL, empty and blank texts have no words and an empty `collapsed`.
    Repeated rows keep their number; other columns are ignored.
    """
    if min_words < 3 * MIN_PERIODS:
        raise ValueError("min_words must be 9 or more")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _chunks(batch):
                done = _runs_of_texts(part["text"], min_words)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *done.columns], ["doc_id", *done.schema.names])

    run = "struct<start:long,length:long,period:long>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        work, f"doc_id long, n_words long, runs array<{run}>, strongest {run}, collapsed string")
