"""Ordinal quality classifier: cumulative-link regression on hashed text.

Ratings are grades in order.  One set of weights scores a text; thresholds between
the grades turn the score into the chance of reaching each of them:
P(grade >= k) = sigmoid(score - threshold k).  Selection uses the expected grade or
such a tail probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodian.llm.shingles import ALPHANUMERIC, WordHasher
from custodian.llm.tables import corpus_table

#: Rated documents of each grade to fit on, chosen by a hash of their id.
SAMPLE_PER_GRADE = 4000

WORD_BITS = 18
#: Features beside the words: pairs of neighbouring character classes, repeated words, size.
_CLASSES = 8
_WORDS = 1 << WORD_BITS
_EXTRA = _CLASSES * _CLASSES + 2
FEATURES = _WORDS + _EXTRA
EXTRA_SCALE = 12.0

#: Rated documents that must have a word before it gets a weight.
LEAST_ROWS = 12


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 7, np.uint8)  # other marks
    for i, chars in enumerate((b" \t", b"\r\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                               b"0123456789", b".,;:'\"-()?", bytes(range(128, 256)))):
        kinds[np.frombuffer(chars, np.uint8)] = i
    return kinds


_KINDS = _character_classes()


def text_features(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, values) of every text's features that aren't 0.

    Words count by presence, so one word weighs as much in a long text as in a short one.
    """
    plain = texts.cast(pa.large_string()).fill_null("")
    for first, words, bounds in hasher.pieces(plain):
        for i in range(len(bounds) - 1):
            own = words[bounds[i]:bounds[i + 1]]
            kinds = _KINDS[np.frombuffer(plain[first + i].as_buffer(), np.uint8)].astype(np.int64)
            pairs = np.bincount(kinds[1:] * _CLASSES + kinds[:-1], minlength=_CLASSES * _CLASSES)
            again = float((own[1:] == own[:-1]).mean()) if len(own) > 1 else 0.0
            extra = np.concatenate([np.sqrt(pairs / max(len(kinds) - 1, 1)), [again, np.log1p(len(own)) / 10]])
            known = np.unique(own & np.uint64(_WORDS - 1)).astype(np.int64)
            yield (np.concatenate([known, np.arange(_WORDS, FEATURES)]),
                   np.concatenate([np.ones(len(known)), EXTRA_SCALE * extra]))


@dataclass
class OrdinalModel:
    """Shared weights and ascending thresholds, one below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        at, value = features
        return _sigmoid(float(self.weights[at] @ value) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], grades: int, steps: int = 250,
        rate: float = 0.05, decay: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows of (grade, positions, values).

    Grades weigh alike, however many rows they have.  Thresholds are the first plus
    exponentials, which keeps them in order.
    """
    grade = np.array([g for g, _, _ in rows])
    at, value = np.concatenate([a for _, a, _ in rows]), np.concatenate([v for _, _, v in rows])
    row = np.repeat(np.arange(len(rows)), [len(a) for _, a, _ in rows])
    common = np.bincount(at, minlength=FEATURES) >= min(LEAST_ROWS, len(rows))
    at, value, row = at[common[at]], value[common[at]], row[common[at]]
    share = (1 / np.bincount(grade, minlength=grades).clip(1))[grade]
    share /= share.sum()
    x = np.zeros(FEATURES + grades - 1)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:FEATURES], np.exp(x[FEATURES + 1:])
        thresholds = x[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[at] * value, len(rows))
        tail = np.pad(_sigmoid(score[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=(1, 0))
        tail[:, 0], tail[:, -1] = 1, 0
        slope, each = tail * (1 - tail), np.arange(len(rows))
        chance = np.maximum(tail[each, grade] - tail[each, grade + 1], 1e-12)
        by_low, by_high = share * slope[each, grade] / chance, share * slope[each, grade + 1] / chance
        by_score = by_high - by_low  # of the negative log-likelihood
        by_threshold = np.bincount(grade, by_low, grades + 1)[1:grades] - np.bincount(grade + 1, by_high, grades + 1)[1:grades]
        tails = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.concatenate([np.bincount(at, by_score[row] * value, FEATURES) + decay * weights,
                                 tails[:1], tails[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.999 * square + 0.001 * slopes ** 2
        x = x - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return OrdinalModel(x[:FEATURES].astype(np.float32),
                        x[FEATURES] + np.concatenate([[0.0], np.cumsum(np.exp(x[FEATURES + 1:]))]))


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(ALPHANUMERIC)
    for batch in batches:
        found = list(text_features(batch["text"], hasher))
        yield pa.RecordBatch.from_arrays(
            [batch["grade"], pa.array([a.astype(np.int32).tobytes() for a, _ in found], pa.binary()),
             pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())], ["grade", "at", "value"])


def train(docs: DataFrame, ratings: DataFrame, grades: int, per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel:
    """Fit on at most `per_grade` rated documents of each grade.

    `ratings` has doc_id and grade, 0 (worst) to grades - 1; rows with another or a
    NULL grade are left out.  Without any rating every grade is equally likely.
    """
    sample = [ratings.filter(F.col("grade") == g).select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_grade) for g in range(grades)]
    chosen = sample[0]
    for part in sample[1:]:
        chosen = chosen.union(part)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("grade").cast("int").alias("grade"), "text").mapInArrow(
        _with_features, "grade int, at binary, value binary")
    rows = [(g, np.frombuffer(a, np.int32), np.frombuffer(v, np.float32)) for g, a, v in found.toLocalIterator()]
    if not rows:
        odds = np.arange(grades - 1, 0, -1) / grades
        return OrdinalModel(np.zeros(FEATURES, np.float32), -np.log(odds / (1 - odds)))
    return fit(rows, grades)


def _tails(model) -> callable:
    def run(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
        return np.array([model.value.tails(f) for f in text_features(texts, hasher)]).reshape(
            len(texts), len(model.value.thresholds))
    return run


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """One row per document: doc_id, expected_grade, tails (P(grade >= k), k = 1, 2, ...).

    NULL texts are scored as empty ones; repeated rows keep their number; other
    columns are ignored.
    """
    tails = _tails(docs.sparkSession.sparkContext.broadcast(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            found = tails(batch["text"], hasher)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.sum(axis=1)), pa.array(list(found), pa.list_(pa.float64()))],
                ["doc_id", "expected_grade", "tails"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, expected_grade double, tails array<double>")


def select_documents(docs: DataFrame, model: OrdinalModel, grade: int, chance: float) -> DataFrame:
    """The documents, all columns unchanged, that reach `grade` with at least this chance."""
    tails = _tails(docs.sparkSession.sparkContext.broadcast(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            yield batch.filter(pa.array(tails(batch["text"], hasher)[:, grade - 1] >= chance))

    return docs.mapInArrow(run, docs.schema)


#: Toxic, of low quality, good.
GRADES = 3
#: The least chance of the top grade that keeps a document.  The fit weighs grades
#: alike, but most documents are good, so a fifth is already a likely one.
KEEP_CHANCE = 0.2


def graded(labels: DataFrame) -> DataFrame:
    """Ratings from 0/1 labels: toxic texts are worst, then those of low quality."""
    grade: Column = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is kept."""
    docs = corpus_table(spark, root, "documents")
    model = train(docs, graded(corpus_table(spark, root, "labels")), GRADES)
    found = score(docs, model)
    return found.select("doc_id", "expected_grade", F.col("tails")[0].alias("p_not_toxic"),
                        F.col("tails")[1].alias("p_good"), (F.col("tails")[1] >= KEEP_CHANCE).alias("keep"))
