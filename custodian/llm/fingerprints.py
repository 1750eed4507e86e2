"""Document fingerprints: one-permutation MinHash with optimal densification.

Every five-word shingle is hashed once.  The top bits of a hash are its bin and
each bin keeps its smallest hash.  An empty bin copies one that a hash of its number
points to (Shrivastava, ICML 2017).  Only the lowest byte of each bin is stored;
likeness corrects for bytes that agree by chance.  All of it is built from Spark's
own array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
SHINGLE_WORDS = 5

#: Bins that an empty bin tries before it ranks all filled ones.
_TRIES = 6
_PACKED = 8
_SHIFT = 65 - BINS.bit_length()
_LOW = (1 << _SHIFT) - 1
#: The largest hash of each bin, in the order of signed numbers; it marks an empty bin.
_EMPTY = [(b << _SHIFT) | _LOW for b in range(-BINS // 2, BINS // 2)]


def _bin(value: Column) -> Column:
    return F.shiftright(value, _SHIFT)


def _is_filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW)) != F.lit(_LOW)


def _shingle_hashes(word: Column, words: int) -> Column:
    """From hashes of all words: one per run of `words`, or one for a shorter text."""
    runs = F.transform(word, lambda w, i: F.xxhash64(w, *[F.get(word, i + k) for k in range(1, words)]))
    return F.slice(runs, 1, F.greatest(F.size(word) - (words - 1), F.lit(1)))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add column `name`: the fingerprint of column `text`, an array of longs of eight bins each.

    Words are separated by white space and compared in lower case.  A text of fewer
    than five words is one shingle.  NULL, empty and blank texts share one
    fingerprint.  Equal texts always have equal fingerprints.
    """
    at = F.col
    keep = docs.columns
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    step = docs.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("_word"))
    step = step.select(*keep, F.sort_array(F.concat(
        _shingle_hashes(at("_word"), SHINGLE_WORDS), F.array(*map(F.lit, _EMPTY)))).alias("_sorted"))
    before = F.concat(F.array(F.lit(_EMPTY[-1])), "_sorted")
    first = F.array_compact(F.zip_with("_sorted", before, lambda v, u: F.when(_bin(v.bitwiseXOR(u)) != 0, v)))
    step = step.select(*keep, first.alias("_bins"))
    step = step.select(*keep, "_bins", F.filter("_bins", _is_filled).alias("_filled"))

    def donor(i: Column) -> Column:
        tries = [F.get(at("_bins"), F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)]
        ranked = F.array_min(F.transform("_filled", lambda v: F.struct(F.xxhash64(i, _bin(v)).alias("r"), v.alias("v"))))
        return F.coalesce(*[F.when(_is_filled(t), t) for t in tries], ranked["v"], F.lit(0))

    full = F.transform("_bins", lambda v, i: F.when(_is_filled(v), v).otherwise(donor(i)))
    step = step.select(*keep, full.alias("_full"))

    def packed(i: Column) -> Column:
        out = F.lit(0)
        for k in range(_PACKED):
            low = F.get(at("_full"), i + k).bitwiseAND(F.lit(255))
            out = out.bitwiseOR(F.shiftleft(low, 8 * k))
        return out

    starts = F.sequence(F.lit(0), F.lit(BINS - 1), F.lit(_PACKED))
    return step.select(*keep, F.transform(starts, packed).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints, 0 to 1."""
    def unequal(x: Column, y: Column) -> Column:
        # Fold every byte of the difference into its lowest bit.
        differ = x.bitwiseXOR(y)
        for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            differ = differ.bitwiseOR(F.shiftrightunsigned(differ, shift)).bitwiseAND(F.lit(mask))
        return F.bit_count(differ)

    apart = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda n, x: n + x)
    return F.greatest(F.lit(0.0), ((BINS - apart) / BINS - 1 / 256) / (1 - 1 / 256))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_chars (code points), fingerprint.

    Repeated rows keep their number; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    return with_fingerprint(rows, "text", "fingerprint").select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        as_text(F.col("fingerprint")).alias("fingerprint"))
