"""Similar-value search without all-pairs comparison.

* ``name_typo_pairs``: two strings within edit distance k share a string
  obtained from each by at most k deletions, so candidate pairs come from an
  equi-join on deletion variants and are then verified exactly.
* ``fuzzy_duplicate_candidates``: with records' shingles ordered from rarest
  to most common, two sets with Jaccard >= t share two tokens among their first
  ``|s| - ceil(t*|s|) + 2`` tokens (prefix filtering).  Joining on pairs of
  those tokens finds every qualifying pair; Jaccard is then computed exactly.
  A pair of rare tokens is much rarer than one, so join groups stay small, and
  a 128-bit sketch of each set drops most other candidates inside the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodian.session import stored


def deletion_variants(col: Column, k: int) -> Column:
    """array<string> of the value and every string made by deleting up to k code points."""
    def delete_one(arr: Column) -> Column:
        return F.flatten(F.transform(arr, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30))))))

    level = F.array(col)
    out = level
    for _ in range(k):
        level = F.array_distinct(delete_one(level))
        out = F.array_distinct(F.concat(out, level))
    return out


def name_typo_pairs(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of distinct values of each ``name_part`` within edit distance 1..k.

    ``values`` holds ``name_part`` and ``name``; counts are rows per value.
    """
    counts = (values.filter(F.col("name").isNotNull() & (F.col("name") != ""))
              .groupBy("name_part", "name").agg(F.count(F.lit(1)).alias("n")))
    variants = counts.select("name_part", "name", "n",
                             F.explode(deletion_variants(F.col("name"), max_distance)).alias("v"))
    a = variants.select("name_part", "v", F.col("name").alias("name_a"), F.col("n").alias("count_a"))
    b = variants.select("name_part", "v", F.col("name").alias("name_b"), F.col("n").alias("count_b"))
    pairs = (a.join(b, ["name_part", "v"]).filter(F.col("name_a") < F.col("name_b"))
             .select("name_part", "name_a", "name_b", "count_a", "count_b").distinct())
    dist = F.levenshtein("name_a", "name_b")
    return (pairs.withColumn("distance", dist.cast("int"))
            .filter((F.col("distance") >= 1) & (F.col("distance") <= max_distance))
            .select("name_part", "name_a", "name_b", "distance", "count_a", "count_b"))


def contact_profile(first: Column, last: Column, address: Column, postal: Column) -> Column:
    """first last|address|postal, lower-cased, white space trimmed and collapsed."""
    text = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")), F.lit("|"),
                    F.coalesce(address, F.lit("")), F.lit("|"), F.coalesce(postal, F.lit("")))
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def shingles(col: Column, n: int = 3) -> Column:
    """Distinct n-code-point substrings; none of a shorter text."""
    # sequence(1, 0) would count down, so short texts need their own case.
    return F.when(F.length(col) >= n, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length(col) - n + 1), lambda i: F.substring(col, i, n)))
    ).otherwise(F.array().cast("array<string>"))


def _sketch(tokens: Column) -> list[Column]:
    """``low`` and ``high``: 128 bits, of which every token sets one.

    Each bit in which two sketches differ stands for a token that only one of the sets has.
    """
    def half(side: int) -> Column:
        mine = F.filter(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(2)) == side)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(t), F.lit(64)))))
    return [half(0).alias("low"), half(1).alias("high")]


def _token_pairs(tokens: Column) -> Column:
    """A hash of every two tokens of an array, in their order."""
    return F.flatten(F.transform(tokens, lambda t, i: F.transform(
        F.slice(tokens, i + 2, F.size(tokens)), lambda u: F.xxhash64(t, u))))


def jaccard_pairs(records: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id_a < id_b) with Jaccard similarity >= threshold of their ``tokens``.

    ``records`` has ``id``, ``tokens`` (distinct array) and ``grp``; pairs
    with equal ``grp`` are excluded.  Records with equal tokens are compared as one.
    """
    recs = stored(records.filter(F.size("tokens") > 0)
                  .select("id", "grp", F.array_sort("tokens").alias("tokens")), "jaccard_records")
    sets = stored(recs.groupBy("tokens").agg(F.min("id").alias("set")), "jaccard_sets")
    members = stored(recs.join(sets, "tokens").select("set", "id", "grp"), "jaccard_members")

    tok = sets.select("set", F.explode("tokens").alias("t"))
    freq = stored(tok.groupBy("t").agg(F.count(F.lit(1)).alias("f")), "jaccard_tokens")
    ranked = (tok.join(freq, "t").groupBy("set")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("f", "t"))), lambda x: x["t"]).alias("tokens")))
    # One more token that all sets have, and that comes last, keeps sets of one token comparable.
    size = F.size("tokens")
    keyed = (ranked.select("set", size.cast("long").alias("len"), *_sketch(F.col("tokens")),
                           F.slice(F.concat("tokens", F.array(F.lit(None).cast("string"))), F.lit(1),
                                   (size - F.ceil(size * F.lit(threshold) - 1e-9) + 2).cast("int")).alias("first"))
             .select("set", "len", "low", "high", F.explode(_token_pairs(F.col("first"))).alias("key")))
    a, b = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("set", "len", "low", "high")]) for side in "ab")
    apart = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b"))) + F.bit_count(F.col("high_a").bitwiseXOR(F.col("high_b")))
    # |A - B| + |B - A| <= (1 - t) / (1 + t) * (|A| + |B|) for every qualifying pair.
    near = apart <= (F.col("len_a") + F.col("len_b")) * F.lit((1 - threshold) / (1 + threshold)) + 1e-9
    cand = a.join(b, "key").filter((F.col("set_a") < F.col("set_b")) & near).select("set_a", "set_b").distinct()
    scored = (cand.join(sets.toDF("ta", "set_a"), "set_a").join(sets.toDF("tb", "set_b"), "set_b")
              .withColumn("similarity", F.size(F.array_intersect("ta", "tb")).cast("double")
                          / F.size(F.array_union("ta", "tb")).cast("double"))
              .filter(F.col("similarity") >= F.lit(threshold - 1e-12)).select("set_a", "set_b", "similarity"))
    copies = members.groupBy("set").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    alike = scored.unionByName(copies.select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("similarity")))
    left, right = members.toDF("set_a", "a", "ga"), members.toDF("set_b", "b", "gb")
    return (alike.join(left, "set_a").join(right, "set_b")
            .filter(~F.col("ga").eqNullSafe(F.col("gb")) & ((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "similarity"))


def fuzzy_duplicate_candidates(contacts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Contacts of different accounts with similar name and address profiles."""
    recs = contacts.filter(F.col("contact_id").isNotNull()).select(
        F.col("contact_id").alias("id"), F.col("account_id").alias("grp"),
        shingles(contact_profile(F.col("first_name"), F.col("last_name"), F.col("address"),
                                 F.col("postal_code"))).alias("tokens"))
    pairs = jaccard_pairs(recs, threshold)
    return pairs.select(F.col("id_a").alias("contact_id_a"), F.col("id_b").alias("contact_id_b"),
                        "similarity")

