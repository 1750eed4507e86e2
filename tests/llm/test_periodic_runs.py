"""Periodic runs against a search over all periods."""

import random

import pytest

from custodian.llm.periodic_runs import find_runs, lyndon_groups, periodic_runs


def all_runs(words, min_words=24):
    """Every period tried at every place; equal stretches count with their smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = max(start, end) + 1
    return {(*key, period) for key, period in found.items()}


def longest_lyndon_words(words):
    out = []
    for i in range(len(words)):
        end = i + 1
        while end < len(words) and words[end:] > words[i:]:
            end += 1
        out.append(words[i:end])
    return out


def test_groups_are_those_of_equal_lyndon_words():
    draw = random.Random(1)
    for _ in range(500):
        words = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 40))]
        group, length = lyndon_groups(words)
        lyndon = longest_lyndon_words(words)
        assert length == [len(word) for word in lyndon]
        assert len(set(zip(group, map(tuple, lyndon)))) == len(set(group)) == len(set(map(tuple, lyndon)))


def patchwork(draw):
    """Repeated and plain stretches of few different words."""
    words = []
    for _ in range(draw.randint(0, 5)):
        some = [draw.choice("abc") for _ in range(draw.randint(1, 12))]
        words += (some * 40)[:draw.randint(1, 60)]
    return words


@pytest.mark.parametrize("min_words", [9, 24])
def test_runs_of_texts_equal_those_of_all_periods(spark, min_words):
    draw = random.Random(2)
    texts = [patchwork(draw) for _ in range(400)] + [["x"] * 30_000, ["ab", "b"] * 12]
    rows = [(i, " \n".join(words), None) for i, words in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), min_words).collect()
    assert len(got) == len(texts)
    for row in got:
        words, expected = texts[row.doc_id], all_runs(texts[row.doc_id], min_words) if row.doc_id != 400 else {(0, 30_000, 1)}
        assert [tuple(r) for r in row.runs] == sorted(expected, key=lambda r: (r[0], r[2]))
        assert set(map(tuple, row.runs)) == find_runs([words.index(w) for w in words], min_words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "a\x0b" * 24), (5, "a " * 23), (5, "a " * 23), (6, "é  " * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [("1", 0, [], ""), ("2", 0, [], ""), ("3", 0, [], ""), ("5", 23, [], " ".join("a" * 23)),
                   ("5", 23, [], " ".join("a" * 23)), ("6", 24, [(0, 24, 1)], "é "), ("None", 24, [(0, 24, 1)], "a")]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_has_most_periods_and_comes_first(spark):
    text = " ".join(["a b c"] * 8 + ["x"] + ["d e"] * 12 + ["y"] + ["f g"] * 12)
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row.strongest) == (25, 24, 2)
