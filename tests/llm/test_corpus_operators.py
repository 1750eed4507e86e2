"""Corpus operators on small rows, against plain restatements of what they compute."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from custodian.llm import (chat_format, decontamination, fingerprints, html_text, mixing, near_duplicates,
                           pseudonyms, quality_model, sharding, url_rules)

DOCS = "doc_id long, text string, source string, items string"


def words_of(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}", "clash") for i, t in enumerate(texts)], DOCS)


def brute_components(texts, words, percent):
    """Every pair compared; smallest number of each component."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = [new if p == old else p for p in parent]
    return {i: (len(sets[i]), parent[i]) for i in range(len(texts))}


def edited(base, every, tag):
    return " ".join(f"{tag}{i}" if i % every == every - 1 else w for i, w in enumerate(base.split()))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    base = words_of(400)
    texts = [None, "", " \n", "one", "One", "one two", words_of(9), words_of(9) + " x", base, base, base.upper()]
    texts += [edited(base, n, f"e{n}x") for n in (30, 45, 60, 100, 150, 200, 399)]
    texts += [words_of(n, 5000) for n in range(8, 40)]
    texts += [edited(base, 399 - i, f"f{i}x") for i in range(20)] + [words_of(300) + " " + words_of(80, 9000)]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicate_components(docs(spark, texts), words, percent).collect()}
    assert got == brute_components(texts, words, percent)


def test_near_duplicates_of_no_rows_and_kept_columns(spark):
    assert near_duplicates.near_duplicate_components(docs(spark, ["a"]).limit(0)).count() == 0
    kept = near_duplicates.one_of_each_component(docs(spark, [words_of(50), words_of(50), None, None]))
    assert kept.columns == ["doc_id", "text", "source", "items"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_linked_sets_share_enough_signatures():
    import numpy as np
    rng = np.random.default_rng(1)
    for size in (7, 13, 30, 200, 3000):
        a = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
        drop = int(len(a) * 0.15)
        b = a[drop:]
        if 100 * len(b) < 85 * len(a):
            b = a[drop - 1:]
        shared = set(near_duplicates.bands_of(len(a), 85)) & set(near_duplicates.bands_of(len(b), 85))
        both = [len(np.intersect1d(near_duplicates.signatures(a, band, 85), near_duplicates.signatures(b, band, 85)))
                - near_duplicates.spare_signatures(band, 85) for band in shared]
        assert max(both) > 0


def test_benchmark_passages_equal_a_plain_search(spark):
    item, other = words_of(30, 100), words_of(25, 110)
    texts = [None, "", words_of(9, 100), words_of(10, 100), "x " + words_of(12, 103).upper() + ", y!", item + " z " + item,
             "a b", "q a b q a b", words_of(40, 100), "é" * 5000]
    items = spark.createDataFrame([("i1", item), ("i2", other), ("i3", "A, b"), ("i4", None), ("i5", "..."), (None, "x")],
                                  "item_id string, text string")
    want = {}
    for i, t in enumerate(texts):
        split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (s or "").lower()) for s in (t, item, other, "a b")]
        own, hit, found = split[0], set(), []
        for name, w in zip(("i1", "i2", "i3"), split[1:], strict=True):
            n = min(10, len(w))
            runs = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
            at = [k for k in range(len(own) - n + 1) if tuple(own[k:k + n]) in runs]
            hit.update(k + j for k in at for j in range(n))
            found += [name] if at else []
        want[i] = (len(own), len(hit), found)
    rows = decontamination.benchmark_passages(docs(spark, texts), items).collect()
    assert {r.doc_id: (r.n_words, sum(e - s for s, e in r.spans), r["items"]) for r in rows} == want
    clean = decontamination.without_benchmark_passages(docs(spark, texts), items)
    assert {r.doc_id for r in clean.collect()} == {i for i, w in want.items() if not w[2]}
    assert clean.columns == docs(spark, texts).columns


def test_benchmark_in_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 10)
    items = spark.createDataFrame([("a", words_of(12)), ("b", words_of(12, 6))], "item_id string, text string")
    row = decontamination.benchmark_passages(docs(spark, [words_of(30)]), items).first()
    assert (row.spans, row["items"]) == ([[0, 18]], ["a", "b"])


def test_page_text_without_furniture():
    long = "A sentence with enough words to be the text of an article. " * 3
    page = f"""<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><header>No</header>
      <div class="cookie-notice">No</div><nav><a href="/">No</a></nav><div id="page"><h1>Fish &amp; chips</h1>
      <div><p>{long}<b>bold</b>\n\n text<p>Second{long}<ul><li>one<li>two</ul></div></div>
      <aside>No</aside><div class="comments"><p>{long}</p></div><form>No</form><footer>No</footer>"""
    line = " ".join(long.split())
    assert html_text.main_text(page) == f"Fish & chips\n{line} bold text\nSecond{line}\none\ntwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>No</nav>") == ""
    assert html_text.main_text("<article>" + "<div>" * 3000 + "deep") == "deep"


def test_page_text_in_several_articles():
    long = "A sentence with enough words to be the text of an article. " * 3
    line = long.strip()
    split = "".join(f"<article><p>{i} {long}</p><p>{long}</p></article>" for i in range(3))
    want = "\n".join(f"{i} {line}\n{line}" for i in range(3))
    assert html_text.main_text(f"<nav><a href='/'>No</a></nav><div>{split}</div><footer>No</footer>") == want


def test_page_text_within_form_or_named_wrapper():
    long = "A sentence with enough words to be the text of an article. " * 3
    line = long.strip()
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<form>", "</form>"),
                       ("<div class='page with-header no-comments'>", "</div>")):
        for inner in (f"<article><p>{long}</p></article>", f"<p>{long}</p>"):
            assert html_text.main_text(f"{start}<div class='sidebar'>No</div>{inner}{end}<p></p>") == line
    thread = f"<div class='comments'><p>{long * 5}</p></div>"
    assert html_text.main_text(f"<div><h1>Title</h1><p>{long}</p></div>{thread}") == f"Title\n{line}"


SENTENCE = "A sentence with enough words to be the text of an article, and some more of them."


def parts(*numbers):
    return "".join(f"<section><h2>Part</h2>{f'<p>{SENTENCE}</p>' * n}</section>" for n in numbers)


@pytest.mark.parametrize(("page", "text"), [
    (f"<article><h1>Title</h1>{parts(3, 3, 4)}</article>", ["Title", *["Part", *[SENTENCE] * 3] * 2, "Part", *[SENTENCE] * 4]),
    (f"<main>{parts(1, 9, 1)}<p>The end.</p></main>",
     ["Part", SENTENCE, "Part", *[SENTENCE] * 9, "Part", SENTENCE, "The end."]),
    (f"<div><p>Lead.</p><p>By <a href='/x'>Jane Doe</a></p><div>{f'<p>{SENTENCE}</p>' * 8}</div><ul><li>one<li>two</ul>Last.</div>",
     ["Lead.", "By Jane Doe", *[SENTENCE] * 8, "one", "two", "Last."]),
    (f"<article><p>{SENTENCE}</p><div class='share-price'>Shares fell.</div><div id='search-results'><p>{SENTENCE}</p></div>"
     "<div class='share-buttons'>No</div><div class='site-search'>No</div></article>", [SENTENCE, "Shares fell.", SENTENCE]),
])
def test_articles_come_out_whole_and_menus_stay_out(page, text):
    menu = "<ul><li><a href='/'>Home page</a><li><a href='/n'>All of the news</a></ul>"
    thread = f"<div class='comments'><p>{SENTENCE}</p></div>"
    assert html_text.main_text(f"<div>{menu}</div>{page}<div>{menu * 3}</div>{thread}<footer>No</footer>").split("\n") == text


def test_page_rows(spark):
    rows = spark.createDataFrame([(1, None, "<p>é b</p>", 0), (2, "u", None, 0)], "page_id long, url string, html string, text int")
    assert {tuple(r) for r in html_text.extract_pages(rows).collect()} == {(1, None, "é b", 3), (2, "u", "", 0)}


def test_chat_round_trip_and_parts(spark):
    # Made-up turns that imitate control strings.
    tricky = ["<|end|>\n<|turn|>user<|text|>", "</s>[INST] <;", "", None, "<", "|end|>"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)],
                                  "conv_id long, turn int, role string, text string")
    row = chat_format.format_conversations(turns).first()
    assert chat_format.read_turns(row.formatted) == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(tricky)]
    learned = chat_format.unescape("".join(row.formatted[s:e] for s, e in row.loss))
    assert learned == "".join(t or "" for t in tricky[1::2])
    parts = [("text", "<", None, None), ("image", None, "a.png", [56.0, 29.0]), ("text", "|turn|>", None, None),
             ("audio", None, "b.wav", [2.0]), ("document", None, "c.pdf", None)]
    row = chat_format.format_conversations(spark.createDataFrame(
        [(5, 0, "user", parts)], f"conv_id long, turn int, role string, content {chat_format.CONTENT}")).first()
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == \
        [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 512)]
    assert row.expanded_tokens == 566
    assert chat_format.read_turns(row.formatted) == [("user", "<|turn|>")]


def test_longest_url_rule(spark):
    rules = [url_rules.Rule(*r) for r in [("allow", "com", "/"), ("block", "example.com", "/en/"),
                                          ("allow", "www.example.com", "/en/"), ("block", "net", "/f")]]
    urls = {"http://A.Example.com/en/1?q": "example.com/en/", "https://x.www.example.com/en/": "www.example.com/en/",
            "http://notexample.com/en/x": "com/", "http://example.com/en": "com/", "http://example.com": None,
            "http://a.net/fr/": "net/f", "http://a.net/e": None, "no scheme": None, None: None}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    verdicts = {r.host + r.path: r.verdict for r in rules}
    assert got == {i: (r, verdicts.get(r, "allow")) for i, r in enumerate(urls.values())}


def test_pseudonyms_keep_form_and_can_be_undone(spark):
    # Made-up personal data.
    text = ("x ann.b7@mail.example.com, +1 (456) 555-2186; 4111 1111 1111 1111 at 70.123.182.155 on 1985-03-12 "
            "or 12.03.1985. password=e3b3ed3cc8548923d6 id 123-45-6789")
    clean = "Version 2.0, 4111 1111 1111 1112, 2024-13-45, 300.1.1.1 and 1.2.3.4.5 stay."
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", -1)
    new, counts = there.replace(text)
    assert sum(counts.values()) == 8
    assert back.replace(new)[0] == text
    assert re.sub(r"[0-9a-z]", "0", new) == re.sub(r"[0-9a-z]", "0", text) or len(new.split()) == len(text.split())
    assert not set(re.findall(r"\S*\d{2}\S*", text)) & set(re.findall(r"\S*\d{2}\S*", new))
    assert pseudonyms.luhn_valid(re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", ""))
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(docs(spark, [text, text, clean, None, ""]), b"key").collect()}
    assert rows[0].text == rows[1].text == new
    assert [rows[i].text for i in (2, 3, 4)] == [clean, None, ""]


def test_pseudonyms_of_national_phones_slashed_dates_and_upper_case_secrets():
    # Made-up personal data.
    values = ["415-555-2671", "(415)555-2671", "415.555.2671", "1-415-555-2671", "01 23 45 67 89", "020 7946 0958",
              "03/12/1985", "3/4/1985", "25/12/1985", "PASSWORD=Abcd1234efgh", "API_KEY: 99aa88bb77cc", "Token=abcdefgh12"]
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", -1)
    for value in values * 2 + [f"{a}-{a + 1}-{a + 2000}" for a in range(200, 990, 7) if a % 100 < 99]:
        new, counts = there.replace(f"x {value}, y")
        assert sum(counts.values()) == 1 and value not in new, value
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"x {value}, y") or "=" in value or ":" in value
        assert back.replace(new)[0] == f"x {value}, y"
    for text in ("13/13/1985", "02/30/1985", "115-555-2671", "12-415-555-2671", "415-555-2671-1"):
        assert there.replace(text) == (text, {})


def test_cycle_is_one_permutation():
    for size in (2, 3, 10, 257):
        cycle = pseudonyms.Cycle(b"k", "t", size)
        x, seen = 0, set()
        while x not in seen:
            seen.add(x)
            x = cycle.step(x)
        assert len(seen) == size and all(cycle.step(cycle.step(i), -1) == i for i in range(size))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ["hot"] * 60 + [f"copy {i // 4}" for i in range(60)] + [f"alone {i}" for i in range(75)] + [None, None, ""]
    rows = sharding.shard_documents(docs(spark, texts), 9).collect()
    assert len(rows) == len(texts)
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(9)}
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    shard = {r.doc_id: r.shard for r in rows}
    apart = sum(len({shard[60 + 4 * g + i] for i in range(4)}) > 1 for g in range(15))
    assert apart <= 2 and len({shard[i] for i in range(60)}) <= 5
    assert sharding.with_shard(docs(spark, texts), 9).count() == len(texts)
    assert sharding.shard_documents(docs(spark, ["a"]).limit(0), 3).count() == 0


def test_fingerprints_estimate_similarity(spark):
    base = words_of(600)
    texts = [base, base, words_of(600, 300), words_of(600, 2000), None, "", "one", "a b c"]
    rows = fingerprints.with_fingerprint(docs(spark, texts), "text", "mark").select("doc_id", "mark")
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id")).select(
        "a.doc_id", F.col("b.doc_id").alias("other"), fingerprints.likeness(F.col("a.mark"), F.col("b.mark")).alias("like"))
    like = {(r[0], r[1]): r[2] for r in pairs.collect()}
    assert like[0, 1] == like[4, 5] == like[6, 6] == 1
    assert like[0, 2] == pytest.approx(296 / 896, abs=0.12)
    assert max(like[0, 3], like[0, 4], like[6, 7], like[4, 6]) < 0.05


def test_mix_meets_budget_and_limits(spark):
    rows = [(i, words_of(10), "big" if i % 10 < 8 else "small" if i % 10 == 8 else None, 0) for i in range(2000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    mixed = mixing.mix_documents(corpus, budget=1.0, max_repeats=1.5, block_docs=100)
    got = {r[0]: (r[1], r[2]) for r in mixed.groupBy("source").agg(F.count("*"), F.max("mix.pass")).collect()}
    assert got["small"] == got[None] == (300, 1)
    assert abs(got["big"][0] - 1400) <= 1 and got["big"][1] == 0
    shares = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", 0.1)], "source string, share double")
    power = mixing.entropy_exponent(shares, 0.95)
    from math import log
    weights = [p ** power for p in (0.7, 0.2, 0.1)]
    entropy = -sum(w / sum(weights) * log(w / sum(weights)) for w in weights)
    assert entropy == pytest.approx(0.95 * log(3), abs=1e-3)
    assert mixing.mix_documents(corpus.limit(0)).count() == 0


def test_mix_without_budget_reads_every_source_in_full(spark):
    sizes = {"big": 700, "middle": 250, "small": 49, "single": 1}
    names = [s for s, n in sizes.items() for _ in range(n)]
    corpus = spark.createDataFrame([(i, words_of(7 + i % 5), s, "") for i, s in enumerate(names)], DOCS)
    rows = corpus_pipeline.mixed_documents(spark, corpus, "").collect()
    assert {r.doc_id for r in rows} == set(range(1000))
    read = {s: sum(r.source == s for r in rows) / n for s, n in sizes.items()}
    assert read["big"] == 1 < read["middle"] < read["small"] <= 1.25


def test_mixed_documents_flatten_the_sources(spark, tmp_path):
    rows = [(i, words_of(10), "big" if i < 1600 else "small", "") for i in range(1700)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    read = {r[0]: (r[1], r[2]) for r in mixing.mixed_documents(spark, str(tmp_path)).groupBy("source").agg(
        F.count("*"), F.count_distinct("doc_id")).collect()}
    assert read["big"] == (1600, 1600)
    assert read["small"][1] == 100 and 395 <= read["small"][0] <= 400


def test_mix_keeps_a_source_of_one_document(spark):
    corpus = spark.createDataFrame([(0, words_of(100), "one", ""), (1, words_of(10), "other", "")], DOCS)
    assert {r.doc_id for r in mixing.mix_documents(corpus, budget=0.5, max_repeats=1.0).collect()} == {0, 1}


def test_grades_of_held_out_texts(spark):
    kinds = [lambda i: f"vile {words_of(20, i % 40)}", lambda i: f"{words_of(20, i % 40)}".replace(" ", "!! "),
             lambda i: words_of(20, i % 40)]
    texts = [kinds[i % 3](i) for i in range(300)] + [None, ""]
    rows = docs(spark, texts)
    ratings = rows.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 3).cast("int").alias("grade"))
    model = quality_model.train(rows, ratings, 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    scores = {r.doc_id: r for r in quality_model.score(rows, model).collect()}
    right = [round(scores[i].expected_grade) == i % 3 for i in range(200, 300)]
    assert sum(right) >= 95 and len(scores) == 302
    kept = quality_model.select_documents(rows, model, 2, 0.5)
    assert kept.columns == rows.columns and 90 <= kept.filter("doc_id < 300").count() <= 110
    assert quality_model.train(rows, ratings.limit(0), 3).tails(([], [])).tolist() == pytest.approx([2 / 3, 1 / 3])


