"""Values that are far too long, missing or of an unknown kind.  All are made up for the tests."""

import time

from custodian.llm import chat_format, pseudonyms, sharding, url_rules


def test_long_secrets_and_accounts_are_pseudonymized():
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", -1)
    for value in (f"token={'aB3' * 100}", f"{'ann.b' * 50}@mail.example.com", f"secret={'x1' * 200_000}"):
        new, counts = there.replace(f"x {value} y")
        assert sum(counts.values()) == 1 and value not in new and len(new) == len(value) + 4
        assert back.replace(new)[0] == f"x {value} y"


def test_parts_of_unknown_type_missing_parts_and_sizes(spark):
    parts = [None, ("video", None, "a.mp4", [3.0]), ("image", None, "b.png", [None, 56.0]), ("audio", None, "c.wav", [None]), (None, "hi", None, None)]
    row = chat_format.format_conversations(spark.createDataFrame(
        [(5, 0, "user", parts)], f"conv_id long, turn int, role string, content {chat_format.CONTENT}")).first()
    assert [tuple(a) for a in row.attachments] == [("file", "a.mp4", 1), ("image", "b.png", 2), ("audio", "c.wav", 25)]
    assert chat_format.read_turns(row.formatted) == [("user", "hi")]


def test_long_path_segments_take_no_longer_than_their_length():
    trie = url_rules.RuleTrie([url_rules.Rule("block", "net", "/f"), url_rules.Rule("allow", "net", "/" + "a" * 50)])
    start = time.perf_counter()
    assert trie.longest("x.net", "/" + "a" * 3_000_000).verdict == "allow"
    assert trie.longest("x.net", "/f" + "a" * 3_000_000).verdict == "block"
    assert time.perf_counter() - start < 2


def test_shards_of_rows_with_clashing_column_names(spark):
    rows = spark.createDataFrame([(i, f"t{i}", "a", "b", 7) for i in range(20)], "doc_id long, text string, id string, _id string, SHARD int")
    placed = sharding.with_shard(rows, 4)
    assert placed.columns == ["doc_id", "text", "id", "_id", "shard"]
    assert sorted(r.shard for r in placed.collect()) == sorted([0, 1, 2, 3] * 5)
