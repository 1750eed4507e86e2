"""Identity groups under steward verdicts, checked law by law."""

import itertools
import random

import pytest

from custodian.operators import stewardship
from custodian.operators.graph import identity_clusters

NODES = "node string, source string, record_id string, account_id int, email string, digits string"


def connected(members, links):
    """The parts that `links` split `members` into."""
    parts = []
    left = set(members)
    while left:
        part, queue = set(), [min(left)]
        while queue:
            n = queue.pop()
            if n not in part:
                part.add(n)
                queue += [b if a == n else a for a, b in links if n in (a, b) and {a, b} <= set(members)]
        parts.append(part)
        left -= part
    return parts


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_keep_every_law(spark, seed):
    rng = random.Random(seed)
    rows = [(f"crm:{i:02}", "crm", f"{i:02}", rng.choice([None, *range(9)]), rng.choice([None, *"abcdefgh"]), None) for i in range(40)]
    pairs = {tuple(sorted(rng.sample(range(40), 2))): rng.random() < 0.4 for _ in range(24)}
    judged = [(f"{a:02}", f"{b:02}", label) for (a, b), label in pairs.items()] + [("00", "00", False), ("00", "gone", False)]
    nodes = spark.createDataFrame(rows, NODES)
    verdicts = stewardship.verdict_pairs(
        spark.createDataFrame(judged, "left_contact_id string, right_contact_id string, label boolean"), nodes)
    groups, contradictions = stewardship.steward_groups(nodes, verdicts)
    found = {r.node: r.group_id for r in groups.collect()}
    assert len(found) == groups.count() == 40

    match = [(f"crm:{a:02}", f"crm:{b:02}") for (a, b), label in pairs.items() if label]
    apart = [(f"crm:{a:02}", f"crm:{b:02}") for (a, b), label in pairs.items() if not label]
    links = match + [(x[0], y[0]) for x, y in itertools.combinations(rows, 2)
                     if (x[3] is not None and x[3] == y[3]) or (x[4] and x[4] == y[4])]
    bonds = connected(found, match)
    chained = {p for p in apart if any(set(p) <= b for b in bonds)}
    assert {tuple(r) for r in contradictions.collect()} == chained
    assert all(found[a] == found[b] for a, b in match)
    free = [p for p in apart if p not in chained]
    assert free and all(found[a] != found[b] for a, b in free)
    members = {g: {n for n in found if found[n] == g} for g in found.values()}
    assert all(min(m) == g and len(connected(m, links)) == 1 for g, m in members.items())
    for a, b in links:
        if found[a] != found[b]:
            assert any({found[x], found[y]} == {found[a], found[b]} for x, y in free)


def test_without_rejected_matches_groups_are_clusters(spark):
    rows = [("crm:1", "crm", "1", 1, None, None), ("crm:2", "crm", "2", 1, "a", None), ("billing:3", "billing", "3", 2, "a", None),
            ("crm:4", "crm", "4", None, None, None)]
    nodes = spark.createDataFrame(rows, NODES)
    none = spark.createDataFrame([], "a string, b string, label boolean")
    got = {r.node: r.group_id for r in stewardship.steward_groups(nodes, none)[0].collect()}
    assert got == {r.node: r.cluster_id for r in identity_clusters(nodes).collect()}


def test_only_disputed_clusters_are_grouped_again(spark, monkeypatch):
    rows = [(f"crm:{i}", "crm", str(i), i // 2, None, None) for i in range(8)]
    nodes = spark.createDataFrame(rows, NODES)
    # 0-1 is disputed; 3 and 4 unite two accounts; 5 and 6 belong to different ones anyway.
    verdicts = spark.createDataFrame([("crm:0", "crm:1", False), ("crm:3", "crm:4", True), ("crm:5", "crm:6", False)],
                                     "a string, b string, label boolean")
    seen, work = [], stewardship._contested_groups
    monkeypatch.setattr(stewardship, "_contested_groups", lambda keys, *rest: seen.extend(r.node for r in keys.collect()) or work(keys, *rest))
    got = {r.node[4:]: (r.cluster_id[4:], r.group_id[4:]) for r in stewardship.steward_groups(nodes, verdicts)[0].collect()}
    assert sorted(seen) == ["crm:0", "crm:1"]
    assert got == {"0": ("0", "0"), "1": ("0", "1"), "2": ("2", "2"), "3": ("2", "2"), "4": ("4", "2"), "5": ("4", "2"),
                   "6": ("6", "6"), "7": ("6", "6")}
