"""Allows or blocks URLs by the longest matching rule of a broadcast trie.

The trie's edges are host labels from the top-level domain down, then path
segments.  A rule on a host also holds for its subdomains, and a rule's path for
every path that begins with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rules in one broadcast trie (about 200 MB); further rules go into further tries.
TRIE_RULES = 200_000

_HOST_PATH = re.compile(r"([^/?#]*)([^?#]*)")
_SEGMENT = re.compile(r"[^/]*/|[^/]+$")
_LOWER = {c: c + 32 for c in range(65, 91)}


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path; both empty without a scheme."""
    host, path = _HOST_PATH.match((url or "").partition("://")[2]).groups()
    return host.translate(_LOWER), path


class RuleTrie:
    """Nodes are dicts; None holds the rules that end at a host, "" those that end at a path."""

    def __init__(self, rules: Iterable[Rule]):
        self.hosts: dict = {}
        self.longest_end = 0
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})
            *whole, last = [*_SEGMENT.findall(rule.path), ""] if rule.path.endswith("/") else \
                [*_SEGMENT.findall(rule.path)] or [""]
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {})
            self.longest_end = max(self.longest_end, len(last))
            if last not in ends or rule.verdict == "block":
                ends[last] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the most characters; of equals the one with the longer host."""
        best, node = None, self.hosts
        segments = _SEGMENT.findall(path)
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            for rule in self._on_path(node.get(None), segments):
                if best is None or len(rule.host + rule.path) >= len(best.host + best.path):
                    best = rule
        return best

    def _on_path(self, node: dict | None, segments: list[str]) -> Iterator[Rule]:
        for segment in [*segments, ""]:
            if node is None:
                return
            if ends := node.get(None):
                for n in range(min(len(segment), self.longest_end) + 1):
                    if segment[:n] in ends:
                        yield ends[segment[:n]]
            node = node.get(segment) if segment else None


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    The longest fitting rule decides, of equal rules a blocking one; `rule` is its
    host and path.  Where none fits, `rule` is NULL and the verdict is `default`.
    NULL URLs and those without ``://`` have an empty host and path.  Repeated rows
    keep their number; other columns are ignored.
    """
    rules = list(rules)
    tries = pages.sparkSession.sparkContext.broadcast(
        [RuleTrie(rules[i:i + TRIE_RULES]) for i in range(0, len(rules), TRIE_RULES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_url(u.as_py()) for u in batch["url"]]
            found = [max((r for t in tries.value if (r := t.longest(*s))), default=None,
                         key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)) for s in split]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], pa.array([h for h, _ in split], pa.string()),
                 pa.array([p for _, p in split], pa.string()),
                 pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select("page_id", "url")
    schema = rows.schema[:1].add("host", "string").add("path", "string").add("rule", "string").add("verdict", "string")
    return rows.mapInArrow(run, schema)
