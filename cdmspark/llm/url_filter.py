"""Allow and block lists for URLs, with the most specific entry deciding.

The entries form a trie over reversed host labels, with a trie over path segments at each host
that has entries. It is built from a list the caller holds in memory, sent to every worker once,
and walked along each URL, so the cost per URL does not depend on the number of entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with
    ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    """A host label or a path segment: what may follow it, and the entries that end here."""

    next: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, Rule] = field(default_factory=dict)  # by the start of one more path segment
    paths: Node | None = None


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of all rules; of two rules for one host and path the later one counts."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.next.setdefault(label, Node())
        node.paths = node.paths or Node()
        *segments, start = rule.path.split("/")
        node = node.paths
        for segment in segments:
            node = node.next.setdefault(segment, Node())
        node.ends[start] = rule
    return root


def longest_path(node: Node, path: str) -> Rule | None:
    best = None
    for segment in path.split("/"):
        if node.ends:
            fits = [start for start in node.ends if segment.startswith(start)]
            best = node.ends[max(fits, key=len)] if fits else best
        node = node.next.get(segment)
        if node is None:
            break
    return best


def find_rule(trie: Node, host: str, path: str) -> Rule | None:
    """The rule with the longest fitting host, and of those the one with the longest path."""
    node, best = trie, None
    for label in reversed(host.split(".")):
        node = node.next.get(label)
        if node is None:
            break
        if node.paths:
            best = longest_path(node.paths, path) or best
    return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty when there is no ``://``."""
    m = _PARTS.search(url or "")
    return (m[1].encode().lower().decode(), m[2]) if m else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row; ``default`` is the verdict where no
    rule fits, and ``rule`` is null there.

    A null or malformed URL has an empty host and path, which no rule with a host fits. Repeated
    rows are judged one by one; further columns are not read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(batches):
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            found = [find_rule(trie.value, *p) for p in parts]
            columns = [[p[0] for p in parts], [p[1] for p in parts],
                       [r and r.host + r.path for r in found],
                       [r.verdict if r else default for r in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *[pa.array(c, pa.string()) for c in columns]],
                ["page_id", "host", "path", "rule", "verdict"])

    two = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    kind = two.schema["page_id"].dataType.simpleString()
    return two.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, "
                                 "verdict string")
