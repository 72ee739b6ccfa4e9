"""The tree of shared beginnings against plain loops over all prefixes."""

import hashlib
import re

import numpy as np
import pytest

from skymart.llm import conversation_trie as module
from skymart.llm.conversation_trie import NodeTable, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, depth string"


def brute(turns, ids):
    paths = {i: [] for i in ids} | {c: [] for c, *_ in turns if c is not None}
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        paths[conv].append((role or "", text or ""))
    nodes = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            nodes.setdefault(tuple(path[:depth]), []).append(conv)
    out = []
    for node, convs in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        saved = sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        children = sum(len(m) == len(node) + 1 for m in below)
        above = min(nodes[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), above, len(convs), children, len(leaves), saved, digest))
    return sorted(out)


@pytest.mark.parametrize(("rows", "depth"), [(200_000, 50_000), (40, 3)])
def test_tree_equals_loops(spark, monkeypatch, rows, depth):
    """Invented turns that often repeat, in one shard and in many, with long paths cut."""
    monkeypatch.setattr(module, "SHARD_ROWS", rows)
    monkeypatch.setattr(module, "SHARD_DEPTH", depth)
    rng = np.random.default_rng(5)
    said = [("user", "hi there"), ("user", ""), (None, None), ("a", "b c"), ("ab", " c"), ("user", "long " * 9000)]
    turns = [(c, t, *said[min(5, rng.geometric(0.6) - 1)]) for c in range(-5, 60) for t in range(rng.integers(1, 14))]
    turns += [(70, None, "user", "hi there"), (70, 3, "user", "x"), (None, 1, "user", "nobody's")]
    turns += [(71, 1, "user", "hi there")] * 2
    ids = [3, 90, 91]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(4)
    found = conversation_trie(table, spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"))
    assert sorted(tuple(r) for r in found.collect()) == brute(turns, ids)


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_perfect_and_strangers_are_told():
    digests = np.random.default_rng(1).integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    table = NodeTable(digests[:15_000])
    assert sorted(table.find(digests[:15_000])) == list(range(15_000))
    assert (table.find(digests[15_000:]) == -1).all()
