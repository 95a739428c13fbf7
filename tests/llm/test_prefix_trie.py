"""The prefix trie against a brute-force version, with bands and blocks small enough to matter."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hoopflow.llm import prefix_trie as module
from hoopflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth string"


def brute_force(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found, leaves, saved, children = [], {}, {}, {node: [] for node in members}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        if node:
            children[node[:-1]].append(node)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append(
            (min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest)
        )
    return sorted(found, key=str)


@pytest.mark.parametrize("band, block", [(2, 4), (3, 5), (8, 4096)])
def test_trie_agrees_with_brute_force(spark, monkeypatch, band, block):
    monkeypatch.setattr(module, "BAND", band)
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "IDS_AT_ONCE", 2)
    # Chat turns made up for this test.
    rng = random.Random(5)
    conversations = {c: [("user", rng.choice(["a", "b c"])) for _ in range(rng.randrange(7))] for c in range(40)}
    conversations |= {100 + c: [("user", "hello there"), ("assistant", "")] * 15 for c in range(3)}
    conversations[200] = [("user", "word " * 100_000)]
    rows = [(c, i, role, text or None, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == brute_force(conversations)


def test_order_repeats_and_empty_tables(spark):
    # Chat turns made up for this test: a null turn comes first, a repeated row is a turn of its own.
    rows = [(1, 2, "user", "b", "", ""), (1, None, None, None, "", ""), (1, 2, "user", "b", "", ""), (None, 1, "user", "b", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = sorted((row.depth, row.conv_id, row.n_convs) for row in prefix_trie(turns).where("conv_id = 1").collect())
    assert found == [(0, 1, 2), (1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert prefix_trie(turns).where("conv_id is null").count() == 1
    assert prefix_trie(turns.limit(0)).collect() == []
