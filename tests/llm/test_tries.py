"""The nodes of shared conversation beginnings against a plain count."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pawprint.llm import prefix_trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    sums: dict[tuple, tuple[int, int]] = {}
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        leaves = sum(sums[p][0] for p in below[path]) or 1
        sums[path] = leaves, (len(members[path]) - 1) * size + sum(sums[p][1] for p in below[path])
    found = set()
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        found.add((min(own), len(path), parent, len(own), len(below[path]), *sums[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


# The chat turns are made up for the test.
def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    turns = [(role, text) for role in ("user", "") for text in ("", "é", "yes", "no", "tell me more")]
    found = {c: [draw.choice(turns) for _ in range(draw.randint(0, 6))] for c in range(0, 900, 3)}
    found |= {c: turns[:4] for c in range(1, 600, 3)}  # a large group of equal ones
    found |= {c: turns[:5] * 8 + [("user", str(c))] for c in range(2, 200, 3)}  # a long beginning with many ends
    return found | {100_001: turns * 60, 100_000: []}


@pytest.mark.parametrize("turns_at_once", [1, 40, 2_000_000])
def test_nodes_equal_a_plain_count(spark, monkeypatch, turns_at_once):
    monkeypatch.setattr(prefix_trie, "ID_RANGE_BITS", 5)
    conversations = made_up(turns_at_once)
    rows = [(c, k if k else None, role or None, text or None, 7) for c, own in conversations.items() for k, (role, text) in enumerate(own)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 7)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_nodes(turns, ids, turns_at_once).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_nodes(conversations)


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_nodes(turns).count() == 0


def test_double_array_keeps_every_edge():
    draw = np.random.default_rng(2)
    trie, nodes, edges = prefix_trie.DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(5):
        pairs = np.array(sorted({(int(p), int(t)) for p in nodes for t in draw.integers(0, 3_000, draw.integers(1, 60))}))
        trie.add_level(pairs[:, 0], pairs[:, 1])
        after = trie.step(pairs[:, 0], pairs[:, 1])
        edges |= dict(zip(map(tuple, pairs.tolist()), after.tolist()))
        nodes = draw.choice(after, 50, replace=False) if len(after) > 50 else after
    assert len(set(edges.values())) == len(edges)
    assert all(trie.base[p] + t == a and trie.check[a] == p for (p, t), a in edges.items())
