import hashlib
import random

import pytest

from tallyflow.llm import conversation_trie
from tallyflow.llm.tree_contraction import subtree_sums

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations):
    """All nodes of the trie of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = (len(members[path]) - 1) * len(path[-1][1].encode() if path else b"") + sum(saved[p] for p in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                  len(below), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 4)
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    rng = random.Random(5)
    # Short made-up turns, so that many conversations begin alike.
    made = {c: [(rng.choice("ua"), rng.choice(["", "hé", "yes"])) for _ in range(rng.randrange(1, 9))] for c in range(150)}
    made[500] = made[501] = [("u", "again")] * 60
    rows = [(c, i, *turn) for c, turns in made.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(made)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "x"), (1, 0, "u", "x"), (2, 0, "", ""), (None, 1, "u", "lost"),
            (3, 5, "u", "long " * 50_000)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], f"{TURNS}, place int, part int")
    found = conversation_trie.prefix_trie(table).collect()
    turn = ("u", "x")
    assert set(map(tuple, found)) == brute_force(
        {1: [("", ""), turn, turn], 2: [("", "")], 3: [("u", "long " * 50_000)]})


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(3,), (1,), (3,)], "conv_id long")
    found = conversation_trie.trie_nodes(conversation_trie.number_turns(none), ids).collect()
    assert set(map(tuple, found)) == brute_force({1: [], 3: []})


@pytest.mark.parametrize("shape", ["chain", "star", "caterpillar", "random", "forest"])
def test_subtree_sums(spark, shape):
    n, rng = 300, random.Random(7)
    parent = {"chain": lambda i: i - 1, "star": lambda i: 0, "caterpillar": lambda i: i - 2 if i % 2 == 0 else i - 1,
              "random": lambda i: rng.randrange(i), "forest": lambda i: None if i % 50 == 0 else i - 1}[shape]
    above = {i: parent(i) if i else None for i in range(n)}
    level, total = {}, {i: i + 1 for i in range(n)}
    for i in range(n):
        level[i] = 0 if above[i] is None else level[above[i]] + 1
    for i in reversed(range(n)):
        if above[i] is not None:
            total[above[i]] += total[i]
    tree = spark.createDataFrame([(i, above[i], level[i], i + 1) for i in range(n)],
                                 "node long, parent long, level long, size long")
    assert dict(map(tuple, subtree_sums(tree, ["size"]).collect())) == total
