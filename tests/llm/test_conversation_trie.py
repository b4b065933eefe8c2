"""The conversation trie against a plain build of it. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from vaultweave.llm.conversation_trie import add_up, prefix_trie


def plain_trie(conversations):
    """All columns of all nodes, from a dict of id to the list of (role, text)."""
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def _conversations():
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "hi there", "", "one two  three", "é"]))
    chats = {c: [turn() for _ in range(rng.randint(1, 6))] for c in rng.sample(range(-50, 900), 150)}
    chats |= {c: [("user", "common start")] for c in range(1000, 1080)}
    chats |= {c: [("user", f"turn {k}") for k in range(c - 1990)] for c in range(2000, 2040)}
    return chats


@pytest.mark.parametrize("task_nodes", [1, 20, 4096])
def test_trie_equals_a_plain_build(spark, task_nodes):
    chats = _conversations()
    rows = [(c, k or None, r or None, t or None, 1) for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int").repartition(5)
    ids = spark.createDataFrame([(5000,), (5001,), (2000,), (None,)], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie(turns, ids, task_nodes).collect()), key=lambda r: r[:2])
    assert got == plain_trie(chats | {5000: [], 5001: []})


def test_no_conversations_and_repeated_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b"), (None, 0, "user", "x")]
    got = sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=lambda r: r[:2])
    assert got == plain_trie({1: [("user", "a b")] * 2, 2: [("user", "a b")]})


def test_sums_of_deep_and_wide_components():
    n = 3000
    chain = add_up([None, *range(n - 1)], list(range(n, 0, -1)), [(1, k) for k in range(n)])
    assert chain[0] == [n, n * (n - 1) // 2] and chain[-1] == [1, n - 1] and chain[10][0] == n - 10
    star = add_up([None] + [0] * n, [n + 1] + [1] * n, [(1, 2)] * (n + 1))
    assert star[0] == [n + 1, 2 * n + 2] and star[5] == [1, 2]
