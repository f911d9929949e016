"""The tree of conversation beginnings, compared with a plain version."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from pantry.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(said: dict[int, tuple]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: a common opening, exact copies, a long thread, odd rows."""
    pick = random.Random(11)
    said = {c: tuple((pick.choice(["user", ""]), pick.choice(["hi", "", "é😀"])) for _ in range(pick.randint(1, 6))) for c in range(-5, 120)}
    said |= {c: (("user", "hello"), ("assistant", "yes")) for c in range(500, 620)}
    said |= {c: (("user", "hello"), ("assistant", str(c))) for c in range(700, 800)}
    said[9000] = tuple(("user", str(i % 7)) for i in range(400))
    said[9001] = said[9000][:350]
    return said


@pytest.mark.parametrize("shard_turns, piece", [(10_000, 10_000), (40, 7), (2, 1)])
def test_nodes_match_a_plain_trie(spark, conversations, monkeypatch, shard_turns, piece):
    monkeypatch.setattr(P, "_IDS_PER_PIECE", piece)
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(-9,), (3,), (10_000,), (None,)], "conv_id long")
    got = sorted(map(tuple, P.build_trie(turns, silent, shard_turns).collect()))
    assert got == plain_trie({**conversations, -9: (), 10_000: ()})


def test_queue_returns_everything_in_order_from_memory_and_disk():
    pick = random.Random(1)
    queue, plain = P.SpillingQueue(2, most=5), []
    for _ in range(3000):
        if plain and pick.random() < 0.4:
            assert queue.peek() == min(plain)
            plain.remove(queue.pop())
        else:
            plain.append((pick.randrange(50), pick.randrange(-9, 9)))
            queue.push(plain[-1])
    assert [queue.pop() for _ in plain] == sorted(plain)
    assert queue.peek() is None


def test_ties_repeats_and_empty_tables(spark):
    """Rows that share a turn follow one another by role, then text."""
    rows = [(1, 0, "b", "x", ""), (1, 0, "a", "y", ""), (1, 0, "a", "y", ""), (2, 5, "a", "y", "")]
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in P.build_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}
    assert P.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
