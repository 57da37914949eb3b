"""The prefix tree of conversations against a plain version. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shipshape.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def plain_trie(rows, silent=()):
    said = defaultdict(list) | {c: [] for c in silent}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((n - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(said[c]) == len(node))
        nodes.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("most_held", [50_000, 3])
def test_every_node_of_random_conversations(spark, most_held):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "héllo 😀"]), "", "") for c in range(60) for t in range(rng.randint(1, 7))]
    rows += [(c, t, "user", "the same", "", "") for c in range(100, 130) for t in range(4)]  # many copies
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), None, most_held).collect()
    assert {tuple(r) for r in found} == plain_trie(rows) and len(found) == len(plain_trie(rows))


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", "", ""), (1, 0, None, "x", "", ""), (1, 0, "a", None, "", ""), (1, 0, "a", None, "", ""), (2, None, "user", "first", "", ""),
            (2, 0, "", "x", "", ""), (None, 1, "user", "nobody's", "", ""), (3, None, None, None, "", ""), (-4, 7, "user", "long " * 50_000, "", "")]
    ids = spark.createDataFrame([(1,), (8,), (9,), (9,), (None,)], "conv_id long")
    table = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in conversation_trie(table, ids).collect()} == plain_trie(rows, (8, 9))
    assert {tuple(r) for r in conversation_trie(table.limit(0), ids).collect()} == plain_trie([], (1, 8, 9))
    assert conversation_trie(table.limit(0)).count() == 0
