"""The trie of conversations against one built turn by turn from made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from auditkit.llm import prefix_trie as module
from auditkit.llm.prefix_trie import end_digests, numbered_turns, prefix_trie


def plain_trie(conversations):
    """Each node's row by its smallest member and depth, from a dict of turn lists."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
                                       sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return rows


def found(spark, rows, conversations=None):
    trie = prefix_trie(numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), conversations)
    nodes = trie.nodes.join(end_digests(trie.ends), "node", "left").collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, r.ends_sha256) for r in nodes}
    assert len(out) == len(nodes)
    return out


@pytest.mark.parametrize("group", [64, 2])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, group):
    monkeypatch.setattr(module, "GROUP", group)
    rng = random.Random(3)
    conversations = {0: [("user", "a")] * 19}
    for conv in range(1, 400):
        start = conversations[rng.choice(list(conversations))]
        conversations[conv] = start[: rng.randrange(len(start) + 1)] + [(rng.choice("ua"), rng.choice(["a", "É b", "", "ccc"])) for _ in range(rng.choice([0, 0, 1, 3, 6]))]
    conversations |= {c: conversations[0] for c in range(1000, 1600)}
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(spark, rows, ids) == plain_trie(conversations)


def test_missing_values_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, "u", "x"), (1, 5, None, "y"), (1, 5, None, "y"), (2, 0, "u", "x"), (2, 1, "", "y"), (2, 2, "", None), (None, 0, "u", "x")]
    conversations = {1: [("u", "x"), ("", "y"), ("", "y")], 2: [("u", "x"), ("", "y"), ("", "")]}
    assert found(spark, rows) == plain_trie(conversations)
    ids = spark.createDataFrame([(7,), (8,), (7,), (None,)], "conv_id long")
    assert found(spark, [], ids) == plain_trie({7: [], 8: []})
    assert found(spark, []) == {}
