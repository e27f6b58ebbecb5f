"""The conversation trie against one built turn by turn."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from precinct.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(own) - 1) * len(node[-1][1] if node else "")
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                  sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert len(trie) == len({tuple(r) for r in trie})
    return {tuple(r) for r in trie}


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_of_many_shared_beginnings(spark, seed):
    # Turns made up for the test: few texts, so that paths part, end and go on at every place of a block.
    rng = np.random.default_rng(seed)
    conversations = {}
    for conv in rng.permutation(300).tolist():
        known = list(conversations.values())
        start = known[rng.integers(len(known))] if known and rng.random() < 0.7 else []
        more = [("user", "ab"[rng.integers(2)] * int(rng.integers(3))) for _ in range(rng.integers(6))]
        conversations[conv] = start[:rng.integers(len(start) + 1)] + more
    assert found(spark, conversations) == expected(conversations)


def test_one_conversation_with_most_turns_and_many_copies(spark):
    # Turns made up for the test.
    long = [("user", f"{i}") for i in range(700)]
    conversations = {5: long, 7: long[:350] + [("user", "else")], 9: long[:3]} | {c: [("system", "é" * 3), ("user", "hi")] for c in range(100, 600)} | {1: []}
    assert found(spark, conversations) == expected(conversations)


def test_odd_turns(spark):
    # Made up for the test: null turns, roles, texts and ids, equal turn numbers, repeated rows and other columns.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (2, None, "", ""), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as block", "2 as range", "3 as x1", "4 as members")
    wanted = {1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")]}
    assert {tuple(r) for r in prefix_trie(table).collect()} == expected(wanted)
    assert prefix_trie(table.limit(0)).count() == 0
