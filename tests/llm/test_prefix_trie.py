"""The prefix trie against a dictionary of prefixes, on chat turns made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from fraudlens.llm.prefix_trie import NodeTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
        saved[node] = (len(own) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(2)
    turns = [("u", "a b"), ("", "x"), ("u", ""), ("u", "ab"), ("", "")]
    found = {i: [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 9]))] for i in range(-5, 400)}
    # One conversation that many others repeat, and a long one.
    return found | {i: [("u", "same"), ("a", "again")] for i in range(1000, 2500)} | {9000: [("a", "b c")] * 300}


@pytest.mark.parametrize("table_turns", [500_000, 50])
def test_every_node_equals_brute_force(spark, conversations, table_turns):
    rows = [(c, k or None, role or None, text or None, "") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no conversation", "")], SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(table_turns, 10_000))
    found = prefix_trie(turns, ids, table_turns).drop("node", "parent").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in found), key=str) == brute_force(conversations)


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([(1, 1, "u", "a", "")] * 2 + [(1, 1, None, None, "")], SCHEMA)
    assert prefix_trie(turns).agg({"depth": "max"}).first()[0] == 3
    assert prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = NodeTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
