"""The conversation trie against all prefixes written out; the turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riverbed.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def _expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids, below = members[node], children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        saved[node] = sum(saved[k] for k in below) + ((len(ids) - 1) * len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("most_turns", [20, 500_000])
def test_nodes_match_written_out_prefixes(spark, most_turns):
    """A small limit makes each task write many tries, which are added up again."""
    draw, conversations = random.Random(8), {}
    for i in range(400):
        start = draw.choice([(), *conversations.values()])
        more = tuple((draw.choice(["user", ""]), draw.choice(["", "a", "b c"])) for _ in range(draw.choice([0, 1, 9])))
        conversations[i * 3 - 50] = start[:draw.choice([1, 2, 7, 16, 40])] + more
    rows = [(c, i if i else None, role or None, text or None, "x")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", None))
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, ids, most_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(conversations)


def test_repeated_rows_are_turns_and_no_rows_no_nodes(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", None)] * 3, TURNS)
    assert sorted(r.depth for r in conversation_trie(turns).collect()) == [0, 1, 2, 3]
    assert conversation_trie(turns.where(F.lit(False))).count() == 0
