"""The trie of conversation beginnings against a plain enumeration of all of them."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from linkcorpus.llm import prefix_trie as pt


def expected(conversations: dict[int, tuple]) -> set:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    below: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        children = below.get(node, [])
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children) or 1
        saved[node] = own + sum(saved[c] for c in children)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
    return {
        (
            min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(below.get(n, [])),
            leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest(),
        )
        for n in members
    }


def table(spark, conversations):
    """Turn rows in no useful order, with missing texts and columns named like results."""
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"depth": F.lit(1), "node": F.lit(1)})
    lists = pt.turn_lists(turns)
    none = [(c,) for c, turns in conversations.items() if not turns]
    empty = F.array().cast("array<long>")
    return lists.union(spark.createDataFrame(none, "conv_id long").select("conv_id", empty, empty))


@pytest.mark.parametrize(("cells", "rows"), [(1, 3), (pt.CELLS, pt.ROWS)])
def test_trie_equals_all_beginnings(spark, cells, rows):
    # Shards of three rows make many nodes reach over several shards and levels.
    rng = random.Random(5)
    texts = ["", "ä", "hello", "Hello"]
    conversations = {7: (), 900: ()}
    for conv_id in range(10, 260):
        conversations[conv_id] = tuple((rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([1, 1, 2, 3, 5])))
    conversations |= {c: (("user", "hello"), ("assistant", "hi")) for c in range(1000, 1060)}
    conversations[5000] = tuple(("user", str(n % 3)) for n in range(90))
    found = pt.prefix_trie(table(spark, conversations), cells, rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(conversations)


def test_conversations_that_dont_count(spark):
    rows = [(None, 0, "user", "x"), (3, None, None, None), (3, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in pt.prefix_trie(pt.turn_lists(turns)).collect()} == expected({3: (("", ""), ("", ""))})
    assert pt.prefix_trie(pt.turn_lists(turns.limit(0))).count() == 0
