"""The tree of shared beginnings against one built from plain dictionaries.  All conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from civicflow.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations):
    """Rows of the tree for a dictionary of conversations, each a list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    for node, own in members.items():
        below = list(subtree(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
               sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest())


def ordered(rows):
    return sorted(tuple(r) for r in rows if r[2] is not None) + [tuple(r) for r in rows if r[2] is None]


@pytest.mark.parametrize("split, chunk", [(10_000, 500_000), (20, 30), (1, 1)])
def test_tree_matches_a_plain_one(spark, monkeypatch, split, chunk):
    monkeypatch.setattr(conversation_trie, "LEAST_SPLIT", split)
    monkeypatch.setattr(conversation_trie, "CHUNK", chunk)
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "", "a b\tc"])) for _ in range(rng.randrange(7))]
                     for c in range(120)}
    conversations |= {c: [("user", "same"), ("bot", "again and again")] * 3 for c in range(200, 260)}
    conversations[300] = [("user", f"turn {k}") for k in range(300)]
    rows = [(c, k or None, role, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 300, None]], "conv_id long")
    found = conversation_trie.prefix_tree(turns, ids).collect()
    assert ordered(found) == ordered(list(plain_tree(conversations)))


def test_odd_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.prefix_tree(none).count() == 0
    assert conversation_trie.prefix_tree(none, none.select("conv_id")).count() == 0
    odd = spark.createDataFrame([(None, 1, "user", "lost", None), (3, 1, None, None, None), (3, 1, None, None, None), (4, None, "", "", None)], TURNS)
    assert [tuple(r)[:7] for r in sorted(conversation_trie.prefix_tree(odd).collect(), key=lambda r: r["depth"])] == [
        (3, 0, None, 2, 1, 1, 0), (3, 1, 3, 2, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)]


def test_slots_are_dense_and_verified():
    digests = np.random.default_rng(2).integers(0, 1 << 63, (5000, 2), np.uint64)
    digests[1, 0] = digests[0, 0]
    slots = conversation_trie.Slots(digests)
    assert sorted(slots.of(digests)) == list(range(5000))
    assert (slots.of(digests + np.uint64(1)) == -1).all()
