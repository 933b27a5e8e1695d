"""The prefix trie against one built from plain tuples; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from larder.llm.conversation_trie import Branches, Node, conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = sum(saved[n] for n in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)

    def ends(node):
        ids = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], ends(n)) for n, m in members.items())


@pytest.fixture
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, before)


def test_trie_over_many_batches_equals_the_plain_one(spark, small_batches):
    rng = random.Random(5)
    conversations = {}
    for c in range(400):
        turns = [(r, rng.choice(["", "yes", "no thanks", "a  longer\nanswer"])) for r in rng.choices(["user", "assistant", ""], k=rng.randint(1, 4))]
        # A third of all conversations are alike, one is long, and some go on where others end.
        conversations[c] = tuple(turns) if c % 3 else (("user", "hello there"), ("assistant", "hello"))
    conversations[7] = (("user", "hello there"),) * 300
    rows = [(c, t, r or None, x or None, "x", 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {900: (), 901: ()}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_order_of_turns_repeats_and_nulls(spark):
    rows = [(1, 2, "b", "later", "", 0), (1, None, "a", "first", "", 0), (1, 2, "a", "tie", "", 0), (1, 2, "a", "tie", "", 0), (None, 1, "a", "lost", "", 0), (2, 5, "a", "first", "", 0)]
    want = {1: (("a", "first"), ("a", "tie"), ("a", "tie"), ("b", "later")), 2: (("a", "first"),)}
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(want), key=str)


def test_no_conversations_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_layouts_grow_and_keep_their_children():
    branches, nodes = Branches(), {}
    for byte in random.Random(1).sample(range(256), 256):
        nodes[byte] = Node(b"", [byte])
        branches.put(byte, nodes[byte])
        assert all(branches.find(b) is nodes.get(b) for b in range(256))
        assert branches.layout == next(size for size in (4, 16, 48, 256) if len(nodes) <= size)
