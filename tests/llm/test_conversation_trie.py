"""The trie's nodes against a walk over every conversation; the turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from revgraph.llm import conversation_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, owner string, depth int"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for way, convs in members.items():
        below = [w for w in members if w[: len(way)] == way]
        leaves = [w for w in below if not any(v[:-1] == w and v for v in members)]
        saved = sum((len(members[w]) - 1) * len(w[-1][1]) for w in below if w)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(way)))
        nodes.append((
            min(convs), len(way), min(members[way[:-1]]) if way else None, len(convs),
            sum(1 for w in members if w and w[:-1] == way), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(nodes, key=lambda n: n[:2])


def found(spark, rows, conv_ids=None):
    ids = None if conv_ids is None else spark.createDataFrame([(c,) for c in conv_ids], "conv_id long")
    trie = T.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    return sorted((tuple(r) for r in trie.collect()), key=lambda n: n[:2])


def test_matches_a_walk_over_every_conversation(spark, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_IDS", 3)
    rnd = random.Random(11)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "ü 日本"), ("system", "x" * 70_000)]
    conversations = {c: [rnd.choice(turns[:3]) for _ in range(rnd.randint(1, 5))] for c in range(30)}
    conversations |= {c: turns[:3] for c in range(100, 120)}
    conversations |= {-7: [rnd.choice(turns) for _ in range(60)], 200: [turns[4]], 300: []}
    rows = [(c, k - 1 if k else None, r or None, t or None, "kept", 1) for c, way in conversations.items() for k, (r, t) in enumerate(way)]
    rows.append((None, 0, "user", "belongs to nothing", None, 1))
    rnd.shuffle(rows)
    assert found(spark, rows, conversations) == plain_trie(conversations)


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "hi", None, 1)] * 2 + [(2, 0, "user", "hi", None, 1)]
    assert found(spark, rows) == plain_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})


def test_an_empty_table_has_no_node(spark):
    assert found(spark, []) == []
