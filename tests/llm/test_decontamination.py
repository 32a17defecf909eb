"""Benchmark overlap against a search for every window in every small made-up text."""

import random
import re

import pytest

from revgraph.llm.decontamination import benchmark_overlap


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, n):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(n, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == theirs[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("lot_chars", [10**9, 60])
def test_matches_a_search_for_every_window(spark, lot_chars):
    draw = random.Random(5)
    vocabulary = ["a", "B", "cé", "d1", "éa", "ab"]
    items = [(k, " ".join(draw.choices(vocabulary, k=draw.randint(1, 9)))) for k in range(12)]
    items += [(50, ""), (51, None), (52, "--"), (53, items[0][1]), (53, "a a a")]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, k=draw.randint(0, 40))) for _ in range(40)]
    texts += [None, "", "...", texts[0], "x" * 100_000, "cab ab-ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as items")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(docs, bench, 4, lot_chars=lot_chars).collect()}
    for k, text in enumerate(texts):
        assert (got[k].n_words, got[k].n_hit, got[k].items) == expected(text, items, 4)
        spans = " ".join(text[s.start : s.end] for s in got[k].spans) if text else ""
        assert len(words(spans)) == got[k].n_hit


def test_empty_benchmark_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_overlap(docs, none).collect()] == [0, 0]
    one = spark.createDataFrame([(None, "b c")], "item_id long, text string")
    assert [(r.n_hit, r.items) for r in benchmark_overlap(docs, one).collect()] == [(2, []), (2, [])]
    assert benchmark_overlap(docs.limit(0), one).count() == 0
