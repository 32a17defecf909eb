"""Source mixing against resharing step by step on small made-up tables."""

import random
import re

import pytest

from revgraph.llm.mixture import mixed_sources


def shares(sizes, weights, limit):
    """Targets by handing what is above the limit to the others until none is."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(limit * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: limit * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in full and target[s] > limit * sizes[s]}
        if not above:
            return target
        full |= above


SCHEMA = "doc_id long, text string, source string, mix int"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_taken_words(spark, seed):
    draw = random.Random(seed)
    names = ["b", "a", "é", "Z", None, "", "c"]
    rows = []
    for k in range(900):
        text = " ".join("x" * draw.randint(1, 40)) if draw.random() < 0.97 else draw.choice([None, "", " \n"])
        rows.append((k if k % 50 else None, text, names[min(int(draw.expovariate(0.7)), 6)], 0))
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    got = mixed_sources(docs, seed=seed).select("doc_id", "source", "text", "mix.*").collect()
    assert len(got) == len(rows) + 5
    sizes, taken = {}, {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    target = shares(sizes, [1, 2, 3], 3.0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 80
    again = mixed_sources(docs.repartition(7), seed=seed).select("doc_id", "source", "text", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 0), (2, "", None, 0)], SCHEMA)
    assert [(r.target, r.copies) for r in mixed_sources(docs).select("mix.*").collect()] == [(0.0, 0)] * 2
    assert mixed_sources(docs.limit(0)).count() == 0
