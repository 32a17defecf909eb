"""The n-gram Jaccard join against comparing all pairs of small made-up texts."""

import random
import re

import pytest

from revgraph.llm.ngram_join import similar_documents

SCHEMA = "doc_id long, text string, component long"


def shingles(text, n):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    """doc_id -> (set size, component), by union over all pairs."""
    sets = {i: shingles(t, n) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def families(seed):
    """Invented texts: families of near copies, copies, short and empty texts."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    rows, k = [], 0
    common = draw.choices(words, k=12)
    for _ in range(14):
        base = draw.choices(words, k=draw.randint(3, 90)) + common * draw.randint(0, 1)
        for _ in range(draw.randint(1, 9)):
            text = list(base)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(words).upper()
            rows.append((k, draw.choice([" ", "\t", "\n "]).join(text)))
            k += draw.randint(1, 3)
    return rows + [(k, ""), (k + 1, " \n"), (k + 2, None), (k + 3, "w1"), (k + 4, "W1"), (k + 5, "é W1")]


@pytest.mark.parametrize("seed, n, percent, lot", [(1, 4, 85, 2_000_000), (2, 5, 80, 300), (3, 2, 70, 150)])
def test_components_match_all_pairs(spark, seed, n, percent, lot):
    rows = families(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent, lot).collect()}
    assert got == expected(rows, n, percent)


def test_rows_without_id_and_repeated_rows_stay(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(5, text, 0), (5, text, 0), (None, text, 0), (None, "x", 0), (3, text + " y", 0)], SCHEMA)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in similar_documents(docs).collect())
    assert got == [("3", "3"), ("5", "3"), ("5", "3"), ("None", "3"), ("None", "None")]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
