"""Phrases against a plain count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from revgraph.llm import phrases as P

SCHEMA = "lang string, text string, phrase string, rank int"


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if p[i:j] != p and often[p] >= often[p[i:j]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def found(spark, rows, least=3, top=50):
    return sorted(tuple(r) for r in P.collocations(spark.createDataFrame(rows, SCHEMA), least, 5, top).collect())


def test_matches_a_plain_count(spark, monkeypatch):
    # Small rows and hot prefixes, so that stripes are cut and merged over batches.
    monkeypatch.setattr(P, "ROW_ENTRIES", 2)
    monkeypatch.setattr(P, "HOT_SHARE", 0.05)
    rnd = random.Random(5)
    words = ["a", "b", "the", "The", "of", "é", "日本", "x\x00y"]
    text = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(n))
    rows = [(rnd.choice(["en", "fr", None]), text(rnd.randint(0, 40)), "kept", 1) for _ in range(60)]
    rows += [("en", "one fixed phrase here", None, 2)] * 9 + [("en", None, None, 3), (None, "", "", 4), ("de", " .,\n", "", 5)]
    rows += [("en", "very long " * 30_000, None, 6)]
    assert found(spark, rows) == plain_collocations(rows, 3, 50)


def test_an_empty_table_has_no_phrases(spark):
    assert found(spark, []) == []


def test_a_task_makes_one_stripe_of_a_prefix_however_much_text_it_has():
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rnd.choices(words, k=2000)) for _ in range(400)]
    batches = [pa.record_batch({"lang": ["en"] * 100, "text": texts[i : i + 100]}) for i in range(0, 400, 100)]
    no_hot_prefix = np.zeros(0, np.uint64)
    made = pa.Table.from_batches(P._stripes(iter(batches), 2, None, no_hot_prefix, 16)).to_pylist()
    assert sorted(row["prefix"] for row in made) == sorted(words)
    counts = Counter()
    for text in texts:
        said = text.split()
        counts.update(zip(said, said[1:]))
    assert {(row["prefix"], word): n for row in made for word, n in zip(row["words"].split(" "), row["counts"])} == counts


def test_phrases_of_many_different_words_are_numbered_in_order(monkeypatch):
    rnd = np.random.default_rng(3)
    # Five words out of 2 ** 20 do not fit in a 64-bit number side by side.
    columns = [rnd.integers(0, 3, 4000, np.int32), *(rnd.choice([0, 7, 2**20 - 1], 4000).astype(np.int32) for _ in range(5))]
    rows = list(zip(*(column.tolist() for column in columns)))
    at, counts = P._added_up(P._numbered(columns), np.ones(len(rows), np.int32))
    assert [(rows[i], n) for i, n in zip(at, counts)] == sorted(Counter(rows).items())
    sorts = []
    unique = np.unique
    monkeypatch.setattr(np, "unique", lambda *args, **kw: sorts.append(args) or unique(*args, **kw))
    P._numbered(columns[:3])
    assert sorts == []


def test_counts_are_looked_up_without_copies_of_them(spark):
    rows = [("en", "one fixed phrase here", None, 1)] * 5
    plan = P.collocations(spark.createDataFrame(rows, SCHEMA), 3)._jdf.queryExecution().optimizedPlan().toString()
    # Phrases are taken apart to find longer ones around them, and at each of their cuts.
    assert plan.count("Generate explode") == 2
