"""What fingerprints tell about two texts, against the paragraphs themselves; all texts are made up."""

import random
import re
from collections import Counter

from revgraph.llm.fingerprints import fingerprinted

SCHEMA = "doc_id long, text string, other string, near_text string"


def paragraphs(text):
    return Counter(p for p in re.findall(r"[^.!?\n\r]*[.!?\n\r]*", text or "") if p)


def likeness(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_likeness_is_the_share_of_common_paragraphs(spark):
    rnd = random.Random(3)
    lines = [f"Line {k} of a text{rnd.choice('.!?')}" for k in range(40)] + ["again.\n", "again.\n", "é ü 日本。\n", "..."]
    text = lambda: " ".join(rnd.choices(lines, k=rnd.randint(0, 60)))
    pairs = [(t, t) for t in (text(), "", None)] + [(text(), text()) for _ in range(60)]
    pairs += [("", "a"), (None, ""), ("a. b.", "b. a."), ("x\n" * 5, "x\n" * 3)]
    # Thousands of differing paragraphs need several larger sketches.
    pairs += [("".join(f"{k}\n" for k in range(20_000)), "".join(f"{k}\n" for k in range(5_000, 21_000)))]
    pairs += [pairs[5]] * 3
    rows = [(k, a, b, "carried") for k, (a, b) in enumerate(pairs)]
    found = {r.doc_id: r for r in fingerprinted(spark.createDataFrame(rows, SCHEMA), "text", ["other"]).collect()}
    assert len(found) == len(rows)
    for k, a, b, _ in rows:
        assert abs(found[k].near_other - likeness(a, b)) < 1e-12
        assert (found[k].text == found[k].other) == (paragraphs(a) == paragraphs(b))
        assert found[k].near_text == "carried"


def test_an_empty_table_stays_empty(spark):
    assert fingerprinted(spark.createDataFrame([], SCHEMA), "text", ["other"]).collect() == []
