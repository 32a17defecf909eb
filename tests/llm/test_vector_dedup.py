"""Vector links against all pairs of small made-up vectors, and recall on near pairs."""

import numpy as np

from revgraph.llm.vector_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept int"


def all_pairs(rows, cosine):
    """vec_id -> (links, component) over usable rows."""
    links = {r[0]: set() for r in rows}
    for a, x, la, _ in rows:
        for b, y, lb, _ in rows:
            if a != b and la == lb:
                x1, y1 = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
                if x1 @ y1 / np.sqrt((x1 @ x1) * (y1 @ y1)) >= cosine:
                    links[a].add(b)
    group = {a: a for a in links}
    changed = True
    while changed:
        low = {a: min([group[a], *(group[b] for b in links[a])]) for a in links}
        changed, group = low != group, low
    return {a: (len(links[a]), group[a]) for a in links}


def families(seed, noise):
    draw = np.random.default_rng(seed)
    rows = []
    for k in range(12):
        base = draw.normal(size=64)
        for _ in range(draw.integers(1, 25)):
            vector = base + noise * draw.normal(size=64) * draw.integers(0, 2)
            rows.append((len(rows) * 2, [float(x) for x in vector * draw.choice([1.0, 3.0])], int(k % 3), 0))
    return rows


def test_links_match_all_pairs(spark):
    rows = families(1, 0.12)
    odd = [(901, None, 1, 0), (903, [0.0] * 64, 1, 0), (905, [float("nan")] * 64, 1, 0), (907, rows[0][1], None, 0),
           (909, [None] + rows[0][1][1:], 0, 0), (None, rows[0][1], 0, 0), (911, [], 0, 0), (913, [float("inf")] * 64, 0, 0)]
    got = similar_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == len(rows) + len(odd)
    expected = all_pairs(rows, 0.98)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id in expected}
    wanted = sum(n for n, _ in expected.values())
    assert wanted > 500
    assert sum(n for n, _ in found.values()) >= 0.95 * wanted
    assert all(found[k][0] <= expected[k][0] for k in expected)
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, r.vec_id is not None) for r in got if r.vec_id not in expected)


def test_no_usable_vector(spark):
    docs = spark.createDataFrame([(1, None, 1, 0)], SCHEMA)
    assert [(r.n_links, r.component_id, r.kept) for r in similar_vectors(docs).collect()] == [(0, 1, True)]
    assert similar_vectors(docs.limit(0)).count() == 0
