"""Queries without an exact statement, checked against brute force and their error bounds."""

import math

from pyspark.sql import functions as F

from oracle import duckdb_rows
from revgraph.plans import rank_queries as KQ
from revgraph.plans import revision_queries as RQ
from revgraph.plans import stream_queries as S
from revgraph.plans import text_queries as TQ

EXACT_TARGETS_SQL = (
    "WITH" + RQ.REVISIONS_CTE_SQL
    + "\nSELECT count(DISTINCT t) FROM (SELECT unnest(links) AS t FROM revisions)"
)

EXACT_SOURCES_SQL = (
    "WITH" + RQ.REVISIONS_CTE_SQL
    + "\nSELECT t, count(DISTINCT title) FROM (SELECT title, unnest(links) AS t FROM revisions)"
    + " GROUP BY t"
)


def test_rank_quantiles_within_bound(spark, sf001):
    ranks = sorted(r.rank for r in KQ.pagerank_latest(spark, sf001).collect())
    n = len(ranks)
    for row in KQ.approx_rank_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        lo = sum(1 for r in ranks if r < row.rank_est) + 1
        hi = sum(1 for r in ranks if r <= row.rank_est)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_words_within_bound(spark, sf001):
    exact = {r.word: r.n for r in TQ.word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    est = {r.word: r.n_est for r in TQ.approx_top_words(spark, sf001).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in est
        if n < 0.0005 * total:
            assert w not in est
    for w, n in est.items():
        assert abs(exact[w] - n) <= 0.0001 * total


def test_tolerance_stops_at_first_small_step(spark, sf001):
    result = KQ.pagerank_to_tolerance(spark, sf001)
    steps = result.first().steps
    assert 1 < steps < 100
    # Brute force: the same ranks unrolled step by step in DuckDB.
    head = KQ._LATEST_GRAPH_SQL + ",\n" + KQ.pagerank_steps_sql(steps)

    def change_sql(k):
        return (f" (SELECT max(abs(a.rank - b.rank)) FROM ranks{k} a"
                f" JOIN ranks{k - 1} b USING (title))")

    sql = head + "\nSELECT" + change_sql(steps) + "," + change_sql(steps - 1)
    last, before = duckdb_rows(sql, sf001)[1][0]
    assert last < 1e-6 <= before
    final = dict(duckdb_rows(head + f"\nSELECT title, rank FROM ranks{steps}", sf001)[1])
    got = {r.title: r.rank for r in result.collect()}
    assert set(final) == set(got)
    assert all(abs(final[t] - got[t]) < 1e-9 for t in final)


def test_watermarked_hours_never_exceed_full_counts(spark, sf001):
    full = {r.window_start: r.n_edits for r in S.stream_edits_per_hour(spark, sf001).collect()}
    marked = S.stream_edits_per_hour_watermarked(spark, sf001).collect()
    assert marked
    starts = [r.window_start for r in marked]
    assert len(starts) == len(set(starts))
    for r in marked:
        assert 0 < r.n_edits <= full[r.window_start]
        assert 0 < r.n_titles <= r.n_edits
