"""Golden cases on small inputs built here, covering the awkward rows real dumps hold."""

import datetime as dt
import math
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revgraph.functions import timestamps as TS
from revgraph.operators import counts, graph as G, pagerank as PR, revisions as RV
from revgraph.operators.approx import heavy_hitters
from revgraph.operators.resume import resume_runs
from revgraph.sources import state as ST

# A seven-record dump, made up for the test: numeric id order (9, 10), a repeated link (A), a
# self-link and out-of-order revisions (C), a dangling article (D), no
# in-links (E), a target-only title (X), both sides of midnight (C, E).
DUMP = [
    "REVISION 1 9 A 2007-01-05T10:00:00Z u1 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 10 A 2008-03-01T12:00:00Z u2 2\nCATEGORY\nIMAGE\nMAIN B C B",
    "REVISION 2 20 B 2007-06-01T08:30:00Z u1 1\nCATEGORY\nIMAGE\nMAIN C X",
    "REVISION 3 31 C 2008-01-01T00:00:00Z u3 3\nCATEGORY\nIMAGE\nMAIN A C",
    "REVISION 3 30 C 2007-02-01T09:00:00Z u1 1\nCATEGORY\nIMAGE\nMAIN A",
    "REVISION 4 40 D 2008-02-01T18:00:00Z u2 2\nCATEGORY\nIMAGE\nMAIN",
    "REVISION 5 50 E 2007-12-31T23:59:59Z u3 3\nCATEGORY\nIMAGE\nMAIN A D",
]

RANKS = {
    0: {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0, "E": 1.0},
    1: {"A": 1.0, "B": 0.575, "C": 1.425, "D": 0.575, "E": 0.15, "X": 0.575},
    2: {"A": 0.819375, "B": 0.575, "C": 1.425, "D": 0.21375, "E": 0.15, "X": 0.394375},
    3: {"A": 0.819375, "B": 0.498234375, "C": 1.348234375, "D": 0.21375, "E": 0.15,
        "X": 0.394375},
}


def raw(spark, records, dump_file="f1.txt"):
    rows = [(dump_file, i * 1000, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "dump_file string, byte_offset bigint, record string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def assert_ranks(df, expected):
    got = as_dict(df, "title", "rank")
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-12, (k, got[k], v)


def test_latest_and_earliest(spark):
    revs = RV.valid_revisions(raw(spark, DUMP))
    latest = {r.title: (r.rev_id, r.links, r.n_revisions)
              for r in RV.latest_revisions(revs, count_revisions=True).collect()}
    assert latest == {"A": (10, ["B", "C"], 2), "B": (20, ["C", "X"], 1), "C": (31, ["A", "C"], 2),
                      "D": (40, [], 1), "E": (50, ["A", "D"], 1)}
    earliest = as_dict(RV.earliest_revisions(revs), "title", "rev_id")
    assert earliest == {"A": 9, "B": 20, "C": 30, "D": 40, "E": 50}


def test_counts(spark):
    revs = RV.valid_revisions(raw(spark, DUMP))
    totals = {r.title: (r.n_tokens, r.n_links) for r in counts.outlink_totals(revs).collect()}
    assert totals == {"A": (6, 4), "B": (3, 2), "C": (5, 3), "D": (1, 0), "E": (3, 2)}
    assert as_dict(counts.revision_counts(revs), "title", "n_revisions") == {
        "A": 2, "B": 1, "C": 2, "D": 1, "E": 1}


@pytest.mark.parametrize("steps", [0, 1, 2, 3])
def test_pagerank_steps(spark, steps):
    latest = RV.latest_revisions(RV.valid_revisions(raw(spark, DUMP)))
    assert_ranks(PR.pagerank(latest, steps), RANKS[steps])


def test_date_bounds(spark):
    revs = RV.valid_revisions(raw(spark, DUMP))
    since = RV.filter_dates(revs, since="2008-01-01")
    assert sorted(r.rev_id for r in since.collect()) == [10, 31, 40]
    assert_ranks(PR.pagerank(RV.latest_revisions(since), 1),
                 {"A": 0.575, "B": 0.575, "C": 1.0, "D": 0.15})
    until = RV.filter_dates(revs, until=dt.date(2007, 12, 31))
    assert sorted(r.rev_id for r in until.collect()) == [9, 20, 30, 50]
    assert_ranks(PR.pagerank(RV.latest_revisions(until), 1),
                 {"A": 1.425, "B": 1.0, "C": 0.575, "D": 0.575, "E": 0.15, "X": 0.575})


def test_negative_steps_fail(spark):
    latest = RV.latest_revisions(RV.valid_revisions(raw(spark, DUMP)))
    with pytest.raises(ValueError):
        PR.pagerank(latest, -1)


def test_graph_profile(spark):
    latest = RV.latest_revisions(RV.valid_revisions(raw(spark, DUMP)), count_revisions=True)
    s = G.graph_summary(latest).first().asDict()
    assert s == {"revisions": 7, "articles": 5, "edges": 8, "vertices": 6, "dangling": 1,
                 "self_links": 1, "no_inlinks": 1}
    assert as_dict(G.target_only_titles(latest), "title", "n_sources") == {"X": 1}
    assert as_dict(G.articles_without_inlinks(latest), "title", "out_degree") == {"E": 2}


# Awkward records, made up for the test: ties on one id, extreme ids, a shifted timestamp, no
# timestamp, a doubled space, a comma in a title, and malformed blocks.
AWKWARD = [
    "REVISION 1 7 T 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 7 T 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN C",
    "REVISION 1 0 Zero 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 3000000000 Big 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 5 Two Words 2007-05-06T01:02:03Z u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 6 NoTime u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 8 Spaced 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B  C",
    "REVISION 1 9 Comma 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN Paris,_Texas",
    "\n\nREVISION 1 11 Lead 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 12 Short 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE",
    "REVISION 1 13\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 1x4 Bad 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B",
    "REVISION 1 15 Crlf 2007-01-01T00:00:00Z u 1\r\nCATEGORY\r\nIMAGE\r\nMAIN B",
    "REVISION 1 99999999999999999999 Huge 2007-01-01T00:00:00Z u 1\nCATEGORY\nIMAGE\nMAIN B",
]


def test_awkward_records(spark):
    df = raw(spark, AWKWARD)
    revs = RV.valid_revisions(df)
    by_title = {r.title: r for r in revs.collect()}
    assert as_dict(RV.latest_revisions(revs), "title", "links")["T"] == ["C"]
    assert as_dict(RV.earliest_revisions(revs), "title", "links")["T"] == ["B"]
    assert by_title["Zero"].rev_id == 0 and by_title["Big"].rev_id == 3000000000
    assert by_title["Two"].rev_date == dt.date(2007, 5, 6)
    assert by_title["NoTime"].rev_date is None and by_title["NoTime"].ts_raw is None
    assert by_title["Spaced"].links == ["B", "C"] and by_title["Spaced"].n_tokens == 4
    assert by_title["Comma"].links == ["Paris,_Texas"]
    assert "Lead" in by_title
    reasons = as_dict(RV.malformed_records(df), "byte_offset", "reason")
    assert reasons == {9000: "short_record", 10000: "short_header", 11000: "bad_rev_id",
                       12000: "carriage_return", 13000: "bad_rev_id"}
    conflicts = RV.conflicting_revisions(revs).collect()
    assert [(r.title, r.rev_id, r.n_records, r.n_variants) for r in conflicts] == [("T", 7, 2, 2)]


def test_repeated_reads_count_once(spark):
    df = raw(spark, DUMP)
    doubled = df.unionByName(df)
    latest = RV.latest_revisions(RV.valid_revisions(doubled), count_revisions=True)
    assert as_dict(latest, "title", "n_revisions") == {"A": 2, "B": 1, "C": 2, "D": 1, "E": 1}
    summary = RV.dump_file_summary(doubled).first()
    assert (summary.n_rows, summary.n_records, summary.n_repeated) == (14, 7, 7)


def test_state_lines_round_trip(spark):
    # Made-up state lines in each form, plus broken ones.
    lines = ["A\t1.0 [B,C]", "D\t0.575 []", "X\t0.575 ", "A\t1.0 [B,C]", "", "Y 0.5 ",
             "Z\tabc ", "W\t0.5 [a] tail"]
    df = spark.createDataFrame([("r", 1, x) for x in lines], "run_id string, iteration int, line string")
    rows = {r.title: (r.rank, r.links) for r in ST.read_state_lines(df).collect()}
    assert rows == {"A": (1.0, ["B", "C"]), "D": (0.575, []), "X": (0.575, None)}
    assert ST.invalid_state_lines(df).count() == 4
    out = ST.read_state_lines(df).select(
        "title", ST.state_line(F.col("title"), F.col("rank"), F.col("links")).alias("line"))
    assert as_dict(out, "title", "line") == {"A": "A\t1.0 [B,C]", "D": "D\t0.575 []", "X": "X\t0.575 "}


def test_shortest_decimal(spark):
    vals = [1.0, 0.575, 0.1 + 0.2, 1e-7, 12345678.0, 0.15000000000000002]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    texts = [r.t for r in df.select(ST.shortest_decimal("x").alias("t")).collect()]
    assert texts == ["1.0", "0.575", "0.30000000000000004", "0.0000001", "12345678.0",
                     "0.15000000000000002"]
    assert [float(t) for t in texts] == vals


def test_word_splitting(spark):
    lines = ["a b a", "A  b ", "", "   ", " a,"]
    df = spark.createDataFrame([(x,) for x in lines], "line_text string")
    assert as_dict(counts.word_counts(df), "word", "n") == {"a": 2, "b": 2, "A": 1, "a,": 1, "": 3}
    docs = spark.createDataFrame([("\n".join(lines),), (None,)], "text string")
    assert as_dict(counts.text_word_counts(docs), "word", "n") == {
        "a": 2, "b": 2, "A": 1, "a,": 1, "": 3}


TIMES = [
    ("2008-03-01T13:00:00+01:00", 1204372800000, "2008-03-01T12:00:00Z"),
    ("2008-03-01T12:00:00Z", 1204372800000, "2008-03-01T12:00:00Z"),
    ("2008-03-01T00:30:00+01:00", 1204327800000, "2008-02-29T23:30:00Z"),
    ("1969-12-31T23:59:59Z", -1000, "1969-12-31T23:59:59Z"),
    ("2008-02-30T00:00:00Z", None, None),
    ("2008-03-01T12:00:00.5Z", None, None),
    ("2008-03-01T12:00:00Zjunk", None, None),
    ("2008-03-01", None, None),
    ("2008-03-01 12:00:00Z", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_timestamps_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "ts_raw string")
        out = df.select(TS.epoch_millis(F.col("ts_raw")).alias("ms"))
        out = out.select("ms", TS.iso_utc_from_millis(F.col("ms")).alias("iso")).collect()
        assert [(r.ms, r.iso) for r in out] == [(m, i) for _, m, i in TIMES]
        ms = spark.createDataFrame([(1204372800999,), (-1,)], "m long")
        assert [r.t for r in ms.select(TS.iso_utc_from_millis(F.col("m")).alias("t")).collect()] == [
            "2008-03-01T12:00:00Z", "1969-12-31T23:59:59Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_resume_equals_unbroken_run(spark):
    latest = RV.latest_revisions(RV.valid_revisions(raw(spark, DUMP)))
    saved = {}

    def snapshot(i, state):
        saved[i] = state
        return state

    PR.pagerank(latest, 4, snapshot=snapshot)
    full = PR.pagerank(latest, 10)
    states = [saved[3].withColumn("run_id", F.lit("a")).withColumn("iteration", F.lit(3)),
              saved[1].withColumn("run_id", F.lit("b")).withColumn("iteration", F.lit(1))]
    resumed = resume_runs(states[0].unionByName(states[1]), 10)
    expected = as_dict(full, "title", "rank")
    for run in ("a", "b"):
        got = as_dict(resumed.where(F.col("run_id") == run), "title", "rank")
        assert set(got) == set(expected)
        assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)


def test_heavy_hitters_bounds(spark):
    # Zipf-like words: word i occurs 2000 // (i + 1) times.
    rows = [(f"w{i}",) for i in range(400) for _ in range(2000 // (i + 1))]
    words = spark.createDataFrame(rows, "word string").repartition(5)
    total = len(rows)
    exact = {}
    for (w,) in rows:
        exact[w] = exact.get(w, 0) + 1
    hits = {r.item: r.n_est for r in heavy_hitters(words, "word", 0.01).collect()}
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in hits
        if n < 0.008 * total:
            assert w not in hits
    for w, n in hits.items():
        assert 0 <= exact[w] - n <= 0.002 * total


def test_ranks_floor(spark, sf001):
    from revgraph.plans.rank_queries import pagerank_latest

    low = pagerank_latest(spark, sf001, 3).agg(F.min("rank")).first()[0]
    assert low >= 0.15 - 1e-12 and not math.isnan(low)


@pytest.mark.parametrize("chunk", [1, 2])
def test_chunked_sources_give_same_ranks(spark, chunk):
    latest = RV.latest_revisions(RV.valid_revisions(raw(spark, DUMP)))
    ranks, _ = PR.run_pagerank(PR.initial_state(latest), 3, chunk=chunk)
    assert_ranks(ranks, RANKS[3])


def brute_force_ranks(adjacency, steps):
    """Plain-Python PageRank over ``{title: [links]}`` by the same rule."""
    ranks = {t: 1.0 for t in adjacency}
    for _ in range(steps):
        total = {t: 0.0 for t in ranks}
        for src, links in adjacency.items():
            for dst in links:
                total[dst] = total.get(dst, 0.0) + ranks[src] / len(links)
        ranks = {t: 0.15 + 0.85 * s for t, s in total.items()}
    return ranks


@settings(max_examples=8, deadline=None)
@given(
    graph=st.dictionaries(
        st.sampled_from(list("ABCDEFGH")),
        st.lists(st.sampled_from(list("ABCDEFGHXY")), unique=True, max_size=6),
        min_size=1,
    ),
    steps=st.integers(min_value=0, max_value=4),
)
def test_pagerank_matches_brute_force(spark, graph, steps):
    rows = [(t, links) for t, links in graph.items()]
    adjacency = spark.createDataFrame(rows, "title string, links array<string>")
    expected = brute_force_ranks(graph, steps)
    got = as_dict(PR.pagerank(adjacency, steps), "title", "rank")
    assert set(got) == set(expected)
    assert all(abs(got[t] - expected[t]) < 1e-12 for t in expected)
    assert all(r >= 0.15 - 1e-12 for r in got.values()) or steps == 0


def python_words(line):
    """The word-splitting rule in plain Python."""
    if line and set(line) == {" "}:
        return []
    return line.rstrip(" ").split(" ")


@settings(max_examples=5, deadline=None)
@given(lines=st.lists(st.text(alphabet="ab \t,", max_size=12), min_size=1, max_size=40))
def test_word_counts_match_plain_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line_text string")
    expected = {}
    for line in lines:
        for w in python_words(line):
            expected[w] = expected.get(w, 0) + 1
    assert as_dict(counts.word_counts(df), "word", "n") == expected


def test_state_text_round_trip(spark, sf001):
    from revgraph.plans.state_queries import snapshot_lines

    rows = ST.read_state_lines(snapshot_lines(spark, sf001))
    out = tempfile.mkdtemp(prefix="state-text-") + "/text"
    ST.write_state_text(rows, out)
    back = ST.read_state_text(spark, out)

    def keyed(df):
        return {(r.run_id, r.iteration, r.title): (r.rank, sorted(r.links) if r.links is not None else None)
                for r in df.collect()}

    original, again = keyed(rows), keyed(back)
    # Titles holding a comma split when read back; every other row returns as it was.
    plain = {k: v for k, v in original.items() if not (v[1] and any("," in x for x in v[1]))}
    assert plain and all(again[k] == v for k, v in plain.items())


def test_rank_job_outputs(spark, sf001):
    from revgraph.plans.rank_queries import rank_job
    from revgraph.plans.revision_queries import raw_records

    raw = raw_records(spark, sf001)
    out = tempfile.mkdtemp(prefix="rank-job-")
    ranks = rank_job(raw, out, 3)
    states = sorted(int(x) for x in os.listdir(f"{out}/state"))
    assert states == [0, 1, 2]
    lines = [r.value for r in spark.read.text(f"{out}/ranks").collect()]
    assert len(lines) == ranks.count()
    titles = [x.split("\t")[0] for x in lines]
    assert titles == sorted(titles, key=lambda t: t.encode("utf-8"))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == RV.malformed_records(raw).count() > 0
    with pytest.raises(ValueError):
        rank_job(raw, out, -1)


def test_ingest_rerun_leaves_each_record_once(spark, sf001):
    from revgraph.plans.revision_queries import raw_records, revision_ingest

    raw = raw_records(spark, sf001)
    out = tempfile.mkdtemp(prefix="ingest-")
    first = revision_ingest(spark, raw, out).count()
    second = revision_ingest(spark, raw, out).count()
    assert first == second == RV.valid_revisions(raw).count()
