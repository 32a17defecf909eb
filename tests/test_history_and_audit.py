"""Link periods, audited steps and refreshed ranks on small graphs made up for the test."""

import random
import re

import pytest

from revgraph.operators import audit as AU
from revgraph.operators import history as HI
from revgraph.operators import refresh as RF
from revgraph.sources.sinks import write_table


def test_link_periods_close_and_open_again(spark):
    rows = [("A", 3, ["x"]), ("A", 1, ["x", "y", "x"]), ("A", 2, ["y"]), ("A", 2, ["a"]), ("A", 9, ["x", "z"]), ("B", 5, [])]
    revisions = spark.createDataFrame(rows, "title string, rev_id long, links array<string>")
    found = {tuple(r) for r in HI.link_periods(revisions).collect()}
    assert found == {
        ("A", "x", 1, 2, 1), ("A", "y", 1, 3, 2), ("A", "x", 3, None, 2), ("A", "z", 9, None, 1),
    }


@pytest.mark.parametrize("block", [2, 3, 7, 1000])
def test_link_periods_of_histories_in_blocks(spark, block):
    rnd = random.Random(block)
    history = {t: {rev: rnd.sample("uvwxyz", rnd.randrange(5)) for rev in rnd.sample(range(100), n)} for t, n in [("A", 21), ("B", 6), ("C", 1)]}
    expected = set()
    for title, revs in history.items():
        order = sorted(revs)
        for link in "uvwxyz":
            start = None
            for at, rev in enumerate([*order, None]):
                there = rev is not None and link in revs[rev]
                if there and start is None:
                    start = at
                elif not there and start is not None:
                    expected.add((title, link, order[start], rev, at - start))
                    start = None
    rows = [(title, rev, links) for title, revs in history.items() for rev, links in revs.items()]
    revisions = spark.createDataFrame(rows, "title string, rev_id long, links array<string>")
    periods = HI.link_periods(revisions, block)
    assert {tuple(r) for r in periods.collect()} == expected
    # Link sets are never joined with each other.
    plan = periods._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan


def test_undone_revisions_restore_the_latest_equal_links(spark):
    rows = [("A", 1, ["x", "y"]), ("A", 2, []), ("A", 3, []), ("A", 4, ["y", "x", "x"]), ("A", 5, ["x", "y"]),
            ("A", 6, ["z"]), ("A", 7, []), ("A", 8, ["x", "y"]), ("B", 9, ["x", "y"]), ("B", 10, ["x"]), ("B", 10, ["a"])]
    revisions = spark.createDataFrame(rows, "title string, rev_id long, links array<string>")
    found = {tuple(r) for r in HI.undone_revisions(revisions).collect()}
    assert found == {("A", 4, 1, 2), ("A", 7, 3, 3), ("A", 8, 5, 2)}


def undone(rows):
    """The expected rows, from ``title, rev_id, links`` with each id once."""
    found, seen = set(), {}
    for title, rev_id, links in sorted(rows, key=lambda row: row[:2]):
        earlier = seen.setdefault(title, [])
        same = [at for at, (_, other) in enumerate(earlier) if other == set(links)]
        if same and same[-1] < len(earlier) - 1:
            found.add((title, rev_id, earlier[same[-1]][0], len(earlier) - 1 - same[-1]))
        earlier.append((rev_id, set(links)))
    return found


def test_undone_revisions_of_a_history_that_many_tasks_share(spark):
    rnd = random.Random(4)
    rows, links = [], []
    for rev_id in range(600):
        # Mostly edits that leave the links alone.
        links = rnd.choice([[], ["x"], ["x", "y"]]) if rnd.random() < 0.2 else links
        rows.append(("A" if rnd.random() < 0.9 else "B", rev_id, links))
    revisions = spark.createDataFrame(rows + rows[::7], "title string, rev_id long, links array<string>")
    assert {tuple(r) for r in HI.undone_revisions(revisions).collect()} == undone(rows)


def test_revisions_without_a_title_or_a_link_list_restore_nothing(spark):
    rows = [("A", 1, None), ("A", 2, ["x"]), ("A", 3, None), (None, 1, ["x"]), (None, 2, []), (None, 3, ["x"]),
            ("B", 1, ["x"]), ("B", 2, []), ("B", 3, ["x"])]
    revisions = spark.createDataFrame(rows, "title string, rev_id long, links array<string>")
    assert [tuple(r) for r in HI.undone_revisions(revisions).collect()] == [("B", 3, 1, 1)]


def test_undone_revisions_are_found_without_a_join_of_revisions(spark):
    revisions = spark.createDataFrame([("A", 1, ["x"]), ("A", 2, [])], "title string, rev_id long, links array<string>")
    plan = HI.undone_revisions(revisions)._jdf.queryExecution().optimizedPlan().toString()
    # The one join raises the numbers of a history that lies in several ranges.
    assert len(re.findall(r"\bJoin\b", plan)) == 1
    assert "array<string>" not in plan and "links#" not in plan


def test_credit_goes_to_who_added_the_link_last(spark):
    rows = [("A", 1, ["x"], "ann"), ("A", 2, [], "bob"), ("A", 3, ["x"], "bob"), ("A", 4, ["x", "y"], None), ("B", 5, ["x"], "ann")]
    rows = [(title, rev, None, links, editor) for title, rev, links, editor in rows]
    revisions = spark.createDataFrame(rows, "title string, rev_id long, ts_raw string, links array<string>, editor string")
    ranks = spark.createDataFrame([("A", 2.0), ("B", 3.0), ("x", 9.0)], "title string, rank double")
    found = {tuple(r) for r in HI.link_credit(HI.link_periods(revisions), revisions, ranks).collect()}
    assert found == {("bob", "x", 1, 1.0, 0.25), ("ann", "x", 1, 3.0, 0.75), (None, "y", 1, 1.0, 1.0)}


def test_editors_are_named_without_moving_links(spark):
    rows = [("A", 1, "t", ["x"], "ann"), ("A", 1, "t", ["x"], "ann"), ("A", 2, "t", ["a"], "zoe"), ("A", 2, "t", ["x"], "bob"),
            ("A", 3, "t", ["z"], None), ("A", 3, "t", ["y"], "bob"), ("B", 1, "t", [], None)]
    revisions = spark.createDataFrame(rows, "title string, rev_id long, ts_raw string, links array<string>, editor string")
    found = {tuple(r) for r in HI.revision_editors(revisions).collect()}
    assert found == {("A", 1, "ann"), ("A", 2, "bob"), ("A", 3, None), ("B", 1, None)}


def test_changes_of_short_histories_are_not_shuffled_again(spark):
    revisions = spark.createDataFrame([("A", 1, ["x"]), ("A", 2, [])], "title string, rev_id long, links array<string>")
    plan = HI.link_periods(revisions)._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"windowspecdefinition\(title#\d+, (?:block#\d+, )?link#\d+", plan)
    exchanges = re.findall(r"Exchange hashpartitioning\(title#\d+, link#\d+", plan)
    # The one exchange is that of histories in several blocks.
    assert len(exchanges) == 1 and any("block#" in window for window in windows)


STATE = "run_id string, iteration int, title string, rank double, links array<string>"
FAULTLESS = [
    ("r", 0, "A", 1.0, ["B", "B", "X"]), ("r", 0, "B", 1.0, []),
    ("r", 1, "A", 0.15, ["B", "B", "X"]), ("r", 1, "B", 0.15 + 0.85 * 2 / 3, []), ("r", 1, "X", 0.15 + 0.85 / 3, None),
    ("r", 5, "A", 7.0, []),
]


def test_a_faultless_run_has_no_faults(spark):
    assert AU.step_faults(spark.createDataFrame(FAULTLESS, STATE)).collect() == []


def test_planted_faults_are_found(spark):
    rows = [r for r in FAULTLESS if r[1:3] != (1, "X")] + [("r", 1, "new", 0.15, None)]
    rows = [(*r[:3], 0.2, r[4]) if r[1:3] == (1, "A") else r for r in rows]
    found = {(r.iteration, r.title, r.expected is None, r.saved) for r in AU.step_faults(spark.createDataFrame(rows, STATE)).collect()}
    assert found == {(1, "A", False, 0.2), (1, "X", False, None), (1, "new", True, 0.15)}


def plain_ranks(graph):
    ranks = dict.fromkeys({*graph, *(v for links in graph.values() for v in links)}, 1.0)
    for _ in range(300):
        sums = dict.fromkeys(ranks, 0.15)
        for title, links in graph.items():
            for link in links:
                sums[link] += 0.85 * ranks[title] / len(links)
        ranks = sums
    return ranks


def test_refreshed_ranks_equal_new_ones(spark, tmp_path):
    before = {"A": ["A", "B"], "B": ["C"], "C": ["A"], "D": ["gone"], "E": []}
    after = {"A": ["A", "B"], "B": ["A", "new"], "C": ["A"], "D": [], "E": ["B"], "F": ["E"]}
    old, new = (spark.createDataFrame(list(g.items()), "title string, links array<string>") for g in (before, after))
    saved = write_table(RF.settled_ranks(old, 1e-6), str(tmp_path / "ranks"))
    for ranks, graph in ((saved, before), (RF.refreshed_ranks(saved, old, new, 1e-6), after)):
        assert {r.title: r["rank"] for r in ranks.collect()} == pytest.approx(plain_ranks(graph), rel=1e-6)
