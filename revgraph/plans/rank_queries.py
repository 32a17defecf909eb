"""PageRank jobs over the revision dump.

The ranked graph is one revision per article (its latest unless stated),
with repeated links removed.  Functions take ``(spark, base)`` with
``base`` the folder holding ``rev_records.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import history as HI
from revgraph.operators import pagerank as PR
from revgraph.operators import revisions as RV
from revgraph.operators.graph import top_by
from revgraph.plans import revision_queries as RQ
from revgraph.plans.revision_queries import AS_OF_DAY, raw_records, revisions
from revgraph.session import run_folder
from revgraph.sources.sinks import write_pairs, write_ranks, write_table
from revgraph.sources.state import write_state

RANK_STEPS = 10
DATED_STEPS = 5
DATED_SINCE = "2006-01-01"
BETWEEN_SINCE = "2003-01-01"
BETWEEN_UNTIL = "2005-12-31"


def _latest_graph(spark: SparkSession, base: str) -> DataFrame:
    return RV.latest_revisions(revisions(spark, base))


def pagerank_latest(spark: SparkSession, base: str, iterations: int = RANK_STEPS) -> DataFrame:
    """Ranks of every vertex after ``iterations`` steps over latest revisions."""
    return PR.pagerank(_latest_graph(spark, base), iterations)


def rank_job(
    raw: DataFrame,
    out: str,
    iterations: int = RANK_STEPS,
    since: str | None = None,
    until: str | None = None,
    pick: str = "latest",
    snapshots: bool = True,
) -> DataFrame:
    """The whole ranking job: raw records in, ranks out.

    Parses the dump once (``out/staged``), quarantines malformed records
    with a reason (``out/quarantine``), filters
    revisions by date before picking one per title, saves the state after
    every step before the last (``out/state/<i>``, Parquet), and writes the
    final ranks as ``title<TAB>rank`` text sorted by title (``out/ranks``).
    A negative step count is an error.
    """
    if iterations < 0:
        raise ValueError(f"iterations must be >= 0, got {iterations}")
    staged = RV.stage_records(raw, f"{out}/staged")
    RV.staged_quarantine(staged).write.mode("overwrite").parquet(f"{out}/quarantine")
    revs = RV.filter_dates(RV.staged_revisions(staged), since=since, until=until)
    graph = RV.pick_revisions(revs, pick)

    def snapshot(i: int, state: DataFrame) -> DataFrame:
        return write_state(state, out, i)

    ranks = PR.pagerank(graph, iterations, snapshot=snapshot if snapshots else None)
    ranks = write_table(ranks, f"{out}/final")
    write_ranks(ranks, f"{out}/ranks", sort=True)
    return ranks


def rank_latest_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw records in, PageRank of each article's latest revision after 10 steps out."""
    return rank_job(raw_records(spark, base), run_folder(spark, "rank-latest"), RANK_STEPS)


def rank_dated_job(spark: SparkSession, base: str) -> DataFrame:
    """Revisions dated on or after a day, earliest one per article, 5 steps, ``(title,rank)`` lines."""
    out = run_folder(spark, "rank-dated")
    ranks = rank_job(
        raw_records(spark, base), out, DATED_STEPS, since=DATED_SINCE, pick="earliest",
        snapshots=False,
    )
    write_pairs(ranks, "title", "rank", f"{out}/pairs")
    return ranks


def top_ranked_articles(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked titles after 10 steps, ties by title."""
    return top_by(pagerank_latest(spark, base), "rank", "title", k)


def pagerank_between(
    spark: SparkSession, base: str, since: str = BETWEEN_SINCE, until: str = BETWEEN_UNTIL
) -> DataFrame:
    """Ranks over each article's latest revision inside a date range, filtered before picking."""
    revs = RV.filter_dates(revisions(spark, base), since=since, until=until)
    return PR.pagerank(RV.latest_revisions(revs), DATED_STEPS)


def pagerank_as_of(spark: SparkSession, base: str, day: str = AS_OF_DAY) -> DataFrame:
    """Ranks of the wiki as it stood on ``day``: latest revision on or before it, 10 steps."""
    revs = RV.filter_dates(revisions(spark, base), until=day)
    return PR.pagerank(RV.latest_revisions(revs), RANK_STEPS)


def pagerank_earliest(spark: SparkSession, base: str) -> DataFrame:
    """Ranks over each article's earliest revision, 5 steps."""
    return PR.pagerank(RV.earliest_revisions(revisions(spark, base)), DATED_STEPS)


def pagerank_to_tolerance(spark: SparkSession, base: str) -> DataFrame:
    """Ranks over latest revisions, stepped until no rank moves by 1e-6 (at most 100 steps)."""
    return PR.pagerank_to_tolerance(_latest_graph(spark, base), 1e-6, 100)


def rank_shift_between_dates(spark: SparkSession, base: str, day: str = AS_OF_DAY) -> DataFrame:
    """Each title's rank as of ``day`` against its rank today, and the change."""
    before = pagerank_as_of(spark, base, day).withColumnRenamed("rank", "rank_before")
    after = pagerank_latest(spark, base).withColumnRenamed("rank", "rank_after")
    return before.join(after, "title", "full").select(
        "title",
        "rank_before",
        "rank_after",
        (F.col("rank_after") - F.col("rank_before")).alias("delta"),
    )


def link_credit(raw: DataFrame, out: str) -> DataFrame:
    """Who added today's links to each title and how much rank they bring it, as the table ``out/credit``.

    ``out/periods`` and ``out/ranks`` hold what it is made from; malformed
    records go to ``out/quarantine``.
    """
    staged = RV.stage_records(raw, f"{out}/staged", "title", "rev_id", "ts_raw", "links", "editor")
    write_table(RV.staged_quarantine(staged), f"{out}/quarantine")
    revs = RV.staged_revisions(staged)
    periods = write_table(HI.link_periods(revs), f"{out}/periods")
    ranks = write_table(PR.pagerank(RV.latest_revisions(revs), RANK_STEPS), f"{out}/ranks")
    return write_table(HI.link_credit(periods, revs, ranks), f"{out}/credit")


def link_credit_job(spark: SparkSession, base: str) -> DataFrame:
    return link_credit(raw_records(spark, base), run_folder(spark, "link-credit"))


def approx_rank_quantiles(
    spark: SparkSession, base: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate rank quantiles after 10 steps (one mergeable sketch per partition)."""
    ranks = pagerank_latest(spark, base)
    est = ranks.agg(F.percentile_approx("rank", list(qs), 10000).alias("est"))
    return est.select(
        F.posexplode("est").alias("i", "rank_est"),
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "rank_est",
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): PageRank unrolled into one CTE per step over the
# graph CTE ``graph(title, link_set)``; the tests compare the rank queries
# with it.

def pagerank_steps_sql(steps: int) -> str:
    """CTEs ``edges``, ``ranks0`` .. ``ranks<steps>`` over ``graph(title, link_set)``."""
    parts = [
        "edges AS (SELECT title AS src, unnest(link_set) AS dst,"
        " CAST(len(link_set) AS DOUBLE) AS d FROM graph)",
        "ranks0 AS (SELECT title, CAST(1.0 AS DOUBLE) AS rank FROM graph)",
    ]
    for i in range(1, steps + 1):
        parts.append(
            f"ranks{i} AS (SELECT v.title, 0.15 + 0.85 * coalesce(s.total, 0) AS rank"
            f" FROM (SELECT title FROM ranks{i - 1} UNION SELECT dst FROM edges) v"
            f" LEFT JOIN (SELECT e.dst AS title, sum(r.rank / e.d) AS total"
            f" FROM edges e JOIN ranks{i - 1} r ON r.title = e.src GROUP BY e.dst) s"
            f" USING (title))"
        )
    return ",\n".join(parts)


_LATEST_GRAPH_SQL = (
    "WITH" + RQ.REVISIONS_CTE_SQL + "," + RQ.LATEST_CTE_SQL
    + ",\ngraph AS (SELECT title, link_set FROM latest)"
)

PAGERANK_LATEST_SQL = (
    _LATEST_GRAPH_SQL + ",\n" + pagerank_steps_sql(RANK_STEPS) + f"\nSELECT title, rank FROM ranks{RANK_STEPS}"
)

TOP_RANKED_ARTICLES_SQL = (
    _LATEST_GRAPH_SQL + ",\n" + pagerank_steps_sql(RANK_STEPS)
    + "\nSELECT CAST(row_number() OVER (ORDER BY rank DESC, title ASC) AS INTEGER) AS pos, title, rank"
    + f" FROM ranks{RANK_STEPS} ORDER BY rank DESC, title ASC LIMIT 100"
)

PAGERANK_EARLIEST_SQL = (
    "WITH" + RQ.REVISIONS_CTE_SQL + "," + RQ.EARLIEST_CTE_SQL
    + ",\ngraph AS (SELECT title, link_set FROM earliest),\n"
    + pagerank_steps_sql(DATED_STEPS) + f"\nSELECT title, rank FROM ranks{DATED_STEPS}"
)


def _dated_graph_sql(where: str, order: str) -> str:
    return (
        "WITH" + RQ.REVISIONS_CTE_SQL + f""",
dated AS (SELECT * FROM revisions WHERE {where}),
graph AS (
  SELECT title, link_set FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY {order}) AS rn FROM dated)
  WHERE rn = 1
)"""
    )


_LATEST_ORDER = "rev_id DESC, link_set DESC, ts_raw DESC NULLS LAST"
_EARLIEST_ORDER = "rev_id ASC, link_set ASC, ts_raw ASC NULLS FIRST"

PAGERANK_BETWEEN_SQL = (
    _dated_graph_sql(
        f"rev_date >= DATE '{BETWEEN_SINCE}' AND rev_date <= DATE '{BETWEEN_UNTIL}'", _LATEST_ORDER
    )
    + ",\n" + pagerank_steps_sql(DATED_STEPS) + f"\nSELECT title, rank FROM ranks{DATED_STEPS}"
)

PAGERANK_AS_OF_SQL = (
    _dated_graph_sql(f"rev_date <= DATE '{AS_OF_DAY}'", _LATEST_ORDER)
    + ",\n" + pagerank_steps_sql(RANK_STEPS) + f"\nSELECT title, rank FROM ranks{RANK_STEPS}"
)

RANK_DATED_SQL = (
    _dated_graph_sql(f"rev_date >= DATE '{DATED_SINCE}'", _EARLIEST_ORDER)
    + ",\n" + pagerank_steps_sql(DATED_STEPS) + f"\nSELECT title, rank FROM ranks{DATED_STEPS}"
)

RANK_SHIFT_SQL = (
    "SELECT title, b.rank AS rank_before, a.rank AS rank_after, a.rank - b.rank AS delta\n"
    "FROM (" + PAGERANK_AS_OF_SQL + ") b\nFULL OUTER JOIN (" + PAGERANK_LATEST_SQL + ") a USING (title)"
)

LINK_CREDIT_SQL = (
    "WITH" + RQ.REVISIONS_CTE_SQL + r""",
edited AS (
  SELECT r.title, r.rev_id, r.link_set, r.ts_raw, CASE WHEN len(c.h) >= 6 THEN c.h[-2] END AS editor
  FROM revisions r JOIN checked c USING (dump_file, byte_offset)
),
chosen AS (
  SELECT * FROM edited
  QUALIFY row_number() OVER (PARTITION BY title, rev_id
            ORDER BY link_set DESC, ts_raw DESC NULLS LAST, editor DESC NULLS LAST) = 1
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY rev_id DESC) AS age FROM chosen),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY title, link ORDER BY age) AS place
  FROM (SELECT title, age, editor, unnest(link_set) AS link FROM numbered)
),
today AS (
  SELECT title, link, arg_max(coalesce('=' || editor, ''), age) AS editor FROM listed WHERE age = place GROUP BY ALL
),
passed AS (
  SELECT t.link, t.editor, k.rank / count(*) OVER (PARTITION BY t.title) AS passed
  FROM today t JOIN (""" + PAGERANK_LATEST_SQL + r""") k USING (title)
)
SELECT CASE WHEN editor <> '' THEN editor[2:] END AS user_name, link, count(*) AS n_articles,
       sum(passed) AS rank_passed, sum(passed) / sum(sum(passed)) OVER (PARTITION BY link) AS share
FROM passed GROUP BY editor, link"""
)
