"""Jobs over the revision feed (``rev_feed``) and its merge with the dump.

Functions take ``(spark, base)`` with ``base`` the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import feed as FD
from revgraph.operators import pagerank as PR
from revgraph.operators import refresh as RF
from revgraph.operators import revisions as RV
from revgraph.plans import revision_queries as RQ
from revgraph.plans.rank_queries import pagerank_steps_sql
from revgraph.plans.revision_queries import INSTANT_CTE_SQL, revisions
from revgraph.session import run_folder
from revgraph.sources.sinks import write_table
from revgraph.sources.tables import load_table

FEED_RANK_STEPS = 10
# The largest share of itself by which a refreshed rank may be off.
RANK_ERROR = 5e-5


def rev_feed(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "rev_feed")


def timestamp_normalize(feed: DataFrame, out: str) -> DataFrame:
    """Put feed times on one UTC timeline, flag bad ones and quarantine them under ``out``."""
    normalized = FD.normalize_timestamps(FD.distinct_events(feed.select("event_id", "ts_raw"))).select(
        "event_id", "ts_raw", "epoch_ms", "ts_valid"
    )
    table = write_table(normalized, f"{out}/normalized")
    table.where(~F.col("ts_valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return table.select("event_id", "epoch_ms", "ts_valid")


def timestamp_normalize_job(spark: SparkSession, base: str) -> DataFrame:
    return timestamp_normalize(rev_feed(spark, base), run_folder(spark, "timestamp-normalize"))


def export_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Receive times as UTC ISO 8601 text in whole seconds."""
    events = FD.distinct_events(rev_feed(spark, base).select("event_id", "received_ms"))
    return FD.export_timestamps(events, "received_ms")


def feed_lateness(spark: SparkSession, base: str) -> DataFrame:
    """How late each feed event arrived after it happened; over an hour counts as late."""
    return FD.lateness(rev_feed(spark, base))


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed events that were redelivered, lack a link list, or carry an unusable time."""
    return FD.quarantine_report(rev_feed(spark, base))


def current_revisions(spark: SparkSession, base: str) -> DataFrame:
    """The current-revision table: latest dump revisions with the feed merged in."""
    seed = FD.dump_seed(RV.latest_revisions(revisions(spark, base)))
    return FD.upsert_current(seed, FD.feed_revisions(rev_feed(spark, base)))


def feed_upsert(latest: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Seed the current-revision table from the dump's ``latest`` revisions, then upsert the feed into it.

    The seed is written to ``out/current/0``; the merge reads it back and
    writes the new version to ``out/current/1``, so a re-run after a stop
    reproduces the same table.
    """
    seed = write_table(FD.dump_seed(latest), f"{out}/current/0")
    merged = write_table(FD.upsert_current(seed, FD.feed_revisions(feed)), f"{out}/current/1")
    return merged.select("title", "rev_id", "links", "source")


def feed_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    latest = RV.latest_revisions(revisions(spark, base))
    return feed_upsert(latest, rev_feed(spark, base), run_folder(spark, "feed-upsert"))


def feed_graph_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank over the current-revision table after the feed merge, 10 steps."""
    return PR.pagerank(current_revisions(spark, base), FEED_RANK_STEPS)


def rank_refresh(latest: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Each title's rank before and after the feed's edits, with the saved ranks brought up to date.

    ``out/ranks/0`` holds the settled ranks of the ``latest`` dump revisions and
    ``out/ranks/1`` those after the edits, both with what the next refresh
    needs; ``out/current`` holds the revisions before and after.
    """
    feed_upsert(latest, feed, out)
    before, after = (latest.sparkSession.read.parquet(f"{out}/current/{k}").select("title", "links") for k in (0, 1))
    old = write_table(RF.settled_ranks(before, RANK_ERROR), f"{out}/ranks/0")
    new = write_table(RF.refreshed_ranks(old, before, after, RANK_ERROR), f"{out}/ranks/1")
    return old.select("title", F.col("rank").alias("rank_before")).join(
        new.select("title", F.col("rank").alias("rank_after")), "title", "full"
    )


def rank_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    latest = RV.latest_revisions(revisions(spark, base))
    return rank_refresh(latest, rev_feed(spark, base), run_folder(spark, "rank-refresh"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB); the tests compare each query with its statement.

_EVENTS_CTE_SQL = r"""
events AS (SELECT * FROM rev_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
instant_input AS (SELECT * FROM events),""" + INSTANT_CTE_SQL

TIMESTAMP_NORMALIZE_SQL = (
    "WITH" + _EVENTS_CTE_SQL + "\nSELECT event_id, epoch_ms, ok AS ts_valid FROM instants"
)

FEED_LATENESS_SQL = (
    "WITH" + _EVENTS_CTE_SQL
    + "\nSELECT event_id, title, received_ms - epoch_ms AS lateness_ms,"
    + " received_ms - epoch_ms > 3600000 AS late FROM instants WHERE ok"
)

FEED_QUARANTINE_SQL = (
    r"""WITH instant_input AS (SELECT * FROM rev_feed),""" + INSTANT_CTE_SQL + r"""
SELECT event_id, count(*) AS n_copies, bool_or(links IS NULL) AS null_links, bool_or(NOT ok) AS bad_ts
FROM instants GROUP BY event_id
HAVING count(*) > 1 OR bool_or(links IS NULL) OR bool_or(NOT ok)"""
)

EXPORT_TIMESTAMPS_SQL = r"""
SELECT event_id, received_ms,
       strftime(make_timestamp(CAST(floor(received_ms / 1000) AS BIGINT) * 1000000),
                '%Y-%m-%dT%H:%M:%SZ') AS ts_iso
FROM rev_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1"""

_CURRENT_CTE_SQL = (
    RQ.REVISIONS_CTE_SQL + "," + RQ.LATEST_CTE_SQL + r""",
events AS (SELECT * FROM rev_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
candidates AS (
  SELECT title, rev_id, link_set AS links, 'dump' AS source, 0 AS priority,
         CAST(NULL AS BIGINT) AS received_ms, CAST(NULL AS BIGINT) AS event_id
  FROM latest
  UNION ALL
  SELECT title, rev_id, list_sort(list_distinct(list_filter(links, lambda x: x <> ''))),
         'feed', 1, received_ms, event_id
  FROM events WHERE links IS NOT NULL
),
current AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC, priority DESC,
                             received_ms DESC NULLS LAST, event_id DESC NULLS LAST) = 1
)"""
)

FEED_UPSERT_SQL = "WITH" + _CURRENT_CTE_SQL + "\nSELECT title, rev_id, links, source FROM current"

FEED_GRAPH_PAGERANK_SQL = (
    "WITH" + _CURRENT_CTE_SQL + ",\ngraph AS (SELECT title, links AS link_set FROM current),\n"
    + pagerank_steps_sql(FEED_RANK_STEPS) + f"\nSELECT title, rank FROM ranks{FEED_RANK_STEPS}"
)
