"""The streaming jobs run over the tables as file streams, to the end of the available input.

Functions take ``(spark, base)`` with ``base`` the folder holding the
tables, run the job into a fresh folder under the checkpoint root and
return the job's table as it stands after all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revgraph.operators import revisions as RV
from revgraph.plans.revision_queries import INSTANT_CTE_SQL, revisions
from revgraph.session import run_folder
from revgraph.sources.tables import table_path
from revgraph.streaming import jobs as J
from revgraph.streaming.runner import file_stream


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    # A file stream watches a folder or a glob pattern; the one-character
    # class makes the pattern match the table stored as a single file.
    path = table_path(base, name)
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_feed_dedup(spark: SparkSession, base: str) -> DataFrame:
    return J.feed_dedup(spark, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-dedup"))


def stream_latest_revisions(spark: SparkSession, base: str) -> DataFrame:
    return J.latest_feed_revisions(
        spark, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-latest")
    )


def stream_revision_counts(spark: SparkSession, base: str) -> DataFrame:
    return J.feed_revision_counts(
        spark, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-revision-counts")
    )


def stream_outlink_totals(spark: SparkSession, base: str) -> DataFrame:
    return J.feed_outlink_totals(
        spark, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-outlinks")
    )


def stream_word_counts(spark: SparkSession, base: str) -> DataFrame:
    return J.line_word_counts(
        spark, _stream(spark, base, "page_lines"), run_folder(spark, "stream-words")
    )


def stream_edits_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return J.edits_per_hour(
        spark, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-edits-hour")
    )


def stream_edits_per_hour_watermarked(spark: SparkSession, base: str) -> DataFrame:
    return J.edits_per_hour_watermarked(
        spark, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-edits-hour-wm")
    )


def stream_ingest_records(spark: SparkSession, base: str) -> DataFrame:
    return J.ingest_records(
        spark, _stream(spark, base, "rev_records"), run_folder(spark, "stream-ingest")
    )


def stream_pagerank_refresh(spark: SparkSession, base: str) -> DataFrame:
    seed = RV.latest_revisions(revisions(spark, base))
    return J.pagerank_refresh(
        spark, seed, _stream(spark, base, "rev_feed"), run_folder(spark, "stream-pagerank")
    )


def feed_hot_titles(spark: SparkSession, base: str) -> DataFrame:
    return J.hot_titles(spark, _stream(spark, base, "rev_feed"), run_folder(spark, "feed-hot-titles"))


def stream_edit_sessions(spark: SparkSession, base: str) -> DataFrame:
    return J.edit_sessions(spark, _stream(spark, base, "rev_feed"), run_folder(spark, "edit-sessions"))


def current_table_job(spark: SparkSession, base: str) -> DataFrame:
    return J.current_table(spark, _stream(spark, base, "rev_feed"), run_folder(spark, "current-table"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the final state of the streaming jobs.

_FEED_EVENTS_SQL = "events AS (SELECT * FROM rev_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"

STREAM_FEED_DEDUP_SQL = (
    "WITH " + _FEED_EVENTS_SQL + "\nSELECT event_id, title, rev_id, links, received_ms FROM events"
)

STREAM_LATEST_REVISIONS_SQL = "WITH " + _FEED_EVENTS_SQL + r"""
SELECT title, rev_id, event_id, received_ms, count(*) OVER (PARTITION BY title) AS n_events
FROM events
QUALIFY row_number() OVER (PARTITION BY title ORDER BY rev_id DESC, received_ms DESC, event_id DESC) = 1"""

STREAM_REVISION_COUNTS_SQL = "WITH " + _FEED_EVENTS_SQL + r"""
SELECT title, count(DISTINCT rev_id) AS n_revisions, count(*) AS n_events FROM events GROUP BY title"""

STREAM_OUTLINK_TOTALS_SQL = "WITH " + _FEED_EVENTS_SQL + r"""
SELECT title, CAST(sum(coalesce(len(list_filter(links, lambda x: x <> '')), 0)) AS BIGINT) AS n_links,
       count(*) AS n_events
FROM events GROUP BY title"""

STREAM_EDITS_PER_HOUR_SQL = (
    "WITH " + _FEED_EVENTS_SQL + ",\ninstant_input AS (SELECT * FROM events)," + INSTANT_CTE_SQL
    + r"""
SELECT CAST(make_timestamp(CAST(floor(epoch_ms / 3600000) AS BIGINT) * 3600000000) AS TIMESTAMP)
         AS window_start,
       count(*) AS n_edits, count(DISTINCT title) AS n_titles
FROM instants WHERE ok GROUP BY 1"""
)

FEED_HOT_TITLES_SQL = (
    "WITH " + _FEED_EVENTS_SQL + ",\ninstant_input AS (SELECT * FROM events)," + INSTANT_CTE_SQL
    + r""",
counts AS (
  SELECT make_timestamp(CAST(floor(epoch_ms / 3600000) AS BIGINT) * 3600000000) AS window_start,
         title, count(*) AS n_events
  FROM instants WHERE ok GROUP BY ALL
)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_events DESC, title) AS INTEGER) AS pos,
       title, n_events, n_events / sum(n_events) OVER (PARTITION BY window_start) AS share
FROM counts QUALIFY pos <= 10"""
)

EDIT_SESSIONS_SQL = (
    "WITH " + _FEED_EVENTS_SQL + ",\ninstant_input AS (SELECT * FROM events WHERE user_name IS NOT NULL)," + INSTANT_CTE_SQL
    + r""",
steps AS (
  SELECT *, coalesce(epoch_ms - lag(epoch_ms) OVER (PARTITION BY user_name ORDER BY epoch_ms, event_id) >= 3600000, true) AS starts
  FROM instants WHERE ok
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_name ORDER BY epoch_ms, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM steps
)
SELECT user_name, make_timestamp(min(epoch_ms) * 1000) AS session_start, make_timestamp(max(epoch_ms) * 1000) AS session_end,
       count(*) AS n_edits, count(DISTINCT title) AS n_titles
FROM numbered GROUP BY user_name, session"""
)

CURRENT_TABLE_SQL = "WITH " + _FEED_EVENTS_SQL + r""",
newest AS (
  SELECT title, event_id, rev_id, received_ms,
         max(rev_id) OVER (PARTITION BY title ORDER BY received_ms, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM events QUALIFY before IS NULL OR rev_id >= before
)
SELECT title, event_id, rev_id, received_ms AS valid_from_ms,
       lead(received_ms) OVER (PARTITION BY title ORDER BY received_ms, event_id) AS valid_to_ms
FROM newest"""
