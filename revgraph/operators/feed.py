"""The feed of new revisions: delivery checks, event times, and merging into the current table.

The feed is delivered at least once: a redelivered event repeats its row
exactly, so ``event_id`` identifies a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgraph.functions import records as R
from revgraph.functions import timestamps as TS

LATE_AFTER_MS = 3_600_000


def distinct_events(feed: DataFrame) -> DataFrame:
    """Each event once; copies of an ``event_id`` are identical rows.

    Removing duplicate rows over all columns therefore keeps one row per
    event id, as a hash aggregate without a buffer.
    """
    return feed.distinct()


def normalize_timestamps(df: DataFrame, col: str = "ts_raw") -> DataFrame:
    """Add ``epoch_ms`` (UTC milliseconds of a strict ISO 8601 instant) and ``ts_valid``."""
    epoch = TS.epoch_millis(F.col(col))
    return df.withColumn("epoch_ms", epoch).withColumn("ts_valid", epoch.isNotNull())


def export_timestamps(df: DataFrame, col: str = "received_ms") -> DataFrame:
    """Add ``ts_iso``: the epoch-millisecond column as UTC text in whole seconds."""
    return df.withColumn("ts_iso", TS.iso_utc_from_millis(F.col(col)))


def lateness(feed: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """How long after its event time each event arrived; events without a valid time are left out."""
    needed = feed.select("event_id", "title", "ts_raw", "received_ms")
    timed = normalize_timestamps(distinct_events(needed)).where("ts_valid")
    gap = F.col("received_ms") - F.col("epoch_ms")
    return timed.select(
        "event_id", "title", gap.alias("lateness_ms"), (gap > late_after_ms).alias("late")
    )


def quarantine_report(feed: DataFrame) -> DataFrame:
    """Events needing attention: redelivered copies, missing link lists or unusable timestamps."""
    per_event = feed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.max(F.col("links").isNull()).alias("null_links"),
        F.max(TS.epoch_millis(F.col("ts_raw")).isNull()).alias("bad_ts"),
    )
    return per_event.where(
        (F.col("n_copies") > 1) | F.col("null_links") | F.col("bad_ts")
    )


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Feed events as candidate current revisions: events with a link list, empty links dropped."""
    return (
        distinct_events(feed)
        .where(F.col("links").isNotNull())
        .select(
            "title",
            "rev_id",
            R.distinct_sorted(F.filter("links", lambda x: x != "")).alias("links"),
            F.lit("feed").alias("source"),
            F.lit(1).alias("priority"),
            "received_ms",
            "event_id",
        )
    )


def upsert_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge candidate revisions into the current-revision table, one row per title.

    Both inputs have ``title, rev_id, links, source, priority, received_ms,
    event_id``.  The largest ``rev_id`` wins; on equal ids the higher
    priority (feed over dump), then the later ``received_ms``, then the
    larger ``event_id``.  Picking a maximum is idempotent, so replaying
    updates changes nothing.
    """
    key = F.struct("rev_id", "priority", "received_ms", "event_id", "links", "source")
    cols = ["title", "rev_id", "links", "source", "priority", "received_ms", "event_id"]
    merged = current.select(*cols).unionByName(updates.select(*cols))
    return merged.groupBy("title").agg(F.max(key).alias("k")).select(
        "title",
        F.col("k.rev_id").alias("rev_id"),
        F.col("k.links").alias("links"),
        F.col("k.source").alias("source"),
        F.col("k.priority").alias("priority"),
        F.col("k.received_ms").alias("received_ms"),
        F.col("k.event_id").alias("event_id"),
    )


def dump_seed(latest: DataFrame) -> DataFrame:
    """The latest dump revisions in the current-table layout."""
    return latest.select(
        "title",
        "rev_id",
        "links",
        F.lit("dump").alias("source"),
        F.lit(0).alias("priority"),
        F.lit(None).cast("long").alias("received_ms"),
        F.lit(None).cast("long").alias("event_id"),
    )


def current_terms(events: DataFrame) -> DataFrame:
    """The events that were their title's newest for a time, and how long: adds ``valid_to_ms``.

    ``events`` has ``title, event_id, rev_id, valid_from_ms``.  In order of
    arrival an event takes over if its ``rev_id`` is at least the current one's.
    One that doesn't never will, whatever arrives later, so merging the result
    with new events gives the same as starting over with all of them.
    """
    arrival = Window.partitionBy("title").orderBy("valid_from_ms", "event_id")
    before = F.max("rev_id").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    newest = events.distinct().withColumn("_before", before)
    newest = newest.where(F.col("_before").isNull() | (F.col("rev_id") >= F.col("_before"))).drop("_before")
    return newest.withColumn("valid_to_ms", F.lead("valid_from_ms").over(arrival))
