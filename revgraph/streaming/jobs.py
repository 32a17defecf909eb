"""Streaming jobs over the revision feed, raw dump records and article text.

Every job reads its input as a file stream, keeps its state (seen event ids,
running aggregates) in the checkpoint under ``out/checkpoint``, and writes
results that survive a restart: an exactly-once Parquet file sink for
append-only outputs, or an idempotent per-batch changelog for running
aggregates.  Calling a job again with the same ``out`` resumes from its
saved progress; rows already counted are not counted again.

State size grows with the number of distinct keys (event ids, titles,
words); on a cluster, use the RocksDB state store provider for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgraph.functions import timestamps as TS
from revgraph.operators import counts
from revgraph.operators import feed as FD
from revgraph.operators import pagerank as PR
from revgraph.operators import revisions as RV
from revgraph.session import path_exists
from revgraph.streaming.runner import all_rows, changelog_sink, latest_rows, newest_version, run_available
from revgraph.sources.sinks import write_table

HOUR = 3600


def deduplicated_feed(feed_stream: DataFrame) -> DataFrame:
    """Each event id once across all batches and restarts (the ids seen are kept as state)."""
    return feed_stream.dropDuplicates(["event_id"])


def feed_dedup(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Append every new event once to ``out/events`` and return that table."""
    writer = (
        deduplicated_feed(feed_stream)
        .select("event_id", "title", "rev_id", "links", "received_ms")
        .writeStream.format("parquet")
        .option("path", f"{out}/events")
        .outputMode("append")
    )
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/events")


def latest_feed_revisions(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Live current-revision table: per title the event with the largest (rev_id, received_ms, event_id)."""
    agg = (
        deduplicated_feed(feed_stream)
        .groupBy("title")
        .agg(
            F.max(F.struct("rev_id", "received_ms", "event_id")).alias("k"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "title",
            F.col("k.rev_id").alias("rev_id"),
            F.col("k.event_id").alias("event_id"),
            F.col("k.received_ms").alias("received_ms"),
            "n_events",
        )
    )
    run_available(changelog_sink(agg, f"{out}/table"), f"{out}/checkpoint")
    return latest_rows(
        spark, f"{out}/table", ["title"],
        "title string, rev_id bigint, event_id bigint, received_ms bigint, n_events bigint",
    )


def feed_revision_counts(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Running counts per title: distinct revision ids and distinct events.

    The stream keeps one running count per ``(title, rev_id)``; the table's
    current state is summed per title when read.
    """
    agg = deduplicated_feed(feed_stream).groupBy("title", "rev_id").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    run_available(changelog_sink(agg, f"{out}/table"), f"{out}/checkpoint")
    per_rev = latest_rows(
        spark, f"{out}/table", ["title", "rev_id"], "title string, rev_id bigint, n_events bigint"
    )
    return per_rev.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.sum("n_events").cast("long").alias("n_events")
    )


def feed_outlink_totals(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Running link totals per title (non-empty link strings, repeats counted) and event counts."""
    n_links = F.coalesce(F.size(F.filter("links", lambda x: x != "")), F.lit(0))
    agg = (
        deduplicated_feed(feed_stream)
        .groupBy("title")
        .agg(F.sum(n_links).cast("long").alias("n_links"), F.count(F.lit(1)).alias("n_events"))
    )
    run_available(changelog_sink(agg, f"{out}/table"), f"{out}/checkpoint")
    return latest_rows(
        spark, f"{out}/table", ["title"], "title string, n_links bigint, n_events bigint"
    )


def line_word_counts(spark: SparkSession, lines_stream: DataFrame, out: str) -> DataFrame:
    """Running word frequencies; each ``(title, line_no)`` counts once across batches."""
    words = lines_stream.dropDuplicates(["title", "line_no"]).select(
        F.explode(counts.line_words(F.col("line_text"))).alias("word")
    )
    agg = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_available(changelog_sink(agg, f"{out}/table"), f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/table", ["word"], "word string, n bigint")


def hour_start(epoch_ms) -> F.Column:
    """The UTC hour an instant falls in, as a timestamp without zone."""
    seconds = F.floor(epoch_ms / 1000 / HOUR) * HOUR
    return F.to_timestamp_ntz(TS.format_epoch_seconds(seconds, ""), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def hourly_title_counts(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """``window_start, title, n``: events per UTC hour of event time and title; late events join their own hour."""
    timed = FD.normalize_timestamps(deduplicated_feed(feed_stream)).where("ts_valid")
    agg = timed.groupBy(hour_start(F.col("epoch_ms")).alias("window_start"), "title").agg(
        F.count(F.lit(1)).alias("n")
    )
    run_available(changelog_sink(agg, f"{out}/table"), f"{out}/checkpoint")
    return latest_rows(
        spark, f"{out}/table", ["window_start", "title"],
        "window_start timestamp_ntz, title string, n bigint",
    )


def edits_per_hour(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Edits and distinct titles per UTC hour of event time; late events join their own hour."""
    return hourly_title_counts(spark, feed_stream, out).groupBy("window_start").agg(
        F.sum("n").cast("long").alias("n_edits"), F.count(F.lit(1)).alias("n_titles")
    )


def hot_titles(spark: SparkSession, feed_stream: DataFrame, out: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the most events in each UTC hour, ties by title, and their share of the hour's events."""
    counts = hourly_title_counts(spark, feed_stream, out)
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("total"))
    by_count = Window.partitionBy("window_start").orderBy(F.col("n").desc(), "title")
    top = counts.withColumn("pos", F.row_number().over(by_count)).where(F.col("pos") <= k)
    return top.join(totals, "window_start").select(
        "window_start", "pos", "title", F.col("n").alias("n_events"), (F.col("n") / F.col("total")).alias("share")
    )


def edit_sessions(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Each editor's runs of events less than an hour apart, by event time.

    The stream keeps counts per editor, UTC hour and title.  One editor's events
    of an hour are always of one session, so sessions are put together from hours
    when the table is read, and a late event may still join two of them.  Events
    without an editor or a valid time are left out.
    """
    timed = FD.normalize_timestamps(deduplicated_feed(feed_stream)).where("ts_valid and user_name is not null")
    agg = timed.groupBy("user_name", F.floor(F.col("epoch_ms") / 1000 / HOUR).alias("hour"), "title").agg(
        F.min("epoch_ms").alias("first_ms"), F.max("epoch_ms").alias("last_ms"), F.count(F.lit(1)).alias("n")
    )
    run_available(changelog_sink(agg, f"{out}/table"), f"{out}/checkpoint")
    found = latest_rows(
        spark, f"{out}/table", ["user_name", "hour", "title"],
        "user_name string, hour bigint, title string, first_ms bigint, last_ms bigint, n bigint",
    )
    hours = found.groupBy("user_name", "hour").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    by_hour = Window.partitionBy("user_name").orderBy("hour")
    apart = F.col("first_ms") - F.lag("last_ms").over(by_hour) >= HOUR * 1000
    hours = hours.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    hours = hours.select("user_name", "hour", F.sum("starts").over(by_hour).alias("session"))
    instant = lambda ms: F.to_timestamp_ntz(
        TS.format_epoch_seconds(F.floor(ms / 1000), ""), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    )
    return found.join(hours, ["user_name", "hour"]).groupBy("user_name", "session").agg(
        instant(F.min("first_ms")).alias("session_start"),
        instant(F.max("last_ms")).alias("session_end"),
        F.sum("n").alias("n_edits"),
        F.count_distinct("title").alias("n_titles"),
    ).drop("session")


def edits_per_hour_watermarked(
    spark: SparkSession, feed_stream: DataFrame, out: str, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly edit counts emitted once per window after ``lateness``; later events are dropped.

    State is bounded by the watermark: a window is finalised, written and
    forgotten once event time has moved ``lateness`` past its end.  Distinct
    titles per hour are a HyperLogLog++ estimate, which a window can merge
    partially without keeping the titles.
    """
    timed = (
        FD.normalize_timestamps(feed_stream)
        .where("ts_valid")
        .withColumn("event_time", F.timestamp_millis("epoch_ms"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    agg = timed.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_edits"), F.approx_count_distinct("title").alias("n_titles")
    )
    result = agg.select(
        hour_start(F.unix_millis(F.col("window.start"))).alias("window_start"),
        "n_edits",
        "n_titles",
    )
    run_available(changelog_sink(result, f"{out}/table", "append"), f"{out}/checkpoint")
    return all_rows(
        spark, f"{out}/table", "window_start timestamp_ntz, n_edits bigint, n_titles bigint"
    )


INGEST_SCHEMA = (
    "dump_file string, byte_offset bigint, title string, rev_id bigint, ts_raw string, "
    "rev_date date, links array<string>, n_tokens int"
)


def ingest_records(spark: SparkSession, records_stream: DataFrame, out: str) -> DataFrame:
    """Append typed revisions as raw records land; malformed ones go to ``out/quarantine``.

    Repeated reads of a block, also across batches and restarts, are dropped
    by ``(dump_file, byte_offset)`` state.  Each batch replaces its own
    output folders, so a replayed batch leaves its rows once.
    """
    parsed = RV.without_valid_text(RV.parse_records(records_stream, keep_record=True)).dropDuplicates(
        ["dump_file", "byte_offset"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("reason").isNotNull()).select(
                "dump_file", "byte_offset", "reason", "record"
            ).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
            batch.where(F.col("reason").isNull()).select(
                "dump_file", "byte_offset", "title", "rev_id", "ts_raw", "rev_date", "links",
                "n_tokens",
            ).write.mode("overwrite").parquet(f"{out}/revisions/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.outputMode("append").foreachBatch(write_batch)
    run_available(writer, f"{out}/checkpoint")
    return all_rows(spark, f"{out}/revisions", INGEST_SCHEMA)


TERMS_SCHEMA = "title string, event_id bigint, rev_id bigint, valid_from_ms bigint, valid_to_ms bigint"


def current_table(spark: SparkSession, feed_stream: DataFrame, out: str) -> DataFrame:
    """Keep a table of each title's newest revision, and of the time every one of them was the newest.

    Each batch is merged into the last version and written as a new one:
    ``out/terms/v=<n>`` has one row per event that was current for a time, and
    ``out/current/v=<n>`` one row per title.  Readers open the newest finished
    version (``newest_version``), so they see no half-written one and read no
    old batches.  A repeated batch writes the same version again.  Returns the terms.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("title", "event_id", "rev_id", F.col("received_ms").alias("valid_from_ms"))
        if batch_id:
            terms = batch.sparkSession.read.parquet(f"{out}/terms/v={batch_id - 1}")
            events = events.unionByName(terms.select(events.columns))
        terms = write_table(FD.current_terms(events), f"{out}/terms/v={batch_id}")
        newest = terms.where("valid_to_ms is null").drop("valid_to_ms")
        newest.write.mode("overwrite").parquet(f"{out}/current/v={batch_id}")

    run_available(feed_stream.writeStream.outputMode("append").foreachBatch(merge), f"{out}/checkpoint")
    return newest_version(spark, f"{out}/terms", TERMS_SCHEMA)


CURRENT_SCHEMA = (
    "title string, rev_id bigint, links array<string>, source string, priority int, "
    "received_ms bigint, event_id bigint"
)


def pagerank_refresh(
    spark: SparkSession,
    seed: DataFrame,
    feed_stream: DataFrame,
    out: str,
    iterations: int = 10,
) -> DataFrame:
    """Merge each feed batch into the current-revision table and publish fresh ranks.

    Version ``v`` of the table lives in ``out/current/v=<v>``; batch ``b``
    reads version ``b`` (version 0 is ``seed``, the latest dump revisions)
    and writes version ``b + 1`` and ranks ``out/ranks/batch=<b>``, so a
    replayed batch rewrites the same folders.  Returns the newest ranks.
    """
    seed_path = f"{out}/current/v=0"
    if not path_exists(spark, f"{seed_path}/_SUCCESS"):
        # No seed version saved yet, or only part of one.
        write_table(FD.dump_seed(seed), seed_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        current = batch.sparkSession.read.parquet(f"{out}/current/v={batch_id}")
        merged = FD.upsert_current(current, FD.feed_revisions(batch))
        merged = write_table(merged, f"{out}/current/v={batch_id + 1}")
        ranks = PR.pagerank(merged, iterations)
        ranks.write.mode("overwrite").parquet(f"{out}/ranks/batch={batch_id}")

    writer = feed_stream.writeStream.outputMode("append").foreachBatch(refresh)
    run_available(writer, f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/ranks"):
        # No feed batch yet: the ranks of the seed table.
        return PR.pagerank(spark.read.parquet(seed_path), iterations)
    published = spark.read.parquet(f"{out}/ranks")
    batch_no = F.col("batch").cast("long")
    last = published.agg(F.max(batch_no)).first()[0]
    return published.where(batch_no == last).drop("batch")
