"""Streaming jobs: final state against expected-result SQL, and restarts over split, replayed input."""

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from revgraph.operators import revisions as RV
from revgraph.plans import feed_queries as FQ
from revgraph.plans import revision_queries as RQ
from revgraph.plans import stream_queries as S
from revgraph.plans import text_queries as TQ
from revgraph.streaming import jobs as J
from revgraph.streaming.runner import file_stream

CASES = [
    (S.stream_feed_dedup, S.STREAM_FEED_DEDUP_SQL),
    (S.stream_latest_revisions, S.STREAM_LATEST_REVISIONS_SQL),
    (S.stream_revision_counts, S.STREAM_REVISION_COUNTS_SQL),
    (S.stream_outlink_totals, S.STREAM_OUTLINK_TOTALS_SQL),
    (S.stream_edits_per_hour, S.STREAM_EDITS_PER_HOUR_SQL),
    (S.stream_word_counts, TQ.WORD_COUNTS_SQL),
    (S.stream_ingest_records, RQ.REVISION_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stream_final_state(spark, data_dir, query, sql, which):
    base = f"{data_dir}/{which}"
    assert_same_rows(query(spark, base), sql, base)


def _deliver(df, folder, pieces):
    # Land shuffled pieces of the table, one file each; piece 4 replays piece 0.
    for i in pieces:
        df.where(F.col("_p") == (0 if i == 4 else i)).drop("_p").write.parquet(f"{folder}/part-{i}")


def _after_restart(spark, source, job, **options):
    """What a job returns whose first run sees two pieces of a table and whose second run sees the rest."""
    table = spark.read.parquet(source)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="job-out-")
    for pieces in ([0, 1], [2, 3, 4]):
        _deliver(table.withColumn("_p", F.floor(F.rand(7) * 4)), landing, pieces)
        result = job(spark.readStream.schema(table.schema).options(**options).parquet(f"{landing}/*"), out)
    return result


RESTARTED = [
    (J.feed_revision_counts, "rev_feed", S.STREAM_REVISION_COUNTS_SQL),
    (J.feed_dedup, "rev_feed", S.STREAM_FEED_DEDUP_SQL),
    (J.latest_feed_revisions, "rev_feed", S.STREAM_LATEST_REVISIONS_SQL),
    (J.ingest_records, "rev_records", RQ.REVISION_INGEST_SQL),
]


@pytest.mark.parametrize("job,table,sql", RESTARTED, ids=[c[0].__name__ for c in RESTARTED])
def test_restart_over_split_and_replayed_input(spark, sf001, job, table, sql):
    run = lambda stream, out: job(spark, stream, out)
    result = _after_restart(spark, f"{sf001}/{table}.parquet", run, maxFilesPerTrigger=1)
    assert_same_rows(result, sql, sf001)


def test_ranks_follow_the_feed_over_two_batches(spark, sf001):
    seed = RV.latest_revisions(RQ.revisions(spark, sf001))
    run = lambda stream, out: J.pagerank_refresh(spark, seed, stream, out)
    ranks = _after_restart(spark, f"{sf001}/rev_feed.parquet", run)
    assert_same_rows(ranks, FQ.FEED_GRAPH_PAGERANK_SQL, sf001)


def test_file_stream_reads_folder(spark, sf001):
    stream = file_stream(spark, f"{sf001}/rev_feed.parque[t]")
    assert stream.isStreaming


def test_newest_row_wins_past_ten_batches(spark):
    from revgraph.streaming.runner import latest_rows

    out = tempfile.mkdtemp(prefix="changelog-")
    for b in range(12):
        spark.createDataFrame([("k", b)], "key string, v int").write.parquet(f"{out}/batch={b}")
    old = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        row = latest_rows(spark, out, ["key"], "key string, v int").first()
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", old)
    assert row.v == 11
