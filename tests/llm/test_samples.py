"""Samples by lowest hash against sorting all rows."""

from pyspark.sql import functions as F

from revgraph.llm.samples import lowest_hashes


def test_lowest_of_all_rows_repeats_counted_once(spark):
    rows = spark.range(20_000).withColumn("k", F.greatest(F.lit(0), F.col("id") - 8_000)).select("k", F.xxhash64("k").alias("place"))
    want = sorted({(r.place, r.k) for r in rows.collect()})
    for size in (1, 50, 700, 30_000):
        got = lowest_hashes(rows, "place", size)
        assert [(r.place, r.k) for r in got.collect()] == want[:size]


def test_no_rows(spark):
    assert lowest_hashes(spark.range(0).withColumn("place", F.xxhash64("id")), "place", 5).count() == 0
