"""Grading on held-out rows of the labelled documents, and on odd texts."""

import numpy as np
from pyspark.sql import functions as F

from revgraph.llm.quality import fit_grades, graded_documents, trained_grades
from revgraph.sources.tables import load_table


def test_held_out_grades(spark, small_dir):
    base = small_dir.replace("sf0.01", "sf0.1")
    docs, labels = load_table(spark, base, "documents"), load_table(spark, base, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    graded = graded_documents(docs, trained_grades(docs, labels.where(~held_out)))
    rows = graded.join(labels.where(held_out), "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("keep").cast("int")))
    kept = {(q, t): share for q, t, share in rows.collect()}
    assert kept[1, 0] > 0.97
    assert kept[0, 0] < 0.2 and kept[1, 1] < 0.4


def test_thresholds_are_ordered_and_tails_fall():
    draw = np.random.default_rng(1)
    grades = draw.integers(0, 4, 600)
    features = np.concatenate([[9, g] if draw.random() < 0.8 else [9, 5] for g in grades]).astype(np.int32)
    first = np.arange(0, 1201, 2)
    model = fit_grades(features, first, grades)
    assert (np.diff(model.thresholds) > 0).all()
    tails = model.tails(model.scores(features, first))
    assert (np.diff(tails, axis=1) <= 0).all()
    means = [tails.sum(axis=1)[grades == g].mean() for g in range(4)]
    assert means == sorted(means)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 0), (1, "", 0), (None, "!!! ...", 0), (2, "word " * 200_000, 0)], "doc_id long, text string, keep int"
    )
    labels = spark.createDataFrame([(1, 1, None), (None, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    for rated in (labels, labels.limit(0)):
        assert graded_documents(docs, trained_grades(docs, rated)).count() == 4
    assert graded_documents(docs.limit(0), trained_grades(docs, labels)).count() == 0
