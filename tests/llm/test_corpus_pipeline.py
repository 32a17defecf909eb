"""The corpus pipeline over small tables: columns, kept rows and final files."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from revgraph.sources.tables import load_table


def test_stages_keep_the_columns_and_only_drop_what_they_say(spark, small_dir):
    docs = load_table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir).persist()
        assert docs.columns == columns
        now = docs.count()
        assert 0.7 * before < now < before, name
        before = now


def test_columns_may_have_any_name(spark, small_dir):
    names = ["keep", "tails", "items", "n_hit", "mix", "copies", "digest"]
    docs = load_table(spark, small_dir, "documents")
    docs = docs.select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    for name, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_dir).persist()
        assert docs.columns[-len(names):] == names, name
        assert docs.count() > 0
        assert docs.where(" or ".join(f"{n} <> concat('{n}', doc_id)" for n in names)).count() == 0, name


def test_copies_without_id_or_words_stay(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(3, text), (3, text), (2, text + " end"), (None, text), (7, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.distinct_documents(spark, docs, "")
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "7", "8", "9", "None"]


def test_run_ends_in_numbered_files(spark, small_dir):
    rows = pipeline.run(spark, small_dir).orderBy("start").collect()
    assert rows[0].start == 0
    assert all(b.start == a.start + a.n_tokens and b.doc_id >= a.doc_id for a, b in zip(rows, rows[1:]))
