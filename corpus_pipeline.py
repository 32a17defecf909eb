"""From raw documents to token files: grade, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, base)``, works on all rows its predecessor
kept and returns a table; ``run`` writes every stage's table to the shared
checkpoint folder and reads it back for the next.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.decontamination import benchmark_overlap
from revgraph.llm.mixture import mixed_sources
from revgraph.llm.ngram_join import similar_documents
from revgraph.llm.quality import graded_documents, trained_grades
from revgraph.llm.storage import saved
from revgraph.llm.token_files import token_file_digest
from revgraph.sources.tables import load_table


def _plainly_named(docs: DataFrame) -> DataFrame:
    """``docs`` with its further columns numbered, so that none has the name of one that an operator adds."""
    known = ("doc_id", "text", "source")
    return docs.toDF(*(c if c in known else f"further_{i}" for i, c in enumerate(docs.columns)))


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the grading model, fitted on ``labels``, does not reject.

    A NULL or empty text is judged by its few features, mostly none.  Without
    labels every document stays.
    """
    model = trained_grades(docs, load_table(spark, base, "labels"))
    plain = _plainly_named(docs)
    kept = graded_documents(plain, model, carry=plain.columns).where("keep")
    return kept.select(*plain.columns).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` count as copies too.  Rows without an id or
    without words have nothing to be compared by and stay.
    """
    groups = similar_documents(docs)
    copies = groups.where("n_shingles > 0 and doc_id <> component_id").select("doc_id").distinct()
    named = F.col("doc_id").isNotNull() & F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    first = docs.where(named).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return first.select(*docs.columns).unionByName(docs.where(~named))


def clean_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a ``benchmark`` item, nor a whole shorter item.

    Documents without words stay, and so do all if ``benchmark`` is empty.
    """
    plain = _plainly_named(docs)
    found = benchmark_overlap(plain, load_table(spark, base, "benchmark"), carry=plain.columns)
    return found.where("n_hit = 0").select(*plain.columns).toDF(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them.

    Documents without words are drawn like others; a NULL source is one of its own.
    """
    plain = _plainly_named(docs)
    mixed = mixed_sources(plain).where("mix.copies > 0")
    repeated = mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), "mix.copies")))
    return repeated.select(*plain.columns).toDF(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's place and checksum in the bit-packed token files written from the mix."""
    return token_file_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("good_documents", good_documents),
    ("distinct_documents", distinct_documents),
    ("clean_documents", clean_documents),
    ("mixed_documents", mixed_documents),
    ("token_files", token_files),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` of ``base``."""
    docs = load_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), f"corpus-{name}")
    return docs
