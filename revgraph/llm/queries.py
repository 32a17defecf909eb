"""Whole corpus jobs over a folder of tables, each ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.decontamination import benchmark_overlap
from revgraph.llm.host_trust import judged_urls
from revgraph.llm.language_id import identified_languages, in_fold, trained_languages
from revgraph.llm.licences import stated_licences, trained_licences
from revgraph.llm.mixture import mixed_sources
from revgraph.llm.ngram_join import similar_documents
from revgraph.llm.phrases import collocations
from revgraph.llm.quality import graded_documents, trained_grades
from revgraph.llm.token_files import token_file_digest
from revgraph.llm.vector_dedup import similar_vectors
from revgraph.llm.warc import archived_pages, captures_by_index, read_archives
from revgraph.sources.tables import load_table


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's component of near-equal 4-word shingle sets, from 85 percent similarity."""
    return similar_documents(load_table(spark, base, "documents"), n=4, percent=85)


def benchmark_overlap_per_document(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how many words that takes up."""
    found = benchmark_overlap(load_table(spark, base, "documents"), load_table(spark, base, "benchmark"), n=10)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    return mixed_sources(load_table(spark, base, "documents"), carry=["doc_id"]).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    )


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place and checksum in bit-packed token files, read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_digest(load_table(spark, base, "documents"), tokenizer, end_id=1)


def document_grades(spark: SparkSession, base: str) -> DataFrame:
    """Every document's expected grade, the chance of the top grade, and whether that is enough to keep it."""
    docs = load_table(spark, base, "documents")
    graded = graded_documents(docs, trained_grades(docs, load_table(spark, base, "labels")))
    return graded.select("doc_id", "expected_grade", F.element_at("tails", -1).alias("top_chance"), "keep")


URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to use, by URL rules and by trust and distrust spread over links between hosts."""
    return judged_urls(load_table(spark, base, "pages"), URL_RULES)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language by models learned from three of four folds."""
    docs = load_table(spark, base, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = identified_languages(docs, trained_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's links to near-equal ones of its label, and which one of a component to keep."""
    return similar_vectors(load_table(spark, base, "embeddings"), cosine=0.98)


def archived_page_records(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record as read back from the archives that the capture index lists."""
    _, directory = archived_pages(load_table(spark, base, "pages"))
    # A number keeps Spark from merging tasks: index rows are small, the archives behind them are not.
    tasks = spark.sparkContext.defaultParallelism
    placed = captures_by_index(directory).repartition(tasks, "file").sortWithinPartitions("file", "start")
    return read_archives(placed)


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence families that every document states."""
    docs = load_table(spark, base, "documents")
    return stated_licences(docs, trained_licences(docs))


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations(load_table(spark, base, "documents"), least=100, longest=5, top=2000)
