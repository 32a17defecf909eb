"""Counting jobs: words in text lines, revisions and out-links per article.

All counts are ``groupBy().agg()`` with partial aggregation on each
partition before the shuffle, so Zipf-distributed words and heavily edited
articles are combined locally instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_words(line: Column) -> Column:
    """The words of one text line, as the word-count job splits it.

    A line of spaces only has no words.  Otherwise trailing spaces are
    dropped and the line is split at every single space; each piece is a
    word, including the empty pieces a leading or doubled space leaves (an
    empty line is one empty word).  Tabs and punctuation are ordinary
    characters.
    """
    return F.when(line.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ")
    )


def word_counts(lines: DataFrame, col: str = "line_text") -> DataFrame:
    """``word, n`` over the lines in column ``col`` (one line per row)."""
    return (
        lines.select(F.explode(line_words(F.col(col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def title_word_counts(lines: DataFrame) -> DataFrame:
    """``word, title, n``: how often each article's lines hold each word, empty ones left out."""
    words = lines.select(F.explode(line_words(F.col("line_text"))).alias("word"), "title")
    return words.where("word <> ''").groupBy("word", "title").agg(F.count(F.lit(1)).alias("n"))


def text_word_counts(docs: DataFrame, col: str = "text") -> DataFrame:
    """``word, n`` over multi-line texts; a NULL text has no lines."""
    lines = docs.select(F.explode(F.split(F.col(col), "\n")).alias("line"))
    return word_counts(lines, "line")


def distinct_lines(page_lines: DataFrame) -> DataFrame:
    """One row per ``(title, line_no)``; repeated rows are identical copies.

    Removing duplicate rows over the three columns equals keeping one row per
    key for identical copies, and plans as a hash aggregate without a buffer.
    """
    return page_lines.select("title", "line_no", "line_text").distinct()


def revision_counts(revisions: DataFrame) -> DataFrame:
    """``title, n_revisions``: valid records per title, every date and id."""
    return revisions.groupBy("title").agg(F.count(F.lit(1)).alias("n_revisions"))


def outlink_totals(revisions: DataFrame) -> DataFrame:
    """``title, n_tokens, n_links`` summed over all of a title's revisions, repeats included.

    ``revisions`` has the links, or their number as ``n_links``.
    """
    n_links = F.col("n_links") if "n_links" in revisions.columns else F.size("links")
    return revisions.groupBy("title").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum(n_links).cast("long").alias("n_links"),
    )
