"""Word counts over article text lines (``page_lines``) and prose documents.

Functions take ``(spark, base)`` with ``base`` the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import approx, counts
from revgraph.operators import pagerank as PR
from revgraph.operators import revisions as RV
from revgraph.operators.graph import top_by
from revgraph.plans.rank_queries import PAGERANK_LATEST_SQL, RANK_STEPS
from revgraph.plans.revision_queries import raw_records
from revgraph.session import run_folder
from revgraph.sources.sinks import write_pairs, write_table
from revgraph.sources.tables import load_table


def page_lines(spark: SparkSession, base: str) -> DataFrame:
    """Article text lines, each ``(title, line_no)`` once."""
    return counts.distinct_lines(load_table(spark, base, "page_lines"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    return counts.word_counts(page_lines(spark, base), "line_text")


def word_count(lines: DataFrame, out: str) -> DataFrame:
    """Frequency of every space-separated token of ``lines(title, line_no, line_text)``.

    Saved as the table ``out/table``, which is returned, and as ``(word,n)`` lines in ``out/pairs``.
    """
    found = counts.word_counts(counts.distinct_lines(lines), "line_text")
    result = write_table(found, f"{out}/table")
    write_pairs(result, "word", "n", f"{out}/pairs")
    return result


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies over all article text lines, saved in a fresh folder."""
    return word_count(load_table(spark, base, "page_lines"), run_folder(spark, "word-count"))


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return top_by(word_counts(spark, base), "n", "word", k)


def approx_top_words(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of all words, with their counts."""
    lines = page_lines(spark, base)
    words = lines.select(F.explode(counts.line_words(F.col("line_text"))).alias("word"))
    return approx.heavy_hitters(words, "word", support).select(F.col("item").alias("word"), "n_est")


def search_index(lines: DataFrame, raw: DataFrame, out: str) -> DataFrame:
    """The articles that hold each word, as the table ``out/index``: ``word, title, n, rank``.

    The index is sorted by word, then from the highest rank down, within and
    across its files.  A filter on ``word`` therefore reads only the parts of
    files that hold it, and a very common word takes up several files.
    """
    ranks = PR.pagerank(RV.latest_revisions(RV.valid_revisions(raw)), RANK_STEPS)
    found = counts.title_word_counts(counts.distinct_lines(lines)).join(ranks, "title", "left")
    order = ["word", F.col("rank").desc_nulls_last(), "title"]
    return write_table(found.select("word", "title", "n", "rank").orderBy(*order), f"{out}/index")


def search_index_job(spark: SparkSession, base: str) -> DataFrame:
    return search_index(load_table(spark, base, "page_lines"), raw_records(spark, base), run_folder(spark, "search-index"))


def document_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies of the ``documents`` corpus, every text split into lines first."""
    return counts.text_word_counts(load_table(spark, base, "documents"), "text")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB); the tests compare each query with its statement.

# Words of the distinct lines: lines of spaces only give none; otherwise the
# line without trailing spaces, split at every single space.
WORD_COUNTS_SQL = r"""
WITH lines AS (
  SELECT any_value(line_text) AS line_text FROM page_lines GROUP BY title, line_no
),
words AS (
  SELECT unnest(string_split(rtrim(line_text, ' '), ' ')) AS word
  FROM lines WHERE NOT regexp_full_match(line_text, ' +')
)
SELECT word, count(*) AS n FROM words GROUP BY word"""

SEARCH_INDEX_SQL = r"""
WITH lines AS (
  SELECT title, any_value(line_text) AS line_text FROM page_lines GROUP BY title, line_no
),
words AS (
  SELECT title, unnest(string_split(rtrim(line_text, ' '), ' ')) AS word FROM lines
)
SELECT word, title, count(*) AS n, any_value(r.rank) AS rank
FROM words LEFT JOIN (""" + PAGERANK_LATEST_SQL + r""") r USING (title)
WHERE word <> '' GROUP BY word, title"""

TOP_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS pos, word, n FROM ("
    + WORD_COUNTS_SQL + ") ORDER BY n DESC, word ASC LIMIT 100"
)

DOCUMENT_WORD_COUNTS_SQL = r"""
WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
),
words AS (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM lines WHERE NOT regexp_full_match(line, ' +')
)
SELECT word, count(*) AS n FROM words GROUP BY word"""
