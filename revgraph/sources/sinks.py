"""Text and Parquet outputs of the jobs.

Writers overwrite their target folder, so re-running a job after a stop
leaves each output row once instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` text lines, the form the counting jobs write."""
    return df.select(
        F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")")).alias(
            "value"
        )
    )


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    pair_lines(df, key, value).write.mode("overwrite").text(path)


def write_ranks(ranks: DataFrame, path: str, sort: bool = True) -> None:
    """Final rank files, one ``title<TAB>rank`` line per vertex, sorted by title if asked.

    Sorting is a range-partitioned sort, so files are ordered within and
    across parts without gathering the ranks in one task.
    """
    lines = ranks.select(
        "title", F.concat_ws("\t", F.col("title"), F.col("rank").cast("string")).alias("value")
    )
    if sort:
        lines = lines.orderBy("title")
    lines.select("value").write.mode("overwrite").text(path)
