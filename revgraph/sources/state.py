"""Saved rank state: Parquet snapshots and the ``title<TAB>rank [a,b]`` text form.

Text lines look like ``title<TAB>rank [a,b,c]`` for an article and its
links, ``title<TAB>rank []`` for an article without links, and
``title<TAB>rank `` for a linked title with no record of its own (its links
are NULL).  A comma inside a title cannot be told apart from the list
separator, so such a title splits when read back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A rank written as a plain or scientific decimal number.
RANK_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# What may follow the rank: nothing, one space, or one space and a bracketed list.
TAIL_PATTERN = r"(?s)^( |( \[.*\]))?\z"


def state_path(out: str, iteration: int) -> str:
    return f"{out}/state/{iteration}"


def write_state(state: DataFrame, out: str, iteration: int) -> DataFrame:
    """Save ``state(title, rank, links, ...)`` after ``iteration`` steps and return it read back."""
    path = state_path(out, iteration)
    state.write.mode("overwrite").parquet(path)
    return state.sparkSession.read.parquet(path)


def read_state(spark: SparkSession, out: str, iteration: int) -> DataFrame:
    """Load the state saved after ``iteration`` steps, to continue ranking from it."""
    return spark.read.parquet(state_path(out, iteration)).select("title", "rank", "links")


def parse_state_line(line: Column) -> dict[str, Column]:
    """Expressions for ``title, rank, links, valid`` of one state text line."""
    tab = F.instr(line, "\t")
    title = F.substring_index(line, "\t", 1)
    after = F.substring(line, tab + 1, F.length(line))
    rank_text = F.substring_index(after, " ", 1)
    tail = F.substring(after, F.length(rank_text) + 1, F.length(after))
    rank = F.when(rank_text.rlike(RANK_PATTERN), rank_text.try_cast("double"))
    inner = F.regexp_extract(tail, r"(?s)^ \[(.*)\]\z", 1)
    links = F.when(
        tail.startswith(" ["), F.filter(F.split(inner, ","), lambda x: x != "")
    )
    valid = (tab > 0) & (title != "") & rank.isNotNull() & tail.rlike(TAIL_PATTERN)
    return {"title": title, "rank": rank, "links": links, "valid": valid}


def parse_state_lines(lines: DataFrame, keys: tuple[str, ...] = ("run_id", "iteration")) -> DataFrame:
    """Typed state rows from ``lines(<keys>, line)``; adds ``valid``.

    Fields of an invalid line are kept as parsed; filter on ``valid``.
    """
    p = parse_state_line(F.col("line"))
    return lines.select(
        *keys,
        "line",
        p["title"].alias("title"),
        p["rank"].alias("rank"),
        p["links"].alias("links"),
        p["valid"].alias("valid"),
    )


def read_state_lines(lines: DataFrame, keys: tuple[str, ...] = ("run_id", "iteration")) -> DataFrame:
    """One state row per snapshot and title from text lines.

    Exact repeated lines count once; when a snapshot still holds a title
    twice, its binary-largest line wins.  Returns ``<keys>, title, rank, links``.
    """
    parsed = parse_state_lines(lines, keys).where("valid")
    best = parsed.groupBy(*keys, "title").agg(F.max(F.struct("line", "rank", "links")).alias("best"))
    return best.select(*keys, "title", "best.rank", "best.links")


def invalid_state_lines(lines: DataFrame, keys: tuple[str, ...] = ("run_id", "iteration")) -> DataFrame:
    return parse_state_lines(lines, keys).where(~F.col("valid")).select(*keys, "line")


def read_state_text(spark: SparkSession, path: str) -> DataFrame:
    """Read state folders written by ``write_state_text`` back into typed rows.

    The folders ``run_id=<r>/iteration=<i>`` supply the snapshot keys; lines
    are parsed as ``read_state_lines`` does.
    """
    reader = spark.read.option("lineSep", "\n").schema("value string, run_id string, iteration int")
    lines = reader.text(path).select("run_id", "iteration", F.col("value").alias("line"))
    return read_state_lines(lines)


@pandas_udf(StringType())
def shortest_decimal(x: pd.Series) -> pd.Series:
    """The shortest plain decimal that reads back to the same double, at least one fractional digit."""
    def fmt(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None
        text = np.format_float_positional(v, unique=True, trim="0")
        return text
    return x.map(fmt)


def state_line(title: Column, rank: Column, links: Column) -> Column:
    """The text form of one state row; links are written in binary order."""
    tail = F.when(links.isNull(), F.lit(" ")).otherwise(
        F.concat(F.lit(" ["), F.array_join(F.sort_array(links), ","), F.lit("]"))
    )
    return F.concat(title, F.lit("\t"), shortest_decimal(rank), tail)


def state_lines(state: DataFrame, keys: tuple[str, ...] = ("run_id", "iteration")) -> DataFrame:
    """``<keys>, title, line``: the text form of state rows."""
    return state.select(*keys, "title", state_line(F.col("title"), F.col("rank"), F.col("links")).alias("line"))


def write_state_lines(lines: DataFrame, out: str, keys: tuple[str, ...] = ("run_id", "iteration")) -> None:
    """Write lines made by ``state_lines`` as text, one folder per ``keys`` value."""
    # A snapshot's lines meet before writing, so small ones take one file each.
    lines.select(*keys, "line").hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).text(out)


def write_state_text(state: DataFrame, out: str, keys: tuple[str, ...] = ("run_id", "iteration")) -> None:
    """Write state rows as text, one folder per ``keys`` value."""
    write_state_lines(state_lines(state, keys), out, keys)
