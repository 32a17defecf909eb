"""Running sums within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.session import run_folder
from revgraph.sources.sinks import write_table


def running_sums(
    rows: DataFrame, group: list[str], order: list[Column], sums: dict[str, Column], nearby: dict[str, Column] | None = None
) -> DataFrame:
    """``rows`` with columns that add up a value over a group's rows up to each one.

    Rows are dealt out by ranges of ``group`` and ``order``, so a group that
    holds much of the table lies in several neighbouring ranges.  Sums are made
    within each and raised by those of the group's ranges before.  Rows that tie
    come in any order, which stays the same once chosen.

    ``nearby`` names further columns by window functions such as ``lag``.  They
    see only those rows of a group that lie in the same range.
    """
    nearby = nearby or {}
    keys = [*order, F.monotonically_increasing_id()]
    rows = rows.repartitionByRange(*group, *keys).withColumn("_range", F.spark_partition_id())
    # Written, so that a row stays in its range when a task is repeated.
    rows = write_table(rows, run_folder(rows.sparkSession, "ranges"))
    in_range = Window.partitionBy("_range", *group).orderBy(*order)
    upto = in_range.rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select(
        "*",
        *(F.sum(value).over(upto).alias(name) for name, value in sums.items()),
        *(value.over(in_range).alias(name) for name, value in nearby.items()),
    )
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy("_range", *group)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select("_range", *group, *(F.sum(name).over(earlier).alias(f"_base_{name}") for name in sums))
        .where(F.col(f"_base_{next(iter(sums))}").isNotNull())
    )
    # A range continues one group at most, so there are fewer bases than ranges.
    raised = inside.join(F.broadcast(bases), ["_range", *group], "left")
    kept = [c for c in rows.columns if c != "_range"]
    return raised.select(
        *kept, *nearby, *((F.col(name) + F.coalesce(f"_base_{name}", F.lit(0))).alias(name) for name in sums)
    )
