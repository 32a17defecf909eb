"""Items that make up a large share of a column.

Every task sums its own items first, so an item that dominates the data
reaches the exchange as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, col: str, support: float) -> DataFrame:
    """``item, n_est, total``: the items that hold at least ``support`` of all rows.

    The counts are exact.  NULL counts towards ``total`` and is no item.
    """
    per_item = items.groupBy(F.col(col).cast("string").alias("item")).agg(F.count(F.lit(1)).alias("n_est"))
    total = per_item.select(F.sum("n_est")).scalar()
    frequent = F.col("item").isNotNull() & (F.col("n_est") >= support * total)
    return per_item.where(frequent).select("item", "n_est", total.alias("total"))
