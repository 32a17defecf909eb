"""Bounded samples of any table, for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, place: str, size: int) -> DataFrame:
    """The ``size`` distinct rows with the lowest ``place``, a 64-bit hash of each row or of its id.

    Taking the first rows in order lets every task send that many.  So rows
    above a limit, set from the number of hashes to leave about twice
    ``size``, are left out beforehand: what tasks send together stays as small
    on any number of them.  The limit does not change which rows are lowest.
    """
    total = rows.agg(F.approx_count_distinct(place)).first()[0]
    left = 2 * size + 50
    if total > left:
        rows = rows.where(F.col(place) < int(-(2**63) + 2**64 * left / total))
    return rows.distinct().orderBy(place).limit(size)
