"""Bringing items that share a key together, once per pair and in bounded lots.

Searching for similar items first gives each item some keys such that any two
similar items share one.  Joining the key lists would give every pair of a
key's items.  Here each key is led by its smallest item instead, and an item
goes to the *cells* of its keys' leaders: items that share a key share that
key's cell, most of a group's keys have the same few leaders, and keys that
only one item has lead nowhere.  Cells whose rows weigh more than a lot are
dealt over pairs of blocks, so no task holds a whole large cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.llm.storage import saved


def meeting_cells(keys: DataFrame) -> DataFrame:
    """``item, cells`` of every item of ``keys(key, item)`` that shares a key with another item."""
    keys = saved(keys, "search-keys")
    led = (
        keys.groupBy("key")
        .agg(F.min("item").alias("leader"), F.max("item").alias("last"))
        .where("leader < last")
        .select("key", "leader")
    )
    return keys.join(led, "key").groupBy("item").agg(F.sort_array(F.collect_set("leader")).alias("cells"))


def dealt_cells(items: DataFrame, weight: str, lot: int) -> DataFrame:
    """``items(item, cells, ...)`` once per cell they take part in, keyed ``cell, left, right``.

    A cell whose ``weight`` sums to more than ``lot`` is cut into blocks by
    item; each of its rows goes to every pair of blocks that holds its own,
    which ``block`` names.  The rows of a key lie together, sorted by key.
    """
    placed = items.select("item", weight, F.explode("cells").alias("cell"))
    large = (
        placed.groupBy("cell")
        .agg(F.ceil(F.sum(weight) / F.lit(lot)).cast("int").alias("blocks"))
        .where("blocks > 1")
    )
    rows = items.withColumn("cell", F.explode("cells")).join(large, "cell", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    return (
        rows.withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("blocks", "other")
        .repartition("cell", "left", "right")
        .sortWithinPartitions("cell", "left", "right", "item")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding whole groups of rows with equal ``keys``, and the groups' bounds.

    The input is sorted by key; a group that goes on in the next batch waits
    for its last row.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = _changes(batch, keys)
        first = pa.Table.from_batches([waiting[-1].slice(waiting[-1].num_rows - 1), batch.slice(0, 1)]) if waiting else None
        fresh = waiting and any(first[k][0] != first[k][1] for k in keys)
        cut = ends[-1] if len(ends) else 0
        if cut or fresh:
            table = pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            yield table, _bounds(table, keys)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        yield table, _bounds(table, keys)


def _changes(rows: pa.RecordBatch | pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    differs = np.zeros(max(rows.num_rows - 1, 0), bool)
    for k in keys:
        values = rows[k].to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows[k].to_numpy()
        differs |= values[1:] != values[:-1]
    return np.flatnonzero(differs) + 1


def _bounds(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    return np.concatenate(([0], _changes(table, keys), [table.num_rows]))


class Lists:
    """An Arrow column of integer lists as flat values with bounds."""

    def __init__(self, column: pa.ChunkedArray | pa.Array):
        array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        if isinstance(array, pa.ChunkedArray):
            array = array.chunk(0)
        self.bounds = array.offsets.to_numpy().astype(np.int64)
        self.values = array.values.to_numpy(zero_copy_only=False)

def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + counts[i] - 1`` of all ``i``, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def met_before(lists: Lists, rows: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells below ``cell`` that ``rows`` of a group are in too, flat, with the place of each one's row."""
    counts = lists.bounds[rows + 1] - lists.bounds[rows]
    values = lists.values[spread(lists.bounds[rows], counts)]
    lower = values < cell
    return values[lower], np.repeat(np.arange(len(rows)), counts)[lower]
