"""Near-equal embeddings of the same label, found through learned binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates make a balanced code that keeps small angles.  Codes are cut into
pieces of ``PIECE_BITS``, one hash table each; vectors whose pieces differ in
one bit at most in any table are candidates.  With four pieces of 16 bits that
holds for every pair whose codes differ in 7 bits or fewer.  Candidates are
compared by the cosine of their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.llm.cells import Lists, dealt_cells, meeting_cells, met_before, whole_groups
from revgraph.llm.components import component_ids
from revgraph.llm.samples import lowest_hashes
from revgraph.llm.storage import saved
from revgraph.llm.textarrays import mix

SAMPLE_ROWS = 10_000
CODE_BITS = 64
PIECE_BITS = 16
LOT_ROWS = 1_500


def learned_rotation(sample: np.ndarray, bits: int = CODE_BITS, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """``(mean, projection)`` whose signs are balanced codes, by iterative quantisation of unit vectors."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :bits]
    reduced = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
        rotation = (left @ right).T
    return mean, axes @ rotation


def piece_keys(signs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each code and each bit, a key of the other bits of its piece: pieces one bit apart share one."""
    n, bits = signs.shape
    keys = np.empty((n, bits), np.uint64)
    for start in range(0, bits, PIECE_BITS):
        piece = signs[:, start : start + PIECE_BITS].astype(np.uint64)
        whole = (piece << np.arange(piece.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        for bit in range(piece.shape[1]):
            rest = whole & ~np.uint64(1 << bit)
            keys[:, start + bit] = mix(rest + np.uint64((start + bit + 1) << 20)) ^ mix(labels.astype(np.uint64))
    return keys


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as unit rows in double precision; shorter ones have zeros behind."""
    lists = Lists(column)
    sizes = np.diff(lists.bounds)
    rows = np.zeros((len(sizes), width))
    place = np.arange(lists.bounds[0], lists.bounds[-1])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rows[owner, place - lists.bounds[:-1][owner]] = lists.values[place]
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _once(lower: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray | None:
    """Which pairs of a group's rows also meet in a lower cell; None if none does."""
    cells, at, count = np.unique(lower[0], return_inverse=True, return_counts=True)
    shared = count[at] > 1
    if not shared.any():
        return None
    _, column = np.unique(at[shared], return_inverse=True)
    member = np.zeros((n, column.max() + 1), np.float32)
    member[lower[1][shared], column] = 1
    return member @ member.T > 0


def _links(rows: DataFrame, width: int, cosine: float) -> DataFrame:
    """``a, b, n``: ``n`` vectors linked with item ``a``; or with ``b``, a link that connects two items."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ("cell", "left", "right")):
            vectors, lists = _matrix(table["vector"], width), Lists(table["cells"])
            columns = ("item", "label", "copies", "cell", "block", "left", "right")
            item, label, copies, cell, block, left, right = (table[c].to_numpy() for c in columns)
            a, b, n = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                own = slice(start, end)
                linked = vectors[own] @ vectors[own].T >= cosine
                linked &= label[own][:, None] == label[own]
                np.fill_diagonal(linked, False)
                if left[start] != right[start]:
                    linked &= block[own][:, None] != block[own]
                if not linked.any():
                    continue
                group = np.arange(end - start)
                while True:
                    low = np.minimum(group, np.where(linked, group, end - start).min(axis=1))
                    if (low == group).all():
                        break
                    group = low
                joined = np.flatnonzero(group != np.arange(end - start))
                before = _once(met_before(lists, np.arange(start, end), cell[start]), end - start)
                fresh = linked if before is None else linked & ~before
                counts = fresh @ copies[own]
                some = np.flatnonzero(counts)
                a += [item[start + some], item[start + joined]]
                b += [np.full(len(some), -1), start + group[joined]]
                n += [counts[some], np.zeros(len(joined), np.int64)]
            if a:
                places = np.concatenate(b)
                yield pa.record_batch(
                    [pa.array(np.concatenate(a)), pa.array(item[places], mask=places < 0), pa.array(np.concatenate(n))],
                    names=["a", "b", "n"],
                )

    return rows.mapInArrow(compare, "a long, b long, n long")


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label link at a cosine of ``cosine`` or more.  ``n_links``
    counts the rows linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable, the vector's own included, and ``kept`` marks the
    row that has it.  Equal vectors are compared once and counted whole.

    A vector links with nothing if it or its label is NULL, it has a NULL or
    non-finite component or only zeros, or it has no ``vec_id``.  The rotation
    is learned from at most ``sample_rows`` vectors, drawn by hash; all are
    searched.
    """
    spark = vectors.sparkSession
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), F.col("label").cast("long").alias("label"))
    usable = F.forall("vector", fits) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    usable = F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("item", F.when(usable, F.xxhash64("label", "vector")))
    classes = rows.where("item is not null").groupBy("item").agg(
        F.first("vector").alias("vector"), F.first("label").alias("label"),
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
    )
    classes = saved(classes, "vector-classes")
    width = classes.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    sample = lowest_hashes(classes.select("item", "vector"), "item", sample_rows).toArrow()
    shared = spark.sparkContext.broadcast(learned_rotation(_matrix(sample["vector"], width)))

    def search_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = shared.value
        for batch in batches:
            if batch.num_rows:
                signs = (_matrix(batch.column("vector"), width) - mean) @ projection > 0
                keys = piece_keys(signs, batch.column("label").to_numpy())
                items = np.repeat(batch.column("item").to_numpy(), keys.shape[1])
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), pa.array(items)], names=["key", "item"])

    keys = classes.select("item", "vector", "label").mapInArrow(search_keys, "key long, item long")
    met = meeting_cells(keys).join(classes.drop("id"), "item").withColumn("one", F.lit(1))
    links = saved(_links(dealt_cells(met, "one", LOT_ROWS), width, cosine), "vector-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("item")).agg(F.sum("n").alias("n"))
    known = component_ids(links.where("b is not null").select("a", "b"), classes.select("item", "id"))
    known = known.join(classes.select("item", "copies"), "item").join(counts, "item", "left")
    known = known.select("item", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Joined from a table of their own, so that Spark can split the rows of a vector that occurs very often.
    known = saved(known, "vector-components")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "item", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
