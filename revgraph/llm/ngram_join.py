"""Documents whose word n-gram sets are nearly equal, by a rare-first prefix join.

Two sets of ``a`` and ``b`` shingles reach a Jaccard similarity of ``p``
percent only if they share ``ceil(p (a + b) / (100 + p))`` of them.  With all
shingles in one global order, rare ones first, such sets already share one
among their first ``n - ceil(p n / 100) + 1``: the prefix.  So

1. all shingles of all documents are counted into a fixed number of buckets,
   whose counts order them (``shingle_levels``);
2. documents with equal sets are one class, compared once;
3. classes that share a prefix shingle meet in a cell (``cells``);
4. a cell keeps the classes for which the length filter and the suffix filter
   leave a partner: counts of shingles by hash range bound from below how far
   two sets differ, so texts that merely share a phrase drop out before any
   text moves;
5. within a cell a pair has to pass these filters and the positional filter
   (shared prefix shingles and what can still follow them) before its sets
   are compared;
6. linked classes form components.  A pair that is already connected needs no
   comparison, which keeps groups of thousands of near copies cheap and
   changes no component.

Shingles are compared by 48-bit hashes and sets by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.llm.cells import Lists, dealt_cells, meeting_cells, met_before, spread, whole_groups
from revgraph.llm.components import component_ids
from revgraph.llm.storage import saved
from revgraph.llm.textarrays import mix, shingle_sets, text_slices

LEVEL_BITS = 20
CHUNKS = 16
LOT_SHINGLES = 2_000_000
HASH_RANGES = 256
LOT_SETS = 20_000


def shingle_levels(texts: DataFrame, n: int) -> np.ndarray:
    """How common the shingles of each of ``2**LEVEL_BITS`` hash buckets are, in quarter octaves.

    Every document counts.  Partitions send one count per bucket, summed in
    two stages; what reaches the driver has a fixed size of one byte a bucket.
    """
    size = 1 << LEVEL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                hashes, _ = shingle_sets(data, offsets, n)
                total += np.bincount((hashes >> np.uint64(48 - LEVEL_BITS)).astype(np.int64), minlength=size)
        lot = TaskContext.get().partitionId() % 256
        yield _count_rows(range(CHUNKS), [lot] * CHUNKS, total.reshape(CHUNKS, -1))

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in rows["counts"])
        return pa.Table.from_batches([_count_rows([rows["chunk"][0].as_py()], [0], total[None])])

    schema = "chunk int, lot int, counts binary"
    counts = texts.select("text").mapInArrow(count, schema)
    for keys in (("chunk", "lot"), ("chunk",)):
        counts = counts.groupBy(*keys).applyInArrow(add, schema)
    total = np.zeros((CHUNKS, size // CHUNKS))
    for row in counts.collect():
        total[row["chunk"]] = np.frombuffer(row["counts"], "<u4")
    return (4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def _count_rows(chunks, lots, counts: np.ndarray) -> pa.RecordBatch:
    """Counts above 32 bits stay at the largest, which only matters for their order."""
    packed = [np.minimum(x, 2**32 - 1).astype("<u4").tobytes() for x in counts]
    return pa.record_batch(
        [pa.array(list(chunks), pa.int32()), pa.array(lots, pa.int32()), pa.array(packed, pa.binary())],
        names=["chunk", "lot", "counts"],
    )


def _set_digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))))
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _range_counts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many shingles of each set fall in each hash range, 255 standing for more.

    Counts of two sets differ by no more than the sets do, cut off or not.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first)) * HASH_RANGES
    place = owner + ((hashes >> np.uint64(40)) & np.uint64(HASH_RANGES - 1)).astype(np.int64)
    counts = np.bincount(place, minlength=(len(first) - 1) * HASH_RANGES)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, HASH_RANGES)


def set_summaries(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, digest, ranges``; equal digests mean equal sets, NULL an empty set."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                hashes, first = shingle_sets(data, offsets, n)
                sizes = np.diff(first)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(row, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(_set_digests(hashes, first), mask=sizes == 0),
                        pa.array([x.tobytes() for x in _range_counts(hashes, first)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest", "ranges"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(summarise, "doc_id long, n_shingles long, digest long, ranges binary")


def _rare_first(hashes: np.ndarray, first: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Each set's hashes with their bucket's level on top, in the global order."""
    level = levels[(hashes >> np.uint64(48 - LEVEL_BITS)).astype(np.int64)].astype(np.uint64)
    keys = (level << np.uint64(48)) | hashes
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return keys[np.lexsort((keys, owner))]


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes - -(-sizes * percent // 100) + (sizes > 0)


def prefix_keys(docs: DataFrame, n: int, percent: int, levels) -> DataFrame:
    """``key, item``: the prefix shingles of every document's set, by the set's digest."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                hashes, first = shingle_sets(data, offsets, n)
                lengths = prefix_lengths(np.diff(first), percent)
                keys = _rare_first(hashes, first, levels.value)[spread(first[:-1], lengths)]
                items = np.repeat(_set_digests(hashes, first), lengths)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(items)], names=["key", "item"])

    return docs.where("doc_id is not null").select("text").mapInArrow(prefixes, "key long, item long")


def _near(one: int, many: np.ndarray, sizes: np.ndarray, ranges: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``many`` that the length filter and the suffix filter leave for set ``one``."""
    low, high = np.minimum(sizes[one], sizes[many]), np.maximum(sizes[one], sizes[many])
    many = many[100 * low >= percent * high]
    total = sizes[one] + sizes[many]
    need = -(-percent * total // (100 + percent))
    apart = np.abs(ranges[many].astype(np.int16) - ranges[one]).sum(axis=1)
    return many[apart <= total - 2 * need]


def cells_with_partners(sets: DataFrame, percent: int, lot: int) -> DataFrame:
    """``item, cells`` of ``sets(item, cells, weight, ranges)``, without cells where no other set is near."""

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ("cell", "left", "right")):
            sizes = table["weight"].to_numpy()
            ranges = np.frombuffer(b"".join(table["ranges"].to_pylist()), np.uint8).reshape(-1, HASH_RANGES)
            keep = np.zeros(len(sizes), bool)
            for start, end in zip(bounds[:-1], bounds[1:]):
                rows = np.arange(start, end)
                for one in rows:
                    if not keep[one]:
                        near = _near(one, rows[rows != one], sizes, ranges, percent)
                        keep[near] = True
                        keep[one] = len(near) > 0
            yield from table.select(["item", "cell"]).filter(pa.array(keep)).to_batches()

    rows = dealt_cells(sets.withColumn("one", F.lit(1)), "one", lot)
    left = rows.mapInArrow(thin, "item long, cell long")
    return left.groupBy("item").agg(F.sort_array(F.collect_set("cell")).alias("cells"))


class _Sets:
    """The shingle sets of one group of rows, ready for comparing one set with many."""

    def __init__(self, keys: np.ndarray, first: np.ndarray, percent: int):
        self.percent = percent
        _, self.tokens = np.unique(keys, return_inverse=True)
        self.starts, self.sizes = first[:-1] - first[0], np.diff(first)
        self.prefixes = prefix_lengths(self.sizes, percent)
        self.place = np.full(len(keys), -1, np.int64)
        self.ranges = _range_counts(keys, first - first[0])

    def similar(self, one: int, many: np.ndarray) -> np.ndarray:
        """Those of ``many`` whose sets are similar enough to the set ``one``."""
        many = _near(one, many, self.sizes, self.ranges, self.percent)
        if not len(many):
            return many
        size, p = self.sizes[one], self.percent
        need = -(-p * (size + self.sizes[many]) // (100 + p))
        mine = self.tokens[self.starts[one] : self.starts[one] + size]
        self.place[mine] = np.arange(size)
        try:
            many, need = self._positions(one, many, need)
            if not len(many):
                return many
            shared = self.place[self.tokens[spread(self.starts[many], self.sizes[many])]] >= 0
            ends = np.cumsum(self.sizes[many])
            return many[np.add.reduceat(shared, ends - self.sizes[many], dtype=np.int64) >= need]
        finally:
            self.place[mine] = -1

    def _positions(self, one: int, many: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep sets with a shared prefix shingle after which enough shingles are left on both sides."""
        lengths = self.prefixes[many]
        place = self.place[self.tokens[spread(self.starts[many], lengths)]]
        starts = np.cumsum(lengths) - lengths
        shared = (place >= 0) & (place < self.prefixes[one])
        mine = np.maximum.reduceat(np.where(shared, place, -1), starts)
        own = np.arange(len(place)) - np.repeat(starts, lengths)
        theirs = np.maximum.reduceat(np.where(shared, own, -1), starts)
        count = np.add.reduceat(shared, starts, dtype=np.int64)
        most = count + np.minimum(self.sizes[one] - mine, self.sizes[many] - theirs) - 1
        keep = (count > 0) & (most >= need)
        return many[keep], need[keep]


def _links_of_group(
    sets: _Sets, blocks: np.ndarray | None, lower: tuple[np.ndarray, np.ndarray]
) -> list[tuple[int, int]]:
    """Links that connect the group's rows as far as similar sets connect them.

    ``lower`` are cells that rows also share elsewhere: a pair with one in
    common is compared there.  With ``blocks``, only pairs across count.
    """
    n = len(sets.sizes)
    group = np.arange(n)
    links = []
    for one in range(n - 1):
        rest = one + 1 + np.flatnonzero(group[one + 1 :] != group[one])
        if blocks is not None:
            rest = rest[blocks[rest] != blocks[one]]
        if len(lower[0]) and len(rest):
            seen = np.zeros(n, bool)
            seen[lower[1][np.isin(lower[0], lower[0][lower[1] == one])]] = True
            rest = rest[~seen[rest]]
        for other in sets.similar(one, rest) if len(rest) else ():
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                links.append((one, int(other)))
    return links


def _links(rows: DataFrame, n: int, percent: int, levels) -> DataFrame:
    """``a, b``: links between sets, by digest, from ``rows`` as ``dealt_cells`` lays them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ("cell", "left", "right")):
            parts, sizes, digests = [], [], []
            for column in table["text"].chunks:
                for _, data, offsets in text_slices(column):
                    hashes, first = shingle_sets(data, offsets, n)
                    parts.append(_rare_first(hashes, first, levels.value))
                    sizes.append(np.diff(first))
                    digests.append(_set_digests(hashes, first))
            keys, sizes, digests = (np.concatenate(x) for x in (parts, sizes, digests))
            first = np.concatenate(([0], np.cumsum(sizes)))
            item, cell, block, left, right = (table[c].to_numpy() for c in ("item", "cell", "block", "left", "right"))
            # A repeated doc_id may bring a set twice, or another row's text.
            use = digests == item
            lists = Lists(table["cells"])
            a, b = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                rows = start + np.flatnonzero(use[start:end])
                rows = rows[np.concatenate(([True], item[rows[1:]] != item[rows[:-1]]))] if len(rows) else rows
                if len(rows) < 2:
                    continue
                own = np.concatenate(([0], np.cumsum(sizes[rows])))
                sets = _Sets(keys[spread(first[rows], sizes[rows])], own, percent)
                across = block[rows] if left[start] != right[start] else None
                for x, y in _links_of_group(sets, across, met_before(lists, rows, cell[start])):
                    a.append(item[rows[x]])
                    b.append(item[rows[y]])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, lot: int = LOT_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Words are runs without white space, A-Z lower-cased.  A document is the
    set of its distinct ``n``-word shingles, or its whole word sequence when
    that is shorter; two documents link at a Jaccard similarity of
    ``percent`` or more.  ``component_id`` is the smallest ``doc_id``
    reachable by links, the document's own included.

    A text that is NULL, empty or only white space has no shingles and links
    with nothing.  A row without a ``doc_id`` links with nothing either; it
    gets the component of an equal set, or NULL.  Rows that repeat a
    ``doc_id`` are compared by their own texts.  Other columns are not
    looked at.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, n))
    sets = saved(set_summaries(docs, n), "shingle-sets")
    classes = (
        sets.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("weight"), F.max("ranges").alias("ranges"))
    )
    cells = meeting_cells(prefix_keys(docs, n, percent, levels))
    met = saved(cells.join(classes.withColumnRenamed("digest", "item"), "item"), "meeting-sets")
    near = cells_with_partners(met.drop("doc_id"), percent, LOT_SETS).join(met.drop("cells", "ranges"), "item")
    links = _links(dealt_cells(docs.join(near, "doc_id"), "weight", lot), n, percent, levels)
    classes = classes.select(F.col("digest").alias("item"), F.col("doc_id").alias("id"))
    # Joined from a table of their own, so that Spark can split the rows of a set that many documents have.
    known = saved(component_ids(links, classes).withColumnRenamed("item", "digest"), "set-components")
    return sets.join(known, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
