"""Text fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch.  Every paragraph's digest
is added to three of its cells; a cell holds how many digests it got, their
sum, and the sum of their check values.  Subtracting the fingerprints of two
texts cancels what they share.  A cell left with a single digest gives it away;
taking that digest out of its other cells bares the next ones, until nothing
is left.  If cells stay tangled, the texts differ in more paragraphs than the
sketch can tell, and both are sketched again with ``GROWTH`` times the cells.

A paragraph is a line or, within a line, a sentence, with the marks and spaces
around it.  Its order among the others doesn't matter, its repeats count.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revgraph.llm.textarrays import mix, string_hashes, text_slices

CELLS = 12
GROWTH = 4
PLACES = 3

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n\r")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every paragraph's text number and 64-bit digest; repeats in a text have digests of their own."""
    owners, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, data, offsets in text_slices(texts):
        ends = _ENDS[data]
        start = np.zeros(len(data), bool)
        start[1:] = ends[:-1] & ~ends[1:]
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        places = np.flatnonzero(start)
        cuts = pa.py_buffer(np.append(places, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(places), [None, cuts, pa.py_buffer(data)])
        owner = np.searchsorted(offsets, places, "right") - 1
        digest = string_hashes(pieces)
        order = np.lexsort((digest, owner))
        owner, digest = owner[order], digest[order]
        new = np.ones(len(order), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
        begins = np.flatnonzero(new)
        repeat = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        owners.append(owner + row)
        digests.append(mix(digest + repeat.astype(np.uint64) * _STEP))
    return np.concatenate(owners), np.concatenate(digests)


def _cells_of(owner: np.ndarray, digest: np.ndarray, cells: int) -> np.ndarray:
    """The cells that hold each digest, one in every third of its text's row."""
    third = cells // PLACES
    steps = np.arange(1, PLACES + 1, dtype=np.uint64) * _STEP
    places = [mix(digest + step) % np.uint64(third) + np.uint64(k * third) for k, step in enumerate(steps)]
    return owner * cells + np.stack(places).astype(np.int64)


def _check(digest: np.ndarray) -> np.ndarray:
    return mix(digest ^ _STEP)


class Sketches:
    """One sketch of ``cells`` cells for each of ``n`` texts."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.counts = np.zeros(n * cells, np.int64)
        self.sums = np.zeros(n * cells, np.uint64)
        self.checks = np.zeros(n * cells, np.uint64)

    def add(self, owner: np.ndarray, digest: np.ndarray, times: np.ndarray | int = 1) -> Sketches:
        """Add digests, or take them out where ``times`` is -1."""
        times = np.broadcast_to(np.asarray(times, np.int64), digest.shape)
        signs = times.astype(np.uint64)
        for place in _cells_of(owner, digest, self.cells):
            np.add.at(self.counts, place, times)
            np.add.at(self.sums, place, digest * signs)
            np.add.at(self.checks, place, _check(digest) * signs)
        return self

    def __sub__(self, other: Sketches) -> Sketches:
        left = Sketches(self.n, self.cells)
        left.counts, left.sums, left.checks = (
            self.counts - other.counts, self.sums - other.sums, self.checks - other.checks,
        )
        return left

    def peeled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owner, digest and sign of all digests that can be told, and which sketches came out empty."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        at = np.flatnonzero(np.abs(self.counts) == 1)
        while len(at):
            sign = self.counts[at]
            digest = self.sums[at] * sign.astype(np.uint64)
            single = (np.abs(sign) == 1) & (self.checks[at] == _check(digest) * sign.astype(np.uint64))
            owner, digest, sign = at[single] // self.cells, digest[single], sign[single]
            order = np.lexsort((digest, owner))
            owner, digest, sign = owner[order], digest[order], sign[order]
            new = np.ones(len(order), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
            owner, digest, sign = owner[new], digest[new], sign[new]
            self.add(owner, digest, -sign)
            found.append((owner, digest, sign))
            at = np.unique(_cells_of(owner, digest, self.cells))
        empty = ~((self.counts != 0) | (self.sums != 0)).reshape(self.n, self.cells).any(axis=1)
        return *(np.concatenate(part) for part in zip(*found)), empty

    def texts(self) -> list[str]:
        """Every sketch as base64 text of its cells' counts, sums and check values."""
        cell = np.dtype([("count", "<i4"), ("sum", "<u8"), ("check", "<u4")])
        rows = np.zeros(self.n * self.cells, cell)
        rows["count"], rows["sum"], rows["check"] = self.counts, self.sums, self.checks & np.uint64(0xFFFFFFFF)
        data, size = rows.tobytes(), self.cells * cell.itemsize
        return [base64.b64encode(data[k : k + size]).decode() for k in range(0, len(data), size)]


def differing_digests(
    n: int, old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray], cells: int = CELLS,
    sketched: tuple[Sketches, Sketches] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests by which ``n`` pairs of texts differ: pair, digest, and 1 for the old text or -1 for the new.

    ``old`` and ``new`` are digests with their pair's number; ``sketched`` holds their sketches, if already made.
    """
    result = []
    open_pairs = np.arange(n)
    while len(open_pairs):
        if sketched is None:
            sketched = tuple(Sketches(len(open_pairs), cells).add(*side) for side in (old, new))
        owner, digest, sign, told = (sketched[0] - sketched[1]).peeled()
        whole = told[owner]
        result.append((open_pairs[owner[whole]], digest[whole], sign[whole]))
        number = np.cumsum(~told) - 1
        old, new = ((number[o[~told[o]]], d[~told[o]]) for o, d in (old, new))
        open_pairs, cells, sketched = open_pairs[~told], cells * GROWTH, None
    return tuple(np.concatenate(part) for part in zip(*result)) if result else (np.zeros(0, np.int64),) * 3


def _likeness(n: int, sizes: np.ndarray, pair: np.ndarray, sign: np.ndarray) -> np.ndarray:
    gone, come = np.bincount(pair[sign > 0], minlength=n), np.bincount(pair[sign < 0], minlength=n)
    either = sizes + come
    return np.where(either > 0, (sizes - gone) / np.maximum(either, 1), 1.0)


def fingerprinted(rows: DataFrame, text: str, others: Sequence[str], cells: int = CELLS) -> DataFrame:
    """``rows`` with the texts of the columns ``text`` and ``others`` replaced by their fingerprints.

    For each of ``others``, ``near_<name>`` is added: the share of paragraphs
    that its text has in common with ``text``, from 0 to 1.  A NULL text counts
    as empty; two texts without any paragraph have a likeness of 1.
    """
    columns = [text, *others]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in columns]
    fields += [f"`{c}` string" for c in columns] + [f"`near_{c}` double" for c in others]
    carried = [c for c in rows.columns if c not in columns]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in text_slices(batch.column(text)):
                n = len(offsets) - 1
                part = batch.slice(row, n)
                digests = {c: paragraph_digests(part.column(c)) for c in columns}
                sketches = {c: Sketches(n, cells).add(*digests[c]) for c in columns}
                sizes = np.bincount(digests[text][0], minlength=n)
                near = []
                for other in others:
                    pair, _, sign = differing_digests(
                        n, digests[text], digests[other], cells, (sketches[text], sketches[other])
                    )
                    near.append(pa.array(_likeness(n, sizes, pair, sign)))
                yield pa.record_batch(
                    [part.column(c) for c in carried] + [pa.array(sketches[c].texts()) for c in columns] + near,
                    names=carried + columns + [f"near_{c}" for c in others],
                )

    return rows.mapInArrow(sketch, ", ".join(fields))
