"""Grading documents with an ordinal regression on hashed text.

One weight vector over hashed text features gives a document's score; ordered
thresholds cut the score into grades, so that the chance of a grade above
``k`` is ``sigmoid(score - threshold[k])``.  The same weights serve all
grades, and the grades' order is part of the model.

Features of a text are the distinct words in it and, in steps of half an
octave, how many punctuation marks, capitals, digits and repeated words it has
per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.llm.samples import lowest_hashes
from revgraph.llm.textarrays import mix, text_slices, word_hashes

FEATURE_BITS = 18
SAMPLE_ROWS = 20_000
LEAST_DOCS = 5
LEAST_DEVIATION = 4.0
#: The share of top-graded training rows that the verdict may turn away.
LOST_SHARE = 0.005

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True

#: What is counted per word: each ASCII mark on its own, capitals as one, digits as one.
_KINDS = np.zeros(256, np.int64)
_KINDS[33:127] = np.arange(1, 95)
_KINDS[48:58] = 1 + 48 - 33
_KINDS[65:91] = 1 + 65 - 33
_KINDS[97:123] = 0
_N_KINDS = 96


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of each text, one text after another, and where each begins."""
    n = len(offsets) - 1
    words, first = word_hashes(data, offsets, _LETTERS)
    counts = np.diff(first)
    text = np.repeat(np.arange(n), counts)
    kinds = np.bincount(
        np.repeat(np.arange(n), np.diff(offsets)) * _N_KINDS + _KINDS[data], minlength=n * _N_KINDS
    ).reshape(n, _N_KINDS)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    kinds[:, 0] = np.bincount(text[again], minlength=n)
    rows, kind = np.nonzero(kinds)
    rate = np.floor(2 * np.log2(kinds[rows, kind] / np.maximum(counts[rows], 1))).astype(np.int64)
    keep = rate >= -9
    marks = mix(((kind[keep] << 8) + np.clip(rate[keep], -9, 9) + 10).astype(np.uint64))
    owner = np.concatenate((text, rows[keep])).astype(np.uint64)
    hashed = np.concatenate((words, marks)) >> np.uint64(64 - FEATURE_BITS)
    keys = np.unique((owner << np.uint64(FEATURE_BITS)) | hashed)
    bounds = np.searchsorted(keys >> np.uint64(FEATURE_BITS), np.arange(n + 1, dtype=np.uint64))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), bounds


@dataclass
class GradeModel:
    """Weights by feature, a threshold below each grade above 0, and the least chance of the top grade to keep."""

    weights: np.ndarray
    thresholds: np.ndarray
    least_chance: float = 0.5

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.weights[features], dtype=np.float64)))
        return sums[first[1:]] - sums[first[:-1]]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chances of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_grades(
    features: np.ndarray, first: np.ndarray, grades: np.ndarray, steps: int = 300, penalty: float = 1e-4
) -> GradeModel:
    """Maximum-likelihood weights and thresholds, by gradient steps over all given rows.

    Only features of ``LEAST_DOCS`` rows or more whose mean grade is off by
    ``LEAST_DEVIATION`` standard errors get a weight, so the many rare words
    of a long text do not add up to a verdict.  Grades are 0 up to the
    largest given; a single grade gives a model that always tells it.
    """
    n, top = len(grades), int(grades.max(initial=0))
    size = 1 << FEATURE_BITS
    if top == 0:
        return GradeModel(np.zeros(size, np.float32), np.zeros(0))
    rows, off = np.zeros(size), np.zeros(size)
    for start in range(0, n, 1000):
        bounds = first[start : start + 1001]
        part = features[bounds[0] : bounds[-1]]
        rows += np.bincount(part, minlength=size)
        off += np.bincount(part, np.repeat((grades - grades.mean())[start : start + 1000], np.diff(bounds)), size)
    common = (rows >= LEAST_DOCS) & (np.abs(off) > LEAST_DEVIATION * np.sqrt(rows) * grades.std())
    used = np.flatnonzero(common)
    number = np.full(size, -1, np.int32)
    number[used] = np.arange(len(used))
    # Texts are gone through in parts, so that each step needs little memory beside the features.
    parts = []
    for start in range(0, n, 1000):
        bounds = first[start : start + 1001]
        column = number[features[bounds[0] : bounds[-1]]]
        row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))[column >= 0]
        parts.append((slice(start, start + len(bounds) - 1), row, column[column >= 0]))

    def scores(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(row, weights[column], minlength=own.stop - own.start) for own, row, column in parts])

    above = grades[:, None] > np.arange(top)
    start = np.log((above.sum(axis=0) + 1) / (n - above.sum(axis=0) + 1))
    # Thresholds stay in order as a first one and positive gaps, held as logs.
    gaps = np.log(np.maximum(np.diff(-start), 1e-3))
    values = np.concatenate((np.zeros(len(used)), -start[:1], gaps))
    moment, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cut = values[: len(used)], np.cumsum(np.append(values[len(used) : len(used) + 1], np.exp(values[len(used) + 1 :])))
        score = scores(weights)
        # Chance of exactly the given grade: a difference of two neighbouring tails.
        tail = np.column_stack([np.ones(n), 1 / (1 + np.exp(np.clip(cut - score[:, None], -50, 50))), np.zeros(n)])
        upper, lower = tail[np.arange(n), grades], tail[np.arange(n), grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, by_upper)
        np.add.at(by_cut, grades + 1, -by_lower)
        by_cut = by_cut[1 : top + 1]
        by_weight = np.zeros(len(used))
        for own, row, column in parts:
            by_weight += np.bincount(column, (by_upper - by_lower)[own][row], minlength=len(used))
        slope = np.concatenate(
            (
                -by_weight / n + penalty * weights,
                [by_cut.sum() / n],
                [by_cut[k:].sum() / n * np.exp(values[len(used) + k]) for k in range(1, top)],
            )
        )
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values = values - 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    full = np.zeros(size, np.float32)
    full[used] = values[: len(used)]
    cut = np.cumsum(np.append(values[len(used) : len(used) + 1], np.exp(values[len(used) + 1 :])))
    model = GradeModel(full, cut)
    best = model.tails(scores(full[used]))[grades == top, -1]
    model.least_chance = float(np.clip(np.quantile(best, LOST_SHARE), 0.5, 0.9))
    return model


def trained_grades(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit ``labels(doc_id, quality, toxic)``, at most ``sample_rows`` of them, drawn by hash.

    A document's grade is its quality (0 or 1) plus 1 if it is not toxic.
    Rows without an id, a text or one of the ratings teach nothing.
    """
    order = F.xxhash64("doc_id")
    grade = (F.col("quality") + 1 - F.col("toxic")).cast("int")
    rated = labels.select(F.col("doc_id"), grade.alias("grade")).where("grade between 0 and 2 and doc_id is not null")
    rated = lowest_hashes(rated.withColumn("place", order), "place", sample_rows)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(rated), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                hashed, first = text_features(data, offsets)
                listed = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashed))
                own = [batch.column(c).slice(row, len(listed)) for c in ("grade", "place")]
                yield pa.record_batch([*own, listed], names=["grade", "place", "features"])

    rows = texts.select("text", "grade", "place")
    rows = rows.mapInArrow(features, "grade int, place long, features array<int>")
    found = rows.orderBy("place", F.xxhash64("features"), "grade").limit(sample_rows).toArrow().combine_chunks()
    if not found.num_rows:
        return fit_grades(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64))
    lists = found["features"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return fit_grades(lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64), found["grade"].to_numpy().astype(np.int64))


def graded_documents(docs: DataFrame, model: GradeModel, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row of ``docs(text, ...)`` with what ``model`` makes of its whole text.

    ``expected_grade``; ``tails``, the chances of a grade above 0, 1 and so
    on; ``keep``, whether the chance of the top grade is high enough.  A text
    that is NULL or has no letters scores by its few features, mostly none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carry = list(carry)
    names = [f"carry{i}" for i in range(len(carry))]
    # A carried text is also the one that is graded, so it moves once.
    sent = dict(zip(carry, names)) if "text" in carry else dict(zip([*carry, "text"], [*names, "text"]))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(sent["text"])):
                tails = model.tails(model.scores(*text_features(data, offsets)))
                keep = tails[:, -1] >= model.least_chance if tails.shape[1] else np.ones(len(tails), bool)
                own = [batch.column(c).slice(row, len(tails)) for c in names]
                made = [pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64())), pa.array(keep)]
                yield pa.record_batch([*own, *made], names=[*names, "expected_grade", "tails", "keep"])

    rows = docs.select(*(F.col(c).alias(name) for c, name in sent.items()))
    types = "".join(f"{name} {docs.schema[c].dataType.simpleString()}, " for c, name in zip(carry, names))
    graded = rows.mapInArrow(grade, f"{types}expected_grade double, tails array<double>, keep boolean")
    return graded.select(*(F.col(name).alias(c) for c, name in zip(carry, names)), "expected_grade", "tails", "keep")
