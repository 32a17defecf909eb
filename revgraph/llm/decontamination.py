"""Finding benchmark questions and answers inside training documents.

Every ``n`` consecutive words of a benchmark item are one pattern of an
Aho-Corasick automaton, a shorter item is one pattern whole.  A document is
normalised to its lower-cased words with single spaces between and scanned
once; matches are mapped back to word numbers and to places in the original
text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.llm.textarrays import word_spans

LOT_CHARS = 20_000_000

#: ASCII letters and digits and every byte of a non-ASCII character make words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_SPACE = 32


class _Windows:
    """The patterns of some benchmark items; the automaton is built once in each Python worker."""

    def __init__(self, items: list[tuple[int | None, str]], n: int):
        self.lengths: list[int] = []
        self.owners: list[set[int]] = []
        known: dict[str, int] = {}
        for item, text in items:
            words = _words(text)
            for start in range(max(1, len(words) - n + 1) if words else 0):
                window = words[start : start + n]
                at = known.setdefault(_joined(window), len(known))
                if at == len(self.owners):
                    self.lengths.append(len(window))
                    self.owners.append(set())
                if item is not None:
                    self.owners[at].add(item)
        self.patterns = list(known)
        self.automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def found(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurrence of a pattern, and the items it comes from."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for at, pattern in enumerate(self.patterns):
                self.automaton.add_word(pattern, at)
            self.automaton.make_automaton()
        hit, items = np.zeros(len(words), bool), set()
        if not self.patterns or not words:
            return hit, items
        text = _joined(words)
        matches = list(self.automaton.iter(text))
        if matches:
            ends, at = np.array(matches).T
            spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == _SPACE)
            last = np.searchsorted(spaces, ends)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, last - np.array(self.lengths)[at], 1)
            np.add.at(edges, last, -1)
            hit = np.cumsum(edges[:-1]) > 0
            items.update(*(self.owners[k] for k in set(at.tolist())))
        return hit, items


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _joined(words: list[bytes]) -> str:
    """Words with a space around each, a character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that runs of hit words take up."""
    data = np.frombuffer(text.encode(), np.uint8)
    is_word = np.frombuffer(bytes(data).translate(_WORD_BYTES), np.uint8) != _SPACE
    starts, ends, _ = word_spans(is_word, np.array([0, len(data)]))
    edges = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    first, last = starts[np.flatnonzero(edges == 1)], ends[np.flatnonzero(edges == -1) - 1]
    return [{"start": int(a), "end": int(b)} for a, b in zip(chars[first], chars[last])]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    carry: Sequence[str] = ("doc_id",),
    lot_chars: int = LOT_CHARS,
) -> DataFrame:
    """The ``carry`` columns of every row of ``docs(text, ...)`` with what it shares with ``benchmark``.

    ``n_words``; ``n_hit``, the words inside any occurrence of ``n``
    consecutive words of a benchmark item, or of a whole shorter item;
    ``items``, the ids of such items in order; ``spans``, the character
    ranges of the original text that hit words take up.

    A text that is NULL or has no word has no hits; so has any text when
    ``benchmark(item_id, text)`` is empty.  Items without words match
    nothing; an item without an id counts for hits and is not listed.
    Benchmark text goes to the executors in lots of about ``lot_chars``
    characters: beyond one lot, documents pass one automaton after another.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    lots = max(1, -(-total // lot_chars))
    # The text moves once, carried or not.
    carry, text_too = [c for c in carry if c != "text"], "text" in carry
    order = [*carry, "text"] if text_too else carry
    rows = docs.select(
        *(F.col(c).alias(f"carry{i}") for i, c in enumerate(carry)),
        F.col("text"),
        F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<long>").alias("items"),
    )
    for lot in range(lots):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)) == lot).collect()
        windows = spark.sparkContext.broadcast(_Windows([(r["item_id"], r["text"]) for r in part], n))
        rows = _scanned(rows, windows, last=lot == lots - 1, keep_text=text_too)
    own = [F.col(c if c == "text" else f"carry{i}").alias(c) for i, c in enumerate(order)]
    return rows.select(*own, "n_words", "n_hit", "items", "spans")


def _scanned(rows: DataFrame, windows, last: bool, keep_text: bool) -> DataFrame:
    """Add one lot's matches to ``hit, items``; the last lot sums up and may let the text go."""
    kept = [c for c in rows.columns if c.startswith("carry") or c == "text" and (keep_text or not last)]
    types = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in kept)
    if last:
        schema = f"{types}n_words long, n_hit long, items array<long>, spans array<struct<start: long, end: long>>"
    else:
        schema = f"{types}hit binary, items array<long>"
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, spans, hits, items = [], [], [], [], []
            for text, before, known in zip(*(batch.column(c) for c in ("text", "hit", "items"))):
                text = text.as_py()
                words = _words(text)
                hit, found = windows.value.found(words)
                if before.is_valid:
                    hit = hit | np.frombuffer(before.as_py(), bool)
                items.append(sorted(found.union(known.as_py())))
                if last:
                    n_words.append(len(words))
                    n_hit.append(int(hit.sum()))
                    spans.append(_spans(text, hit) if n_hit[-1] else [])
                else:
                    hits.append(hit.tobytes())
            own = [batch.column(c) for c in kept]
            listed = pa.array(items, pa.list_(pa.int64()))
            if last:
                arrays = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), listed, pa.array(spans, spans_type)]
                names = ["n_words", "n_hit", "items", "spans"]
            else:
                arrays, names = [pa.array(hits, pa.binary()), listed], ["hit", "items"]
            yield pa.record_batch([*own, *arrays], names=[*kept, *names])

    return rows.mapInArrow(scan, schema)
