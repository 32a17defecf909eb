"""Whole Arrow string columns as numpy arrays: words, word hashes and shingle sets.

A column's texts lie one after another in a single byte buffer, so words are
found and hashed for all texts of a slice at once.  Texts are taken whole;
slices are cut between texts, at about ``SLICE_BYTES`` of text each if not told otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

SPACES = b" \t\n\v\f\r"

_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``prime**k`` and its inverse modulo 2**64 for ``k < n``."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_PRIME), -1, 2**64))
        for name, base in (("up", _PRIME), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive slices; a NULL counts as empty text."""
    texts = column.fill_null("").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), n, row + 65_535)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and each text's first word number.

    A run never reaches over the border between two texts.
    """
    before = np.empty_like(is_word)
    after = np.empty_like(is_word)
    if len(is_word):
        before[0], before[1:] = False, is_word[:-1]
        after[-1], after[:-1] = False, is_word[1:]
        before[offsets[offsets < len(is_word)]] = False
        after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(is_word & ~before)
    ends = np.flatnonzero(is_word & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and each text's first word.

    Words are runs of bytes that ``word_bytes`` marks; by default white space separates them.
    """
    starts, ends, first = word_spans(word_bytes[data], offsets)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted 48-bit hashes, one text after another.

    A text with fewer than ``n`` words has its whole word sequence as one
    shingle; a text without words has none.  Returns ``(hashes, first)``,
    with text ``i`` at ``hashes[first[i]:first[i + 1]]``.
    """
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    heads = np.flatnonzero((left >= n) | ((counts[texts.astype(np.int64)] < n) & (left == counts[texts.astype(np.int64)])))
    value = np.zeros(len(heads), np.uint64)
    for k in range(n):
        inside = left[heads] > k
        at = np.minimum(heads + k, max(len(words) - 1, 0))
        value = np.where(inside, value * _PRIME + words[at], value) if not inside.all() else value * _PRIME + words[at]
    keys = np.sort((texts[heads] << np.uint64(48)) | (mix(value) >> np.uint64(16)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    bounds = np.searchsorted(keys >> np.uint64(48), np.arange(len(counts) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 48) - 1), bounds


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string of a column without NULLs."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    buffer = strings.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if len(strings) and buffer is not None else np.zeros(0, np.uint8)
    places = offsets - offsets[0]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[places[1:]] - sums[places[:-1]]) * down[places[:-1]])
