"""Token ids of a corpus in bit-packed shard files with random access.

File layout, all numbers little-endian::

    8 bytes   magic ``BITTOK01``
    blocks    of BLOCK_IDS ids each (the last may be shorter), every id in the
              fewest bits that hold the vocabulary's largest, low bit first
    int64[n]  doc_id of each document (the smallest int64 for NULL)
    int64[n]  first id of each document, counted from the file's start
    int64[b]  byte offset of each block
    40 bytes  bits per id, ids, documents, blocks, ids per block, as int64

The last 40 bytes lead to everything else, so any range of ids takes a read of
the blocks it lies in and unpacks as one numpy expression.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgraph.llm.shards import new_shard, open_shard
from revgraph.llm.storage import saved
from revgraph.session import run_folder

MAGIC = b"BITTOK01"
BLOCK_IDS = 65_536
CACHED_WORDS = 1_000_000
SHARD_IDS = 1 << 26
NO_ID = np.iinfo(np.int64).min


def packed(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, low bit first."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(wide, bitorder="little").tobytes()


def unpacked(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of ``packed`` data."""
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenFile:
    """One shard file, opened for reading ranges of ids."""

    def __init__(self, location: str):
        self.file = open_shard(location)
        size = self.file.size()
        self.bits, self.n_ids, n_docs, n_blocks, self.block = self._numbers(size - 40, 5)
        start = size - 40 - 8 * (2 * n_docs + n_blocks)
        self.doc_ids = self._numbers(start, n_docs)
        self.starts = np.append(self._numbers(start + 8 * n_docs, n_docs), self.n_ids)
        self.offsets = np.append(self._numbers(start + 16 * n_docs, n_blocks), start)

    def _numbers(self, offset: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(int(8 * n), int(offset)), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, counted from the file's start."""
        blocks = range(start // self.block, -(-end // self.block))
        parts = [np.zeros(0, np.uint32)]
        for k in blocks:
            data = self.file.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k]))
            parts.append(unpacked(data, int(min(self.block, self.n_ids - k * self.block)), int(self.bits)))
        first = blocks.start * self.block
        return np.concatenate(parts)[start - first : end - first]


class _Writer:
    """Packs ids block by block as they come."""

    def __init__(self, out: pa.NativeFile, bits: int):
        self.out, self.bits = out, bits
        self.waiting: list[np.ndarray] = []
        self.held = self.n_ids = 0
        self.doc_ids: list[int] = []
        self.starts: list[int] = []
        self.offsets: list[int] = []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.starts.append(self.n_ids)
        self.waiting.append(ids)
        self.held += len(ids)
        self.n_ids += len(ids)
        if self.held >= BLOCK_IDS:
            self._flush(self.held - self.held % BLOCK_IDS)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        for start in range(0, upto, BLOCK_IDS):
            self.offsets.append(self.out.tell())
            self.out.write(packed(ids[start : min(start + BLOCK_IDS, upto)], self.bits))
        self.waiting, self.held = [ids[upto:]], len(ids) - upto

    def close(self) -> None:
        self._flush(self.held)
        for numbers in (self.doc_ids, self.starts, self.offsets):
            self.out.write(np.array(numbers, "<i8").tobytes())
        last = [self.bits, self.n_ids, len(self.doc_ids), len(self.offsets), BLOCK_IDS]
        self.out.write(np.array(last, "<i8").tobytes())


class _WordEncoder:
    """Encodes texts word by word, remembering the ids of up to ``CACHED_WORDS`` words.

    Only for tokenizers that never join text over white space and drop it:
    then a text's ids are its words' ids, one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # Words that differ in case only, or in a mark behind them, are encoded
        # once, if the tokenizer drops case and cuts such marks off.
        normal = lambda text: self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: []
        self.ignores_case = normal("AZ") == normal("az")
        cut_off = [mark for mark in ",.:;!?" if [piece for piece, _ in pieces(normal("ab" + mark))] == [normal("ab"), mark]]
        self.marks = {mark: self._ids(mark) for mark in cut_off}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _base(self, word: str) -> tuple[str, bytes]:
        """The word to encode for ``word``, and the ids that follow it."""
        mark = self.marks.get(word[-1:], b"")
        if mark and word[:-1].isalpha():
            word = word[:-1]
        else:
            mark = b""
        return (word.lower() if self.ignores_case and word.isascii() and word.isalpha() else word), mark

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.replace("\n", " ").replace("\t", " ").split(" ") for text in texts]
        new = [w for w in dict.fromkeys(itertools.chain.from_iterable(split)) if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(dict.fromkeys(itertools.chain.from_iterable(split)))
        known = self.known
        bases = [self._base(w) for w in new]
        unknown = [w for w in dict.fromkeys(base for base, _ in bases) if w not in known]
        for start in range(0, len(unknown), 100):
            self._learn(unknown[start : start + 100])
        for word, (base, mark) in zip(new, bases):
            known[word] = known[base] + mark
        return [np.frombuffer(b"".join([known[w] for w in words]), "<u4") for words in split]

    def _learn(self, words: list[str]) -> None:
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        ids = np.array(encoding.ids, "<u4")
        places = np.array([a for a, _ in encoding.offsets], np.int64)
        cuts = np.searchsorted(places, starts)
        data = ids.tobytes()
        for word, a, b in zip(words, (4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist()):
            self.known[word] = data[a:b]


_encoders: dict[str, _WordEncoder] = {}


def _encoder(path: str) -> _WordEncoder:
    """One encoder for each Python worker, whose words stay known from task to task."""
    if path not in _encoders:
        _encoders[path] = _WordEncoder(path)
    return _encoders[path]


def _forget_words() -> None:
    """Free what the worker remembers from encoding, which later jobs have no use for."""
    _encoders.clear()


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, shard_ids: int = SHARD_IDS
) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files under ``folder``; returns ``file, part, n_ids``.

    Files hold whole documents in ascending ``doc_id`` order, NULL first, each
    with ``end_id`` behind it; ``part`` orders the files, and a new one begins
    after ``shard_ids`` ids.  A NULL or empty text is its ``end_id`` alone.
    The tokenizer must drop white space and never join text over it.
    """
    from tokenizers import Tokenizer

    largest = Tokenizer.from_file(tokenizer).get_vocab_size() - 1
    bits = max(1, int(max(largest, end_id)).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        rows = (
            (doc_id, np.append(ids, np.uint32(end_id)))
            for batch in batches
            for start in range(0, batch.num_rows, 256)
            for doc_id, ids in zip(
                batch.column("doc_id").slice(start, 256).to_pylist(),
                encoder.encode([t or "" for t in batch.column("text").slice(start, 256).to_pylist()]),
            )
        )
        for shard in itertools.count():
            row = next(rows, None)
            if row is None:
                return
            with new_shard(folder, ".tokens") as (location, out):
                writer = _Writer(out, bits)
                while row is not None:
                    writer.add(*row)
                    row = next(rows, None) if writer.n_ids < shard_ids else None
                writer.close()
            yield pa.record_batch(
                [
                    pa.array([location]),
                    pa.array([(part << 32) + shard], pa.int64()),
                    pa.array([writer.n_ids], pa.int64()),
                ],
                names=["file", "part", "n_ids"],
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Rows that repeat a doc_id, or have none, go by their text's hash.
    place = ("doc_id", F.xxhash64("text"))
    ordered = ordered.repartitionByRange(*place).sortWithinPartitions(*place)
    return saved(ordered.mapInArrow(write, "file string, part long, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``files(file, part, n_ids)``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_words()
        for batch in batches:
            for location, base in zip(*(batch.column(c).to_pylist() for c in ("file", "base"))):
                shard = TokenFile(location)
                for first in range(0, len(shard.doc_ids), 1024):
                    starts = shard.starts[first : first + 1025]
                    ids = shard.ids(int(starts[0]), int(starts[-1])).astype("<u4")
                    doc_ids = shard.doc_ids[first : first + 1024]
                    cuts = starts - starts[0]
                    yield pa.record_batch(
                        [
                            pa.array(doc_ids, mask=doc_ids == NO_ID),
                            pa.array(base + starts[:-1]),
                            pa.array(np.diff(starts)),
                            pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = placed.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as token files in the shared checkpoint folder and read them back."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer, folder, end_id))
