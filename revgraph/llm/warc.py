"""Web pages in WARC archives with a two-level capture index.

Records are gzip members of WARC 1.1 files.  A page whose content another
page already has is a ``revisit`` that refers to it.  The index holds one line
per capture, sorted by URL with the host's parts reversed, in compressed
blocks; a small directory has each block's first key and place.  Finding a URL
takes a binary search in the directory and two range reads.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revgraph.llm.shards import new_shard, open_shard
from revgraph.llm.storage import saved
from revgraph.session import run_folder

SHARD_BYTES = 1 << 30
BLOCK_LINES = 3_000
LEAST_REVISIT_BYTES = 1_000
CAPTURE_DATE = "1970-01-01T00:00:00Z"

_PAGE = "urn:page:"


def url_key(url: str | None) -> str:
    """The URL with its host's parts reversed, as ``org,example,www)/path``; lower-cased, without the scheme."""
    rest = (url or "").lower().partition("://")[2] or (url or "").lower()
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    return ",".join(reversed(rest[:cut].split("."))) + ")" + rest[cut:]


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: what each page's record holds.

    Of pages with equal contents of ``least_bytes`` or more, the one with the
    largest ``page_id`` keeps the content and the others refer to it.
    """
    payload: Column = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= least_bytes)
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(keepers.where("n > 1").select("digest", "keeper"), "digest", "left")
    return rows.select("page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("keeper"), F.col("keeper")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit leaves its payload out and tells its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": json.dumps(url or "")[1:-1],
        "WARC-Date": CAPTURE_DATE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{_PAGE}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


@dataclass
class Record:
    head: dict[str, str]
    http: dict[str, str]
    payload: bytes

    @classmethod
    def parsed(cls, member: bytes) -> Record:
        head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
        fields = _fields(head)
        block = rest[: int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        return cls(fields, _fields(http), payload)

    def page(self, field: str = "WARC-Record-ID") -> int | None:
        number = self.head.get(field, "").strip("<>").removeprefix(_PAGE)
        return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write rows as ``with_revisits`` gives them to WARC files; returns the captures: ``key, file, start, size``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("page_id", "url", "payload", "digest", "refers_to")
        rows = (
            [x.as_py() for x in row] for batch in batches for row in zip(*(batch.column(c) for c in columns))
        )
        row = next(rows, None)
        while row is not None:
            keys, starts, sizes = [], [], []
            with new_shard(folder, ".warc.gz") as (location, out):
                while row is not None and out.tell() < shard_bytes:
                    member = record(*row)
                    keys.append(url_key(row[1]))
                    starts.append(out.tell())
                    sizes.append(len(member))
                    out.write(member)
                    row = next(rows, None)
            arrays = [pa.array(keys), pa.array([location] * len(keys)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.record_batch(arrays, names=["key", "file", "start", "size"])

    return saved(pages.mapInArrow(write, "key string, file string, start long, size long"), "captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the sorted index blocks; returns the directory ``first_key, last_key, file, start, size``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.to_pylist())
        block = [line for _, line in zip(range(block_lines), lines)]
        if not block:
            return
        found = []
        with new_shard(folder, ".index") as (location, out):
            while block:
                data = zlib.compress("\n".join(json.dumps(list(x.values())) for x in block).encode())
                found.append((block[0]["key"], block[-1]["key"], location, out.tell(), len(data)))
                out.write(data)
                block = [line for _, line in zip(range(block_lines), lines)]
        names = ["first_key", "last_key", "file", "start", "size"]
        yield pa.record_batch([pa.array(x) for x in zip(*found)], names=names)

    place = ("key", "file", "start")
    ordered = captures.repartitionByRange(*place).sortWithinPartitions(*place)
    return saved(ordered.mapInArrow(write, "first_key string, last_key string, file string, start long, size long"), "capture-index")


def index_lines(location: str, start: int, size: int) -> list[list]:
    """The captures of one index block: ``[key, file, start, size]`` each."""
    with open_shard(location) as file:
        return [json.loads(x) for x in zlib.decompress(file.read_at(size, start)).decode().split("\n")]


class CaptureIndex:
    """Looks URLs up; holds the directory alone, one entry per ``BLOCK_LINES`` captures."""

    def __init__(self, directory: DataFrame):
        self.blocks = sorted(map(tuple, directory.collect()))
        self.last_keys = [b[1] for b in self.blocks]

    def find(self, url: str) -> list[Record]:
        """Every record of a URL, by binary search and range reads."""
        key, found = url_key(url), []
        for first, _, location, start, size in self.blocks[bisect.bisect_left(self.last_keys, key) :]:
            if first > key:
                break
            lines = index_lines(location, start, size)
            at = bisect.bisect_left(lines, key, key=lambda x: x[0])
            while at < len(lines) and lines[at][0] == key:
                with open_shard(lines[at][1]) as file:
                    found.append(Record.parsed(file.read_at(lines[at][3], lines[at][2])))
                at += 1
        return found


def read_archives(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record in the files.

    A response's length and SHA-1 are those of the payload read back; a
    revisit has no payload, so its headers tell them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, location, file = [], None, None
            for row in batch.to_pylist():
                if row["file"] != location:
                    location, file = row["file"], open_shard(row["file"])
                found = Record.parsed(file.read_at(row["size"], row["start"]))
                if found.head["WARC-Type"] == "revisit":
                    size, digest = int(found.http["Content-Length"]), found.head["WARC-Payload-Digest"].removeprefix("sha1:")
                else:
                    size, digest = len(found.payload), hashlib.sha1(found.payload).hexdigest()
                rows.append((found.page(), size, digest, found.head["WARC-Type"], found.page("WARC-Refers-To")))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(list(x), t) for x, t in zip(columns, types)], names=names)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return captures.select("file", "start", "size").mapInArrow(read, schema)


def archived_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive ``pages(page_id, url, html)`` with its index in the shared checkpoint folder.

    Returns the captures and the index directory.  A NULL ``html`` is an
    empty payload, a NULL ``url`` an empty one; repeated rows are archived
    each.  An empty table gives no files.
    """
    folder = run_folder(pages.sparkSession, "archives")
    captures = write_archives(with_revisits(pages), folder)
    return captures, write_index(captures, folder)


def captures_by_index(directory: DataFrame) -> DataFrame:
    """``file, start, size`` of every capture that the index blocks list."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, files, starts, sizes = zip(*index_lines(row["file"], row["start"], row["size"]))
                yield pa.record_batch([pa.array(files), pa.array(starts), pa.array(sizes)], names=["file", "start", "size"])

    return directory.mapInArrow(read, "file string, start long, size long")
