"""Archives against the pages written to them, and look-ups through the capture index."""

import hashlib

from revgraph.llm.warc import CaptureIndex, archived_pages, captures_by_index, read_archives, url_key, with_revisits, write_archives, write_index

SCHEMA = "page_id long, url string, html string, digest string"


def pages(spark):
    big = "é" * 500
    rows = [(k, f"http://h{k % 7}.Example.org/p{k}?q\r\nx: y", f"<p>{k}</p>" * 200, "") for k in range(60)]
    rows += [(100, "http://a/1", big, ""), (102, "http://a/2", big, ""), (101, "http://a/2", big, ""), (103, "http://a/3", big[1:], ""),
             (104, "http://a/4", big[1:], ""), (105, None, None, ""), (106, "", "", ""), (None, "http://n/", big, "")]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_round_trip(spark):
    rows, table = pages(spark)
    captures, directory = archived_pages(table)
    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        same = [r[0] for r in rows if r[2] == html and r[0] is not None]
        keeper = max(same) if len(payload) >= 1000 and page_id is not None and page_id != max(same) else None
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, len(payload), digest, "response" if keeper is None else "revisit", keeper))
    for found in (captures, captures_by_index(directory)):
        assert sorted(map(str, map(tuple, read_archives(found).collect()))) == sorted(map(str, expected))


def test_index_finds_every_url(spark, tmp_path):
    rows, table = pages(spark)
    captures = write_archives(with_revisits(table), str(tmp_path), shard_bytes=2_000)
    index = CaptureIndex(write_index(captures, str(tmp_path), block_lines=4))
    for _, url, _, _ in rows:
        expected = sorted(str(r[0]) for r in rows if url_key(r[1]) == url_key(url))
        assert sorted(str(r.page()) for r in index.find(url)) == expected
    assert index.find("http://nowhere/") == []


def test_empty_table(spark):
    captures, directory = archived_pages(spark.createDataFrame([], SCHEMA))
    assert captures.count() == directory.count() == 0


def test_payload_is_hashed_when_read(spark, tmp_path):
    # Made up for the test: the header's digest is not the payload's.
    rows = [(1, "http://a/", bytearray(b"<p>text</p>"), "0" * 40, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, payload binary, digest string, refers_to long")
    found = read_archives(write_archives(table, str(tmp_path))).first()
    assert (found.payload_bytes, found.payload_digest) == (11, hashlib.sha1(b"<p>text</p>").hexdigest())
