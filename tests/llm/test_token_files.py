"""Token files against encoding each text on its own."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revgraph.llm.token_files import TokenFile, packed, read_token_files, unpacked, write_token_files

TEXTS = [
    "Hello world, it's 12 o'clock!", "", None, " \n\t ", "é ́x a b", "tab\tnew\nline\r\nend\x0bv\x0cf",
    "<|endoftext|> is a token, also in<|startoftext|>side.", "Word word, WORD. word; Straße. ΑΣ. ΑΣ ÉTÉ, x., 'll. it's,", "\x1c\x1d odd", "ÀÉ 漢字 🙂🙂 don't", "word " * 70_000, "same", "same",
]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    data = packed(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (unpacked(data, 1001, bits) == ids).all()


@pytest.mark.parametrize("shard_ids", [1 << 26, 5])
def test_files_hold_every_text(spark, tmp_path, shard_ids):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(3 * k if k != 4 else None, t) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    files = write_token_files(docs, path, str(tmp_path), 1, shard_ids)
    got = {r.doc_id: r for r in read_token_files(files).collect()}
    assert len(got) == len(rows)
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = got[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    first = TokenFile(files.orderBy("part").first()["file"])
    assert first.bits == 16
    whole = first.ids(0, int(first.n_ids))
    for a, b in [(0, 0), (0, 1), (len(whole) // 2, len(whole))]:
        assert (first.ids(a, b) == whole[a:b]).all()


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, path, str(tmp_path), 1)).count() == 0
