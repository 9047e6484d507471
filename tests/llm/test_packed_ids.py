"""Exact round trips of packed token ids."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tierlake.llm.packed_ids import BLOCK, Reader, WordEncoder, Writer, pack_documents, packed_documents
from tierlake.llm.packed_ids import read_ids, tokenizer_json, write_ids
from tierlake.llm.shared_files import new_folder


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Kept(io.BytesIO):
    def close(self):
        self.content = self.getvalue()


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_file_round_trip(width):
    rng = np.random.default_rng(width)
    docs = [rng.integers(0, 1 << width, n).astype(np.uint32) for n in (0, 5, 3 * BLOCK + 17, 64, 0, 1)]
    out = Kept()
    writer = Writer(out, width)
    for i, ids in enumerate(docs):
        writer.add(None if i == 1 else i, ids)
    writer.close()
    reader = Reader(pa.BufferReader(out.content))
    assert all((reader.document(i) == ids).all() and len(reader.document(i)) == len(ids)
               for i, ids in enumerate(docs))
    whole = np.concatenate(docs)
    assert (reader.ids(BLOCK - 3, 2 * BLOCK + 9) == whole[BLOCK - 3:2 * BLOCK + 9]).all()
    assert len(out.content) < len(whole) * width / 8 + width * 1024 + 400


def test_words_encode_like_whole_texts(spark, odd_dir):
    tokenizer = Tokenizer.from_file(path())
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    texts += ["a ¤ b¤ ¤", "¤", None, "", "  x́ don't  I'LL\x00 <|endoftext|> ", "x" * 5000,
              "it's,'s 'Tis a.b,c1's2 É's…a ...a…' x'll.'d 12ab-3 \u0130stanbul"]
    encoder = WordEncoder(tokenizer, most=1000)
    for at in range(0, len(texts), 200):
        part = texts[at:at + 200]
        want = [e.ids for e in tokenizer.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert [x.tolist() for x in encoder.encode(pa.array(part, pa.string()))] == want


def test_whole_table(spark, odd_dir):
    tokenizer = Tokenizer.from_file(path())
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect())
    got = sorted(packed_documents(spark, odd_dir).collect(), key=lambda r: r.start)
    start = 0
    assert [r.doc_id for r in got] == [d for d, _ in docs]
    for r, (_, text) in zip(got, docs):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_odd_rows_and_order(spark):
    rows = [(None, "a", 3), (2, None, 2), (2, None, 2), (3, "b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    folder = new_folder(spark, "test-ids")
    files = write_ids(docs, folder, tokenizer_json(path()), order=("n_tokens",))
    got = sorted(read_ids(files, folder).collect(), key=lambda r: (r.start, r.n_tokens))
    assert sorted((r.key is None, r.n_tokens) for r in got) == [(False, 0), (False, 0), (False, 2), (True, 1)]
    assert got[-1].key is None
    assert pack_documents(docs.limit(0)).count() == 0
