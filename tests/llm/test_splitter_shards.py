"""Shard sizes, gapless slots and key order."""

import random
import zlib
from collections import defaultdict

import pytest

from tierlake.llm.splitter_shards import shard, sharded_documents


def test_whole_table(spark, odd_dir):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = sharded_documents(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    bytes_of, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(docs[r.doc_id]) + 8, zlib.crc32(docs[r.doc_id]))
        bytes_of[r.shard] += r["size"]
        slots[r.shard].append((r.slot, r.doc_id))
    assert sorted(bytes_of) == list(range(24))
    largest = max(r["size"] for r in rows)
    assert max(bytes_of.values()) - min(bytes_of.values()) <= 2 * largest
    in_order = [d for s in range(24) for _, d in sorted(slots[s])]
    assert in_order == sorted(docs)
    assert all(sorted(x for x, _ in v) == list(range(len(v))) for v in slots.values())


@pytest.mark.parametrize("keys", [["k"], ["k", "n"]])
def test_hot_key_and_nulls(spark, keys):
    rnd = random.Random(1)
    rows = [("hot" if i % 3 else rnd.choice([None, "a", "é'\"", "z"]), i, 1 + i % 7) for i in range(3000)]
    frame = spark.createDataFrame(rows, "k string, n long, size long")
    got = shard(frame, 5, "size", keys, rows_per_range=200).collect()
    assert sorted(r.n for r in got) == list(range(3000))
    sums = defaultdict(int)
    for r in got:
        sums[r.shard] += r["size"]
    assert max(sums.values()) - min(sums.values()) <= 14
    assert shard(frame.limit(0), 5, "size", keys).count() == 0
