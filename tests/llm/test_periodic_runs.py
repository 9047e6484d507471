"""Runs against every stretch of short texts, tried one by one."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tierlake.llm.periodic_runs import lyndon_lengths, periodic_runs, run_digests, runs_in


def plain_runs(words):
    """All runs by trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if length >= max(6, 4 * period):
                found.setdefault((i, length), period)  # the smallest period comes first
            i = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def longest_lyndon(codes, i):
    return max(k for k in range(1, len(codes) - i + 1)
               if all(codes[i:i + k] < codes[i + j:i + k] for j in range(1, k)))


def test_lyndon_lengths_of_short_sequences():
    rng = random.Random(1)
    for _ in range(400):
        codes = [rng.randrange(3) for _ in range(rng.randrange(14))]
        assert lyndon_lengths(codes) == [longest_lyndon(codes, i) for i in range(len(codes))]


def test_runs_of_random_sequences():
    rng = random.Random(2)
    for _ in range(600):
        codes = []
        while len(codes) < rng.randrange(60):
            codes += [rng.randrange(3) for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 7)
        assert runs_in(np.array(codes, np.uint64)) == plain_runs(codes)


def test_long_runs_take_linear_time():
    for period in (1, 2, 700):
        assert runs_in(np.arange(60000, dtype=np.uint64) % period) == [(0, 60000, period)]


def test_documents_against_plain_search(spark):
    rng = random.Random(3)
    texts = ["", None, " \t\n", "a", "x x x x x x", "É É  É É É É É É", "a b " * 4, "\x00 \x00 \x00 \x00 \x00 \x00 "]
    for _ in range(300):  # made-up texts of few words, with repeated pieces
        words = []
        for _ in range(rng.randrange(1, 8)):
            words += [rng.choice("abcde") for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 8)
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "q q q q q q q"), (1, "a a a a a a")],
                                 "doc_id long, text string").withColumn("key", F.lit("a column of the same name"))
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None and r.doc_id != 1}
    for i, text in enumerate(texts):
        if i == 1:
            continue
        words = (text or "").encode().split()
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        dropped = {x for s, length, p in runs for x in range(s + p, s + length)}
        kept = b" ".join(w for x, w in enumerate(words) if x not in dropped).decode()
        assert [tuple(r) for r in by_id[i].runs] == runs and by_id[i].collapsed == kept, text


def test_digests(spark):
    docs = spark.createDataFrame([(1, "z a b a b a b a b c c c c c c c c"), (2, None)], "doc_id long, text string")
    one, none = run_digests(periodic_runs(docs)).orderBy("doc_id").collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert one[1:] == (2, 1, 8, 2, 4000, sha("1,8,2\n9,8,1\n"), sha("z a b c"))
    assert none[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert run_digests(periodic_runs(docs.limit(0))).count() == 0
