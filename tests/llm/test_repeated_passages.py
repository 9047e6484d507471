"""Removed words against a plain search over every window."""

import hashlib
import random
import re

from tierlake.llm.repeated_passages import documents_without_repeats, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, window):
    first = {}
    for key, text in docs:
        words = WORD.findall(text or "")
        for i in range(len(words) - window + 1) if key is not None else ():
            w = tuple(words[i:i + window])
            first[w] = min(first.get(w, key), key)
    out = []
    for key, text in docs:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1) if key is not None else ():
            if first[tuple(words[i:i + window])] < key:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_small_rows(spark):
    rnd = random.Random(2)
    word = lambda: rnd.choice(["a", "b", "é", "\xa0", "x.\x85"])
    passage = [" ".join(word() for _ in range(14)) for _ in range(4)]
    docs = []
    for i in range(120):
        parts = [rnd.choice([" ", "\n", "\t "]).join(word() for _ in range(rnd.randrange(12))) for _ in range(3)]
        docs.append((i, f" {parts[0]} {rnd.choice(passage)}  {parts[1]} {rnd.choice(passage)} {parts[2]}"))
    docs += [(200, docs[3][1]), (201, docs[3][1]), (5, docs[3][1]), docs[9], docs[9], (202, None), (203, ""),
             (None, passage[0]), (204, "a " * 500), (205, "a " * 400), (206, "a b")]
    rnd.shuffle(docs)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int")
    got = remove_repeats(frame, window=10, phrase=3).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, 10)
    assert remove_repeats(frame.limit(0)).count() == 0


def test_whole_table(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, documents_without_repeats(spark, odd_dir).collect()), key=repr) == expected(docs, 50)
