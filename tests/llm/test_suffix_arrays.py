"""Benchmark leaks against a plain search over every window."""

import random
import re

import pytest

from tierlake.llm.suffix_arrays import benchmark_matches, leaked_documents, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(text, items, window=10):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for i, t in items:
        w = WORD.findall(lower(t))
        size = min(window, len(w))
        for a in range(len(w) - size + 1) if w else ():
            for b in range(len(words) - size + 1):
                if words[b:b + size] == w[a:a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(i))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_matches_equal_a_plain_search(spark, block_chars):
    rnd = random.Random(3)
    word = lambda: rnd.choice(["a", "B", "ça", "d4", "É", "f"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 4, 5, 6, 7, 4, 4])]
    items += [(7, None), (8, ""), (9, "!!"), (10, items[0][1])]
    docs = [(i, " ".join(word() for _ in range(rnd.randrange(0, 60)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, items[2][1].lower()), (83, "- ".join(items[1][1].split()))]
    docs += [docs[5], (84, "a\x00b " * 20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_matches(frame, bench, window=4, block_chars=block_chars).collect()
    assert {r.doc_id for r in got} == {i for i, _ in docs}
    texts = dict(docs)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == expected(texts[r.doc_id], items, 4), texts[r.doc_id]


def test_longest_match_and_removal(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(1, "zero One two, three four five nine", "x"), (2, "one two three", "y")],
                                 "doc_id long, text string, n_words string")
    bench = spark.createDataFrame([("q", item)], "item_id string, text string")
    row = benchmark_matches(docs, bench, window=4).where("doc_id = 1").first()
    assert (row.longest_match, row.longest_item, row.longest_at) == (5, "q", 1)
    kept = without_leaks(docs, bench, window=4, block_chars=9)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def test_rows_with_repeated_or_no_ids_stay_apart(spark):
    docs = [(1, "a b c d e"), (1, "v w x y z"), (None, "a b c d v w x y"), (None, "q"), (1, "a b c d e")]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c d", "v w x y", "k l m n", "b c d v", "r s t u", "o o o o"])],
                                  "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    whole, cut = ([(r.doc_id, r.n_words, r.n_hit, r["items"], r.hits) for r in
                   benchmark_matches(frame, bench, window=4, block_chars=c).collect()] for c in (1000, 7))
    assert sorted(cut, key=repr) == sorted(whole, key=repr)
    assert sorted(c[1:3] for c in cut) == [(1, 0), (5, 4), (5, 4), (5, 4), (8, 8)]
    assert without_leaks(frame, bench, window=4, block_chars=7).collect() == [(None, "q")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, bench).first().n_hit == 0
    assert benchmark_matches(docs.limit(0), bench).count() == 0


def test_whole_table(spark, sf_small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    rows = leaked_documents(spark, sf_small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.n_words == len(WORD.findall(lower(docs[r.doc_id])))
    some = [r for r in rows if r.contaminated][:3] + rows[:3]
    assert any(r.contaminated for r in some)
    for r in some:
        assert (r.n_words, r.n_hit, r.n_items) == (lambda e: (e[0], e[1], len(e[2])))(
            expected(docs[r.doc_id], items))
