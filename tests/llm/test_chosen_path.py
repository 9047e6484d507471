"""Links and groups against all pairs; texts are made-up words."""

import random
from itertools import combinations

from tierlake.llm.chosen_path import linked_documents, one_of_each_group, similar_documents


def grams(text):
    w = (text or "").encode().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def expected(docs, threshold=0.8):
    least = {}
    for k, t in docs:
        if k is not None:
            least[t or ""] = min(least.get(t or "", k), k)
    sets = {k: grams(t) for t, k in least.items()}
    links, root = dict.fromkeys(sets, 0), {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    tokens = {}
    for k, g in sets.items():
        for x in g:
            tokens.setdefault(x, []).append(k)
    for a, b in {p for ks in tokens.values() for p in combinations(sorted(ks), 2)}:
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return sorted((k, least[t or ""], links[least[t or ""]], find(least[t or ""])) for k, t in docs if k is not None)


def texts(rnd, groups, copies):
    docs = []
    for _ in range(groups):
        base = [str(rnd.randrange(10 ** 6)) for _ in range(rnd.randrange(3, 120))]
        for _ in range(rnd.randrange(1, copies)):
            words = list(base)
            for _ in range(rnd.randrange(3)):
                words[rnd.randrange(len(words))] = "x"
            docs.append(" ".join(words))
    return docs


def test_links_equal_all_pairs(spark):
    rnd = random.Random(8)
    docs = list(enumerate(texts(rnd, 60, 8) + texts(rnd, 1, 2) * 30 + ["", None, " a ", "a", "same\nfive words are here", "same five words are here"]))
    frame = spark.createDataFrame([*docs, (None, docs[0][1])], "doc_id long, text string")
    got = similar_documents(frame, bucket_rows=5).where("doc_id is not null").collect()
    assert sorted(map(tuple, got)) == expected(docs)


def test_pairs_in_split_buckets_are_found(spark):
    rnd = random.Random(3)
    docs = []
    for i in range(700):  # pairs at a similarity of exactly 0.8: 40 of 50 n-grams
        words = [str(rnd.randrange(10 ** 9)) for _ in range(49)]
        docs += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:24], "x", *words[25:]]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert similar_documents(frame, bucket_rows=1).where("n_links = 0").count() <= 2 * 2


def test_one_document_of_each_group_stays(spark):
    words = " ".join(map(str, range(100)))
    docs = [(3, words, "a"), (1, words + " x", "b"), (2, words, None), (4, "other text", "c"), (4, "other text", "c"),
            (None, "other text", "d"), (None, "third text", "e"), (7, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, class_id string")
    kept = one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("text is not null").collect()) == [
        (0, "third text"), (1, words + " x"), (4, "other text")]
    assert kept.where("doc_id = 7").count() == 1
    assert one_of_each_group(frame.limit(0)).count() == 0


def test_whole_table(spark, odd_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    got = sorted(map(tuple, linked_documents(spark, odd_dir).collect()))
    want = expected(docs)
    assert len(got) == len(want) and sum(g != w for g, w in zip(got, want)) <= 2
