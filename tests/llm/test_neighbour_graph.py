"""Recall against brute force, exact scores, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from tierlake.llm.neighbour_graph import nearest_embeddings, nearest_vectors


def recall(rows, key, ids, vectors, queries):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    at = {i: n for n, i in enumerate(ids)}
    found, hits = {}, 0
    for r in rows:
        found.setdefault(r.query_id, []).append((r["rank"], r[key], r.score))
    assert sorted(found) == sorted(queries)
    for q, got in found.items():
        near = unit @ unit[at[q]]
        near[at[q]] = -2
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, min(5, len(ids) - 1) + 1))
        assert all(abs(near[at[i]] - s) < 1e-9 for _, i, s in got)
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len({i for _, i, _ in got} & {ids[i] for i in np.argsort(-near, kind="stable")[:5]})
    return hits / (5 * len(found))


def test_recall_of_whole_table(spark, sf_medium):
    rows = spark.read.parquet(f"{sf_medium}/embeddings.parquet").collect()
    ids = [r.vec_id for r in rows]
    found = nearest_embeddings(spark, sf_medium).collect()
    vectors = np.array([r.embedding for r in rows], np.float64)
    assert recall(found, "vec_id", ids, vectors, [i for i in ids if i % 50 == 0]) >= 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(20)] + [(30, [0.0, 1.0]), (31, [2.0, 0.1]), (31, [2.0, 0.1])]
    rows += [(40, None), (50, []), (60, [0.0, 0.0]), (70, [1.0, nan]), (80, [inf, 1.0]), (90, [1.0, None]),
             (None, [1.0, 0.0]), (100, [1.0, 2.0, 3.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = nearest_vectors(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in got} == {0, 10, 30}
    assert [r.vec_id for r in got if r.query_id == 10] == [0, 1, 2, 3, 4]
    assert [r.vec_id for r in got if r.query_id == 30] == [31, 0, 1, 2, 3]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0
