"""Whitening against a plain eigendecomposition of the covariance."""

import numpy as np
import pytest

from tierlake.llm.whitening import bidiagonalise, fit, whitened_components


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [2, 1, 0, 0, 0], [0, 0, 0, 0, 0],
                                    [1e4, 1, 1, 1e-3, 0]])
def test_singular_values(values):
    rng = np.random.default_rng(5)
    u, _ = np.linalg.qr(rng.standard_normal((40, 5)))
    v, _ = np.linalg.qr(rng.standard_normal((5, 5)))
    x = u * np.array(values, float) @ v.T
    right, found = bidiagonalise(lambda z: x.T @ (x @ z), 5, 5)
    assert np.allclose(found, values, atol=1e-9 * max(values))
    assert np.allclose(right.T @ right, np.eye(5), atol=1e-12)
    assert np.allclose(np.linalg.norm(x @ right, axis=0), values, atol=1e-9 * max(values))


def plain(cells, components):
    n = len(cells)
    centred = cells - cells.mean(0)
    e, v = np.linalg.eigh(centred.T @ centred / n)
    keep = np.argsort(-e)[:components]
    keep = keep[e[keep] > 1e-9 * e.max()]
    return centred @ v[:, keep] / np.sqrt(e[keep]), e[keep] / e.sum()


def check(rows, vectors):
    cells = np.floor(64 * np.array([vectors[i] for i in sorted(vectors)], np.float64)) + 1000000
    expected, shares = plain(cells, 32)
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(found) == len(rows) == expected.size
    whole = [[int(c) for c in row] for row in cells]
    sums = [sum(c) for c in zip(*whole)]
    for k, share in enumerate(shares):
        own = [found[i, k + 1] for i in sorted(vectors)]
        y = np.array([r.whitened for r in own])
        sign = np.sign(y @ expected[:, k])
        assert np.allclose(y, sign * expected[:, k], atol=1e-6)
        assert all(abs(r.explained / share - 1) < 1e-9 and r.identity_error < 1e-9 for r in own)
    for i, row in zip(sorted(vectors), whole):
        assert found[i, 1].deviation == sum((len(whole) * x - s) ** 2 for x, s in zip(row, sums))


def test_table_with_odd_rows(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/embeddings.parquet").dropDuplicates(["vec_id"])
    vectors = {r.vec_id: r.embedding for r in df.collect()
               if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)}
    check(whitened_components(df).collect(), vectors)


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>, component string"
    rows = [(1, [1.0, 2.0, 0.5], "x"), (2, [0.0, 2.0, 0.25], None), (3, None, "x"), (4, [1.0, None, 2.0], "x"),
            (5, [float("nan"), 0.0, 1.0], "x"), (6, [float("inf"), 0.0, 1.0], "x"), (7, [-3.0, 2.0, 1.0], "x"), (8, [], "x")]
    df = spark.createDataFrame(rows, schema)
    check(whitened_components(df).collect(), {r[0]: r[1] for r in rows if r[0] in (1, 2, 7)})
    assert whitened_components(df.limit(0)).count() == 0
    assert whitened_components(df.where("vec_id = 1")).count() == 0  # one row has no variance
    with pytest.raises(ValueError):
        fit(df.where("vec_id in (1, 8)"), "embedding")
