"""Whitening of vectors: uncorrelated components of unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.  Each
step is one Spark job, which multiplies the rows by a direction (Xv) and the result by the rows
again (XᵀXv); everything else works on a few vectors as long as one row.  New vectors on both
sides are made orthogonal to all earlier ones.  The singular values of the small bidiagonal
matrix are the deviations along the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TINY = 1e-12  # what is smaller than this share of the largest value is rounding


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned; ``directions`` has a column per component."""

    n: int
    shift: np.ndarray       # whole numbers near the means
    rest: np.ndarray        # sums of the rows less ``shift``
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float   # largest entry of the whitened rows' covariance less the identity

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.shift) - self.rest / max(self.n, 1)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances))


def bidiagonalise(gram: Callable[[np.ndarray], np.ndarray], size: int, steps: int,
                  seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (as columns) and singular values of X, largest first.

    ``gram(z)`` returns XᵀXz.  A left vector u = Xw is held as its w.  When the vectors found so
    far span all that can be reached from the first one, a random new direction goes on, so
    equal singular values are all found if there are as many steps as dimensions.
    """
    rng = np.random.default_rng(seed)
    right = np.zeros((size, 0))
    left, images = np.zeros((size, 0)), np.zeros((size, 0))  # w and Xᵀu of each left vector
    diagonal, above = [], []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - right @ (right.T @ x)
        return x

    v, beta = rng.standard_normal(size), 0.0
    v /= np.linalg.norm(v)
    for step in range(min(steps, size)):
        right = np.c_[right, v]
        w = v - beta * left[:, -1] if step else v
        image = gram(w)
        h = left.T @ image
        w, image = w - left @ h, image - images @ h
        alpha = float(np.sqrt(max(w @ image, 0.0)))
        if alpha <= TINY * max(diagonal, default=0.0) or alpha == 0:
            alpha, w, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, image = w / alpha, image / alpha
        left, images = np.c_[left, w], np.c_[images, image]
        diagonal.append(alpha)
        v = orthogonal(image - alpha * v)
        beta = float(np.linalg.norm(v))
        if beta <= TINY * max(diagonal):
            v, beta = orthogonal(rng.standard_normal(size)), 0.0
        if step + 1 < size:
            v = v / np.linalg.norm(v)
        above.append(beta)
    _, values, turns = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return right @ turns.T, values


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds only finite numbers."""
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def fit(df: DataFrame, vector: str = "vector", components: int = 32, steps: int | None = None) -> Whitening:
    """Find the components of largest variance of all rows of ``usable_vectors``.

    All vectors must have one length.  By default there are as many steps as dimensions, which
    gives every component to double precision; fewer ``steps`` approximate the first ones.
    Directions without variance are no components, so there can be fewer than ``components``.
    The driver gets one row of sums from each task.
    """
    lengths = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if lengths[0] is None:
        none = np.zeros(0)
        return Whitening(0, none, none, np.zeros((0, 0)), none, 0.0, 0.0)
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors of {lengths[0]} to {lengths[1]} numbers")
    size = int(lengths[0])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"rows": [_matrix(b.column(0), size).tobytes()]})

    blocks = (df.select(F.col(vector).cast("array<double>").alias("vector"))
              .mapInArrow(pack, "rows binary").persist(StorageLevel.MEMORY_AND_DISK))

    def summed(of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for b in batches:
                for rows in b.column(0):
                    one = of_rows(np.frombuffer(rows.as_buffer(), np.float64).reshape(-1, size))
                    total = one if total is None else total + one
            if total is not None:
                yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})
        return np.sum([np.frombuffer(r.total) for r in blocks.mapInArrow(part, "total binary").collect()], axis=0)

    try:
        first = summed(lambda x: np.r_[len(x), x.sum(0)])
        n, shift = int(first[0]), np.rint(first[1:] / first[0])
        second = summed(lambda x: np.r_[(x - shift).sum(0), ((x - shift) ** 2).sum(0)])
        rest = second[:size]
        total = float((second[size:] / n - (rest / n) ** 2).sum())
        mean = rest / n

        def gram(z: np.ndarray) -> np.ndarray:
            def both(x: np.ndarray) -> np.ndarray:
                centred = (x - shift) - mean
                return centred.T @ (centred @ z)
            return summed(both)

        directions, values = bidiagonalise(gram, size, steps or size)
        real = min(components, int((values > 1e-9 * values[0]).sum())) if values[0] > 0 else 0
        found = Whitening(n, shift, rest, directions[:, :real], values[:real] ** 2 / n, total, 0.0)
        if not real:
            return found

        def moments(x: np.ndarray) -> np.ndarray:
            y = found.whitened(x)
            return np.r_[y.sum(0), (y.T @ y).ravel()]

        sums = summed(moments) / n
        covariance = sums[real:].reshape(real, real) - np.outer(sums[:real], sums[:real])
        error = float(np.abs(covariance - np.eye(real)).max())
        return Whitening(n, shift, rest, found.directions, found.variances, total, error)
    finally:
        blocks.unpersist()


def whiten(df: DataFrame, fitted: Whitening, vector: str = "vector", key: str = "vec_id") -> DataFrame:
    """Whitened form of every row: ``key``, ``whitened`` (a number per component) and ``deviation``.

    ``deviation`` is the sum over dimensions of (n * x - sum of all x) squared, exact for whole
    numbers, and null where it does not fit 64 bits.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column("vector"), len(fitted.shift))
            y = fitted.whitened(x)
            apart = fitted.n * (x - fitted.shift) - fitted.rest
            if (np.abs(apart).max(1, initial=0) ** 2 * apart.shape[1] < 2 ** 62).all():
                squares = (apart.astype(np.int64) ** 2).sum(1).tolist()
            else:
                exact = (sum(int(c) ** 2 for c in row) for row in apart)
                squares = [s if s < 1 << 63 else None for s in exact]
            ends = np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(y.ravel())),
                 pa.array(squares, pa.int64())], names=["key", "whitened", "deviation"])

    source = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    kind = source.schema["key"].dataType.simpleString()
    return (source.mapInArrow(convert, f"key {kind}, whitened array<double>, deviation long")
            .withColumnRenamed("key", key))


def whitened_components(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                        components: int = 32) -> DataFrame:
    """One row per vector and component, with what the component explains.

    The entries c of a vector count as the whole numbers floor(64 * c) + 1000000, so sums over
    any number of rows are exact.  Rows whose vector is null, empty or holds null or non-finite
    entries are left out; repeated rows and keys count and appear as often as they stand there.
    """
    cells = F.transform(F.col(vector).cast("array<double>"),
                        lambda c: F.floor(c * 64).cast("double") + F.lit(1e6))
    rows = usable_vectors(df, vector).select(F.col(key), cells.alias("cells"))
    fitted = fit(rows, "cells", components)
    shares = F.array(*[F.lit(float(e / fitted.total_variance)) for e in fitted.variances])
    return (whiten(rows, fitted, "cells", key)
            .select(key, "deviation", F.posexplode("whitened").alias("component", "whitened"))
            .select(key, (F.col("component") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("component")).cast("double").alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    return whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
