"""Approximate nearest neighbours by cosine on a neighbour graph.

The graph starts from buckets of random hyperplanes and is refined by NN-descent: a join
brings the neighbours of each vector together, and whoever turns out close there becomes a
neighbour in turn.  Queries walk the graph greedily, each round expanding the best vectors
that they have seen.  Rough copies of the vectors, one byte for each component, serve to
build the graph; queries are scored on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tierlake.llm.groups import by_task, whole_groups
from tierlake.llm.shared_files import stored


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _rough(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes, and the bucket of each vector in every hyperplane table."""
    for b in batches:
        v = _vectors(b.column("vector"))
        v /= np.abs(v).max(1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        planes = np.random.default_rng(3).normal(size=(v.shape[1], tables * bits))
        sides = (v @ planes > 0).reshape(len(v), tables, bits)
        codes = (sides * (1 << np.arange(bits))).sum(2) * tables + np.arange(tables)
        small = np.round(v / np.abs(v).max(1, keepdims=True) * 127).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [b.column("id"), pa.array([x.tobytes() for x in small], pa.binary()),
             pa.array(codes.tolist(), pa.list_(pa.int64()))], names=["id", "rough", "codes"])


def _compare(batches: Iterator[pa.RecordBatch], best: int) -> Iterator[pa.RecordBatch]:
    """For each member, up to ``best`` members of its task that are closer than its ``floor``."""
    for table, bounds in whole_groups(batches, "task"):
        ids = table.column("id").to_numpy()
        v = np.frombuffer(b"".join(table.column("rough").to_pylist()), np.int8).reshape(len(ids), -1).astype(np.float32)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        floor = table.column("floor").to_numpy()
        size, out = np.diff(bounds), []
        for n in np.unique(size[size > 1]):  # groups of one size are compared together
            starts = bounds[:-1][size == n]
            for part in np.array_split(starts, max(1, len(starts) * n * n // 2_000_000)):
                rows = part[:, None] + np.arange(n)
                near = np.einsum("gid,gjd->gij", v[rows], v[rows], optimize=True)
                near[:, np.arange(n), np.arange(n)] = -2
                k = min(best, n - 1)
                top = np.argpartition(-near, k - 1, axis=2)[:, :, :k]
                other = ids[rows][np.arange(len(part))[:, None, None], top]
                score = np.take_along_axis(near, top, 2)
                closer = score > floor[rows][:, :, None]
                out.append((np.broadcast_to(ids[rows][:, :, None], score.shape)[closer], other[closer], score[closer]))
        if out:
            a, b, s = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(s.astype(np.float64))], names=["a", "b", "s"])


def nearest(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` best distinct neighbours of each vector."""
    rank = F.row_number().over(W.partitionBy("a").orderBy(F.desc("s"), "b"))
    return edges.groupBy("a", "b").agg(F.max("s").alias("s")).withColumn("r", rank).where(F.col("r") <= degree).drop("r")


def neighbour_graph(points: DataFrame, degree: int = 32, most_rounds: int = 5, settled: float = 0.05,
                    tables: int = 10, bucket_rows: int = 128) -> DataFrame:
    """Edges ``a``, ``b``, ``s`` to about ``degree`` close vectors for each of ``points``.

    ``points`` has ``id`` and ``vector``, distinct usable vectors of one length.  Rounds end when
    one changes less than the share ``settled`` of the edges.
    """
    n = points.count()
    bits = max(0, (n // bucket_rows).bit_length())
    rough = stored(points.mapInArrow(lambda it: _rough(it, tables, bits), "id long, rough binary, codes array<long>"), "rough-vectors")
    coded = rough.select("id", "rough", F.explode("codes").alias("code"))
    sizes = coded.groupBy("code").agg(F.count(F.lit(1)).alias("size"))
    share = F.pmod(F.xxhash64("id", "code"), F.ceil(F.col("size") / (2 * bucket_rows)))  # split full buckets
    start = coded.join(sizes, "code").select(F.xxhash64("code", share).alias("task"), "id", "rough", F.lit(-2.0).alias("floor"))
    shape = "a long, b long, s double"
    edges = stored(nearest(by_task(start).mapInArrow(lambda it: _compare(it, degree // 4), shape), degree), "graph")
    for number in range(most_rounds):
        back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "s")
        # Of those that point to a vector, another sample takes part in each round.
        drawn = F.row_number().over(W.partitionBy("a").orderBy(F.xxhash64("b", F.lit(number))))
        back = back.withColumn("r", drawn).where(F.col("r") <= degree).drop("r")
        around = edges.union(back).select(F.col("a").alias("task"), F.col("b").alias("id")).distinct()
        worst = edges.groupBy(F.col("a").alias("id")).agg(
            F.when(F.count(F.lit(1)) >= degree, F.min("s")).otherwise(-2.0).alias("floor"))
        members = rough.select("id", "rough").join(worst, "id")
        met = by_task(around.join(members, "id")).mapInArrow(lambda it: _compare(it, degree // 3), shape)
        new = stored(nearest(edges.union(met), degree), "graph")
        changed = new.join(edges, ["a", "b"], "left_anti").count()
        edges = new
        if changed <= settled * degree * n:
            break
    return edges


def search(queries: DataFrame, points: DataFrame, graph: DataFrame, k: int, width: int = 40,
           rounds: int = 5) -> DataFrame:
    """``query``, ``id``, ``score`` of the best vectors found for each query.

    ``queries`` has ``query``, ``vector`` and ``start``, the vector to begin from.  Each round
    expands the ``width`` best vectors not expanded yet, over edges in both directions.
    """
    wanted = stored(queries.select("query", F.col("vector").alias("wanted"), norm(F.col("vector")).alias("long")), "wanted")
    if queries.count() <= 20_000:
        wanted = F.broadcast(wanted)
    places = stored(points.select("id", "vector", norm(F.col("vector")).alias("size")), "places")
    ways = stored(graph.select("a", "b").union(graph.select("b", "a")).distinct(), "ways")

    def scored(pairs: DataFrame) -> DataFrame:
        score = dot(F.col("wanted"), F.col("vector")) / (F.col("long") * F.col("size"))
        return pairs.join(places, "id").join(wanted, "query").select("query", "id", score.alias("score"))

    seen = stored(scored(queries.select("query", F.col("start").alias("id"))).withColumn("done", F.lit(False)), "seen")
    rank = F.row_number().over(W.partitionBy("query", "done").orderBy(F.desc("score"), "id"))
    best = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    for _ in range(rounds):
        ranked = seen.withColumn("r", rank).withColumn("now", ~F.col("done") & (F.col("r") <= width))
        new = ranked.where("now").join(ways, F.col("id") == F.col("a")).select("query", F.col("b").alias("id")).distinct() \
            .join(seen, ["query", "id"], "left_anti")
        seen = stored(ranked.select("query", "id", "score", (F.col("done") | F.col("now")).alias("done"))
                      .union(scored(new).withColumn("done", F.lit(False))), "seen")
    return seen.withColumn("r", best).where(F.col("r") <= k).drop("r", "done")


def nearest_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                    k: int = 5, **options) -> DataFrame:
    """``query_id``, ``rank`` from 1, the neighbour's key and its cosine ``score``.

    Every row takes part but those whose vector is null, empty, zero, holds a null or a
    number that is not finite, or has another length than the most common one.  Equal vectors
    are one point of the graph; ties go to the smaller key.  A query is no neighbour of itself.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("is_query"), F.col(vector).alias("vector")) \
        .where(usable(F.col(vector)) & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0)).dropDuplicates(["id"])
    # A class of equal vectors needs no more than its first k + 1 members in any answer.
    rank = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    members = stored(rows.withColumn("r", rank).where(F.col("r") <= k + 1), "members")
    points = members.where("r = 1").select("id", "vector")
    classes = members.select("vector", F.first_value("id").over(W.partitionBy("vector").orderBy("id")).alias("point"), "id")
    asked = stored(rows.where("is_query").join(members.where("r = 1").select("vector", F.col("id").alias("start")), "vector")
                   .select(F.col("id").alias("query"), "vector", "start"), "queries")
    graph = neighbour_graph(points, **options)
    found = search(asked, points, graph, k + 1)
    near = found.join(classes.select("point", F.col("id").alias("other")), F.col("id") == F.col("point")).where("other != query")
    order = W.partitionBy("query").orderBy(F.desc("score"), "other")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("query").alias("query_id"), "rank", F.col("other").alias(key), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest rows for each row whose id is divisible by 50."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
