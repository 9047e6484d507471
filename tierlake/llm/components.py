"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.shared_files import stored


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``id`` and ``component`` (its least id) for every id in the edges ``a``, ``b``.

    Each round links every node's larger neighbours to its least neighbour, then its smaller
    ones, until only stars are left; the number of edges never grows.
    """
    both = lambda e: e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    now = stored(edges.select("a", "b").where("a != b").distinct(), name)
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    state = None
    while True:
        least = both(now).groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both(now).where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        joined = down.join(low, "a")
        now = stored(joined.select("a", F.col("m").alias("b")).union(
            joined.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a != b").distinct(), name)
        new = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            return nodes.join(now.select(F.col("a").alias("id"), "b"), "id", "left") \
                .select("id", F.coalesce("b", "id").alias("component"))
        state = new
