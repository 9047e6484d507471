"""Shards of nearly equal size by sampled splitters.

Keys are sampled with a chance that follows their rows' size; quantiles of the sample cut
the key space into ranges of similar weight, and ranges that turn out overfull are sampled
and cut again.  The exact sizes of the ranges then give every row its place in the whole key
order, and shard borders are cut inside the ranges they fall into, so that shard sizes
differ by about one row.
"""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.llm.shared_files import stored


def _range_of(rows: DataFrame, keys: list[str], splitters: list[tuple]) -> Column:
    """Number of splitters at or below the row's key, by binary search in a constant."""
    if not splitters:
        return F.lit(0)
    fields = T.StructType([T.StructField(f"k{i}", rows.schema[k].dataType) for i, k in enumerate(keys)])
    plain = lambda v: str(v) if isinstance(v, (datetime.date, Decimal)) else v
    text = json.dumps([{f"k{i}": plain(v) for i, v in enumerate(s)} for s in splitters])
    cuts = F.from_json(F.lit(text), T.ArrayType(fields))
    key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])

    def halve(state: Column, _: Column) -> Column:
        middle = F.shiftright(state["low"] + state["high"], 1)
        closed, right = state["low"] >= state["high"], F.get(cuts, middle) <= key
        return F.struct(F.when(~closed & right, middle + 1).otherwise(state["low"]).alias("low"),
                        F.when(closed | right, state["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.lit(len(splitters)).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(splitters).bit_length())), start, halve,
                       lambda s: s["low"])


def splitters(rows: DataFrame, keys: list[str], size: str, ranges: int, total: int,
              per_range: int = 20, seed: int = 11) -> list[tuple]:
    """Ascending key tuples that cut ``rows`` into about ``ranges`` ranges of similar size.

    About ``ranges * per_range`` keys reach the driver, whatever the number of rows.
    """
    chance = F.col(size) * F.lit(ranges * per_range / max(total, 1))
    sample = rows.where(F.rand(seed) < chance).select(*keys).orderBy(*keys).collect()
    cuts = [tuple(sample[len(sample) * i // ranges]) for i in range(1, ranges)] if sample else []
    return list(dict.fromkeys(cuts))


def shard(rows: DataFrame, n_shards: int, size: str, keys: list[str],
          rows_per_range: int = 250_000) -> DataFrame:
    """Add ``shard`` and ``slot`` (place within the shard, from 0 without gaps).

    Shards follow the order of ``keys``; ``size`` is a positive integer column.  Null keys
    come first.  Rows that agree in all keys stay in one range of the sort, so add a column
    that tells them apart where one key may hold many rows.
    """
    taken = {"_range", "_row", "_before", "_rows", "_size", "_first"} & set(rows.columns)
    if taken:
        raise ValueError(f"columns are already taken: {sorted(taken)}")
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    ranges = max(4 * n_shards, -(-n_rows // rows_per_range))
    cuts = splitters(rows, keys, size, ranges, total)
    for attempt in range(3):
        ranged = rows.withColumn("_range", _range_of(rows, keys, cuts))
        sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_size"))
        full = [r for r in sizes.collect() if r["_rows"] > 2 * rows_per_range]
        if not full:
            break
        inside = ranged.where(F.col("_range").isin([r["_range"] for r in full]))
        held, count = sum(r["_size"] for r in full), sum(r["_rows"] for r in full)
        more = splitters(inside, keys, size, 2 * -(-count // rows_per_range), held, seed=attempt)
        order = lambda cut: tuple((v is not None, v) for v in cut)
        merged = sorted({*cuts, *more}, key=order)
        if len(merged) == len(cuts):
            break
        cuts = merged
    ahead = W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)  # one row per range
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_size"),
                           F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows"))
    inside = W.partitionBy("_range").orderBy(*keys)
    placed = ranged.select("*", F.row_number().over(inside).alias("_row"),
                           F.sum(size).over(inside.rowsBetween(W.unboundedPreceding, 0)).alias("_before"))
    placed = placed.join(F.broadcast(offsets), "_range")
    middle = F.col("_size") + F.col("_before") - F.col(size) / 2
    placed = placed.select(
        *rows.columns, (F.col("_rows") + F.col("_row") - 1).alias("_row"),
        F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / max(total, 1))).cast("int").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # at most n_shards rows
    return placed.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Place of every document in shards of nearly equal bytes, in order of document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32")), "document-sizes")
    return shard(rows, n_shards, "size", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
