"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of rows.  Block ``j`` of a source with weight ``w`` is released
at slot ``floor(j / w)`` and due at slot ``ceil((j + 1) / w)``; every slot goes to the released
block that is due first.  While all sources last, each has had its target share of the
blocks at every moment, to within less than one block.

The rule is applied at three levels.  First it deals out long stretches, from the real weights
over the whole length: a million slots each, so that they stay few for any input.  Then each of
these is cut into short stretches, and the slots inside those are dealt, all of them at the same
time.  Each level is off by less than one block, so blocks have a third of the rows that a source
may be off by.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCKS_PER_TASK = 100_000


def stretches(blocks: np.ndarray, weights: np.ndarray, slots: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """First slot of each stretch, with the blocks that each source had before and gets in it.

    A stretch has up to ``slots`` slots, and ends where a source runs out; the others then
    share its slots by their weights.
    """
    ends = np.r_[0, np.unique(blocks / weights)]
    at = np.array([np.minimum(blocks, weights * v).sum() for v in ends])
    total = int(blocks.sum())
    cuts = np.unique(np.r_[np.arange(0, total, slots), np.floor(at + 1e-6).astype(np.int64), total])
    had, out = np.zeros(len(blocks), np.int64), []
    for start, end in zip(cuts[:-1], cuts[1:]):
        ideal = np.minimum(blocks, weights * np.interp(end, at, ends))
        now = np.maximum(np.floor(ideal + 1e-6).astype(np.int64), had)
        released = (now < ideal - 1e-6) & (now < blocks)
        order = np.lexsort(((now + 1) / weights, ~released, now >= blocks))
        now[order[:end - now.sum()]] += 1
        out.append((int(start), had, now - had))
        had = now
    return out


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cut(parts: Column, length: Column, slots: int) -> Column:
    """Blocks that each part has had at the end of every ``slots`` slots of a long stretch."""
    def step(state: Column, k: Column) -> Column:
        end = F.least((k + 1) * slots, length)

        def given(now: Column) -> Column:
            released = F.filter(F.transform(parts, lambda p, i: F.when(
                F.get(now, i) * length < p["share"] * end,
                F.struct(((F.get(now, i) + 1) * length / p["share"]).alias("due"), i.alias("part")))), lambda x: x.isNotNull())
            left = end - F.aggregate(now, F.lit(0).cast("long"), lambda a, n: a + n)
            first = F.transform(F.slice(F.sort_array(released), F.lit(1), left.cast("int")), lambda x: x["part"])
            return _bound(first, lambda f: F.transform(now, lambda n, i: n + F.array_contains(f, i).cast("long")))

        due = F.transform(parts, lambda p, i: F.greatest(F.floor(p["share"] * end / length), F.get(state["had"], i)))
        return _bound(_bound(due, given), lambda had: F.struct(had.alias("had"), F.array_append(state["out"], had).alias("out")))

    nothing = F.transform(parts, lambda p: F.lit(0).cast("long"))
    start = F.struct(nothing.alias("had"), F.array(nothing).alias("out"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor((length - 1) / slots)), start, step, lambda s: s["out"])


def _dealt(parts: Column, length: Column) -> Column:
    """Part and turn of each slot of a stretch, earliest deadline first."""
    def step(state: Column, t: Column) -> Column:
        def due(p: Column, i: Column) -> Column:
            done = F.get(state["done"], i)
            return F.when((done < p["share"]) & (F.floor(done * length / p["share"]) <= t),
                          F.struct(F.ceil((done + 1) * length / p["share"]).alias("due"), i.alias("part"), done.alias("turn")))
        first = F.array(F.array_min(F.transform(parts, due)))
        return F.get(F.transform(first, lambda x: F.struct(
            F.transform(state["done"], lambda d, j: d + F.when(j == x["part"], F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))).alias("done"),
            F.array_append(state["out"], F.struct(x["part"].alias("part"), x["turn"].alias("turn"))).alias("out"))), F.lit(0))

    start = F.struct(F.transform(parts, lambda p: F.lit(0).cast("long")).alias("done"),
                     F.array().cast("array<struct<part: int, turn: bigint>>").alias("out"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), length - 1), start, step, lambda s: s["out"])


def schedule(spark: SparkSession, blocks: Mapping[str, int], weights: Mapping[str, float], slots: int) -> DataFrame:
    """``_source``, ``_block`` and ``slot`` of every block.

    Short stretches have ``slots`` slots, long ones the square of that.
    """
    names = sorted(blocks)
    total = sum(weights[s] for s in names) or 1.0
    share = np.array([max(weights[s] / total, 1e-9) for s in names])
    plan = [(start, names[i], int(had[i]), int(gets[i]))
            for start, had, gets in stretches(np.array([blocks[s] for s in names]), share, slots ** 2) for i in np.flatnonzero(gets)]
    table = pa.table(dict(zip(("start", "source", "had", "share"), map(list, zip(*plan)))))
    long = spark.createDataFrame(table).groupBy("start").agg(
        F.sort_array(F.collect_list(F.struct("source", "had", "share"))).alias("parts"), F.sum("share").alias("length"))
    ends = long.withColumn("ends", _cut(F.col("parts"), F.col("length"), slots))
    short = ends.select("start", "parts", "length", "ends", F.explode(F.sequence(F.lit(1), F.size("ends") - 1)).alias("k")).select(
        (F.col("start") + (F.col("k") - 1) * slots).alias("start"),
        F.least(F.lit(slots).cast("long"), F.col("length") - (F.col("k") - 1) * slots).alias("length"),
        F.filter(F.transform("parts", lambda p, i: F.struct(
            p["source"].alias("source"), (p["had"] + F.get(F.get("ends", F.col("k") - 1), i)).alias("had"),
            (F.get(F.get("ends", F.col("k")), i) - F.get(F.get("ends", F.col("k") - 1), i)).alias("share"))),
            lambda p: p["share"] > 0).alias("parts"))
    parts = short.repartition(sum(blocks.values()) // BLOCKS_PER_TASK + 1, "start")
    dealt = parts.select("start", "parts", F.posexplode(_dealt(F.col("parts"), F.col("length"))).alias("t", "x"))
    part = F.get("parts", F.col("x.part"))
    return dealt.select(part["source"].alias("_source"), (part["had"] + F.col("x.turn")).alias("_block"),
                        (F.col("start") + F.col("t")).alias("slot"))


def mix(docs: DataFrame, source: str = "source", key: str = "doc_id",
        weights: Mapping[str, float] | None = None, block_rows: int = 16, slots: int = 1000,
        smoothing: float = 0.7, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``slot`` and ``place``: sorted by them, rows are interleaved by target weight.

    Without ``weights``, a source's weight is its number of rows to the power ``smoothing``.
    Every row is placed once, in an order within its source that follows a hash of the key;
    sources that outlast the others fill the end.  A null source is the source ``''``.
    ``slots`` is the length of a short stretch; a source missing in ``weights`` is an error.
    """
    named = docs.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    counts = {r[0]: r[1] for r in named.groupBy("_source").count().collect()}
    if not counts:
        return docs.withColumns({"slot": F.lit(None).cast("long"), "place": F.lit(None).cast("long")})
    if weights is not None and (missing := set(counts) - set(weights)):
        raise ValueError(f"no weight for {sorted(missing)}")
    target = {s: weights[s] if weights is not None else n ** smoothing for s, n in counts.items()}
    rows = max(1, block_rows // 3)
    planned = schedule(docs.sparkSession, {s: -(-n // rows) for s, n in counts.items()}, target, slots)

    # Ranks within a source, also one that holds most rows: count in buckets of the hash
    # order, then number the rows of each bucket from where the ones before it end.
    bits = max(3, (sum(counts.values()) // rows_per_bucket).bit_length() + 3)
    hashed = named.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(1)), 1)) \
        .withColumn("_bucket", F.shiftright("_hash", 63 - bits))
    before = W.partitionBy("_source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = hashed.groupBy("_source", "_bucket").count().select(
        "_source", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = W.partitionBy("_source", "_bucket").orderBy("_hash", key)
    ranked = hashed.withColumn("_rank", F.row_number().over(inside) - 1).join(offsets, ["_source", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))

    return ranked.withColumn("_block", F.floor(F.col("_rank") / rows)).join(planned, ["_source", "_block"]).select(
        *docs.columns, "slot", (F.col("_rank") % rows).alias("place"))


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """Rows of ``docs``, sorted across partitions in mixed order; columns stay as they are."""
    order = ["_slot", "_place"]
    mixed = mix(docs, **options).withColumnsRenamed({"slot": "_slot", "place": "_place"})
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of every document when sources are mixed by smoothed size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix(docs)
