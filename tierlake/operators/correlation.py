"""Correlations of every pair of measures, by value and by rank, whatever is missing where."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators.positions import totals_within


def _correlation(x: Column, y: Column, n: Column) -> Column:
    """Of centred values, each counted ``n`` times; NULL where one of them never differs."""
    return F.try_divide(F.sum(n * x * y), F.sqrt(F.sum(n * x * x)) * F.sqrt(F.sum(n * y * y)))


def pair_correlations(rows: DataFrame, measures: list[str]) -> DataFrame:
    """One row per pair of different ``measures``: ``n``, ``pearson`` and ``spearman``.

    ``measure_a`` comes before ``measure_b`` in the alphabet.  Only rows with both values count.
    ``spearman`` correlates ranks among these rows; equal values share the mean of their ranks.
    Both are NULL if a measure has fewer than two values.  Equal pairs of values are counted
    first, and ranks come from running totals over sorted values, so no pair of measures
    passes through one task.
    """
    values = {m: F.col(m).cast("double") for m in measures}
    pairs = F.array(*[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                               values[a].alias("x"), values[b].alias("y")) for a, b in combinations(sorted(measures), 2)])
    key = ["measure_a", "measure_b"]
    counted = (rows.select(F.explode(pairs).alias("p")).select("p.*").dropna(subset=["x", "y"])
               .groupBy(*key, "x", "y").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    pair = F.concat_ws("\n", *key)

    def ranks(side: str) -> DataFrame:
        """Mean rank of each value of one side."""
        margin = counted.groupBy(pair.alias("pair"), side).agg(F.sum("n").alias("_n"))
        ends = totals_within(margin, "pair", side, "_n", "_end")
        return ends.select("pair", side, (F.col("_end") - (F.col("_n") - 1) / 2).alias(f"rank_{side}"))

    ranked = (counted.withColumn("pair", pair).join(ranks("x"), ["pair", "x"]).join(ranks("y"), ["pair", "y"]))
    means = counted.groupBy(*key).agg(
        F.sum("n").alias("total"), *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"mean_{c}") for c in "xy"],
        *[(F.min(c) == F.max(c)).alias(f"flat_{c}") for c in "xy"])
    x, y = (F.when(~F.col(f"flat_{c}"), F.col(c) - F.col(f"mean_{c}")) for c in "xy")
    rank_x, rank_y = (F.when(~F.col(f"flat_{c}"), F.col(f"rank_{c}") - (F.col("total") + 1) / 2) for c in "xy")
    found = ranked.join(F.broadcast(means), key).groupBy(*key).agg(  # a row of means per pair of measures
        F.sum("n").alias("n"), _correlation(x, y, F.col("n")).alias("pearson"),
        _correlation(rank_x, rank_y, F.col("n")).alias("spearman"))
    names = rows.sparkSession.createDataFrame(list(combinations(sorted(measures), 2)), "measure_a string, measure_b string")
    return names.join(found, key, "left").fillna(0, ["n"])
