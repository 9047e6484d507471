"""Segments of members with similar support and activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.plans.activity_reports import user_activity_summary
from tierlake.plans.bronze import Layers
from tierlake.plans.member_reports import support_of
from tierlake.plans.warehouse import new_run_dir

MEASURES = ("campaign_support", "lifetime_support", "n_comments", "n_ballots")


def segment_rows(members: DataFrame, k: int = 4, measures=MEASURES, starts: int = 8) -> DataFrame:
    """Add ``segment``, 0 to k - 1 by falling mean of the first measure, to every row.

    Rows are compared by ln(1 + measure), scaled to mean 0 and deviation 1 (a constant
    measure becomes 0).  Equal rows are one weighted point, so they share a segment, and
    the best of ``starts`` clusterings is kept.  With fewer than two different rows or a
    ``k`` of 1 all rows are in segment 0.  ``members`` is read several times: pass a stored table.
    """
    logs = {m: F.log1p(F.col(m).cast("double")) for m in measures}
    stats = members.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(m) for m, c in logs.items()]).first()
    scaled = [(c - mean) / deviation if deviation and deviation > 1e-12 else F.lit(0.0)
              for c, (mean, deviation) in zip(logs.values(), stats)]
    points = members.groupBy(*measures).agg(F.count(F.lit(1)).cast("double").alias("_n")) \
        .withColumn("_point", array_to_vector(F.array(*scaled)))
    if k < 2 or points.limit(2).count() < 2:
        return members.withColumn("segment", F.lit(0))
    points = points.persist()
    try:
        models = [KMeans(k=k, featuresCol="_point", weightCol="_n", predictionCol="_cluster", seed=seed,
                         maxIter=200, tol=1e-6).fit(points) for seed in range(starts)]
        best = min(models, key=lambda m: (-len(set(map(tuple, m.clusterCenters()))), m.summary.trainingCost))
    finally:
        points.unpersist()
    placed = best.transform(points)
    order = placed.groupBy("_cluster").agg(
        (F.sum(F.col(measures[0]) * F.col("_n")) / F.sum("_n")).alias("_mean"))
    numbered = order.select("_cluster", (F.row_number().over(
        Window.orderBy(F.col("_mean").desc(), "_cluster")) - 1).alias("segment"))  # k rows
    found = placed.join(F.broadcast(numbered), "_cluster").select(*measures, "segment")
    return members.join(found, list(measures)).select(*members.columns, "segment")


def member_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Segment of every current member by support dollars, comments and ballots."""
    support = support_of(Layers(spark, data_dir).users).groupBy("id_oid").agg(*[
        F.greatest(F.max(m), F.lit(0.0)).alias(m) for m in MEASURES[:2]])
    activity = user_activity_summary(spark, data_dir).select("id_oid", *MEASURES[2:])
    folder = new_run_dir(spark, "member-measures")
    support.join(activity, "id_oid").write.parquet(folder)
    return segment_rows(spark.read.parquet(folder), k)
