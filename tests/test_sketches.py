"""Approximate distinct counts: exact for small groups, close for large ones."""

from pyspark.sql import functions as F

from tierlake.operators.sketches import approx_distinct_by
from tierlake.plans import member_reports as mem


def test_small_groups_exact_large_groups_close(spark):
    df = spark.range(0, 60000).select(
        F.when(F.col("id") < 50000, F.lit("big")).when(F.col("id") < 50090, F.lit("mid"))
        .otherwise(F.lit(None)).alias("g"), (F.col("id") % 40000).alias("v"))
    got = {r.g: r.n for r in approx_distinct_by(df, "g", "v", "n").collect()}
    assert got["mid"] == 90
    assert abs(got[None] - 9910) / 9910 < 0.02
    assert abs(got["big"] - 40000) / 40000 < 0.05
