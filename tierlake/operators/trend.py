"""Least-squares linear trends per series, fitted on row position.

Each series is one label; x is the 0-based position of a row in date order, so
gaps in the dates are not counted.  The fit uses Spark's ``regr_slope`` and
``regr_intercept`` aggregates for every label in one job; nothing is pulled to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _positions(df: DataFrame, x_col: str, label_col: str) -> DataFrame:
    w = Window.partitionBy(label_col).orderBy(F.col(x_col).asc())
    return df.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))


def trend_coefficients(df: DataFrame, x_col: str, y_col: str, label_col: str) -> DataFrame:
    """Per label: ``n_points``, ``slope``, ``intercept``, first and last ``x_col`` value.

    A one-point series has slope 0 and its value as intercept; a NULL label is a
    series of its own.
    """
    p = _positions(df, x_col, label_col)
    y = F.col(y_col).cast("double")
    g = p.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, F.col("_x")).alias("_slope"),
        F.regr_intercept(y, F.col("_x")).alias("_intercept"),
        F.first(y).alias("_y0"),
        F.min(x_col).alias("first_date"),
        F.max(x_col).alias("last_date"),
    )
    single = F.col("n_points") == 1
    return g.select(
        label_col, "n_points",
        F.when(single, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(single, F.col("_y0")).otherwise(F.col("_intercept")).alias("intercept"),
        "first_date", "last_date",
    )


def append_linear_trend(df: DataFrame, x_col: str, y_col: str, label_col: str,
                        prefix: str = "linear ") -> DataFrame:
    """Input rows (y as double) plus one fitted row per input row, labelled
    ``prefix + label`` (``prefix + 'null'`` for a NULL label).

    The input is read once: the fit is an aggregate over each series' own rows.
    """
    series = Window.partitionBy(label_col)
    x, y = F.col("_x"), F.col(y_col).cast("double")
    single = F.count(F.lit(1)).over(series) == 1
    fitted = F.when(single, y).otherwise(F.regr_slope(y, x).over(series) * x + F.regr_intercept(y, x).over(series))
    label = F.col(label_col)
    lines = _positions(df, x_col, label_col).withColumn("_fitted", fitted).select(x_col, F.explode(F.array(
        F.struct(label.alias("label"), y.alias("y")),
        F.struct(F.concat(F.lit(prefix), F.coalesce(label, F.lit("null"))).alias("label"), F.col("_fitted").alias("y"))))
        .alias("_line"))
    return lines.select(x_col, F.col("_line.label").alias(label_col), F.col("_line.y").alias(y_col))
