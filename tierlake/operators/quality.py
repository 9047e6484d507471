"""Data-quality findings as DataFrames, plus thin gates that raise on them.

Findings are computed with one aggregate each, so they scale with the data and
never bring rows to the driver; a gate only fetches the (bounded) first few
violations for its error message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.operators.versions import CONTENT


class QualityError(Exception):
    """Raised by a gate when its findings are not empty."""


def null_counts(df: DataFrame, columns) -> DataFrame:
    """One row per listed column: ``column_name``, ``n_nulls``, ``passed``.

    All listed columns appear, also with zero NULLs; an empty list gives no rows.
    The counts come from a single aggregate over the input.
    """
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, n_nulls bigint, passed boolean")
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                      for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    out = counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, n_nulls)")
    return out.withColumn("passed", F.col("n_nulls") == 0)


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    """Key values occurring more than once, with ``n_rows``; NULL parts group together."""
    key = list(key)
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def assert_no_nulls(df: DataFrame, columns) -> None:
    """Raise ``QualityError`` when any listed column holds a NULL."""
    bad = null_counts(df, columns).filter(~F.col("passed")).collect()
    if bad:
        detail = ", ".join(f"{r.column_name}={r.n_nulls}" for r in bad)
        raise QualityError(f"NULL values in gated columns: {detail}")


def assert_unique(df: DataFrame, key) -> None:
    """Raise ``QualityError`` when a key value occurs more than once."""
    sample = duplicate_keys(df, key).limit(5).collect()
    if sample:
        raise QualityError(f"duplicate keys {list(key)}, e.g. {[tuple(r) for r in sample]}")


def conflicting_rows(df: DataFrame, key, ignore=()) -> "Column":
    """True for rows whose key group holds more than one distinct row content.

    Content compares every column except the key and ``ignore``, or only ``_content``
    where rows have it.  It is computed as min != max of the row struct over the key window, which needs no
    collection of the group.
    """
    key = list(key)
    content = [CONTENT] if CONTENT in df.columns else [c for c in df.columns if c not in key and c not in ignore]
    row = F.struct(*[F.col(f"`{c}`") for c in content])
    w = Window.partitionBy(*key)
    return ~F.min(row).over(w).eqNullSafe(F.max(row).over(w))
