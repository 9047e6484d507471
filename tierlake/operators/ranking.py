"""Ranking, shares and top-k over aggregated rows.

These run after an aggregate, so their inputs hold one row per group.  The
unpartitioned windows below therefore see a number of rows bounded by the group
count, never by the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_column(df: DataFrame, name: str) -> str:
    """Return ``name`` if it is a column of ``df``; raise ``ValueError`` otherwise."""
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}; expected one of {df.columns}")
    return name


def rank_with_others(df: DataFrame, label: str, sort: str, n: int,
                     others: str = "others", rank_col: str = "_rank") -> DataFrame:
    """Rank groups by ``sort`` (descending, NULLs last, ties by ``label``) and
    relabel those past ``n`` as ``others``; the rank is kept in ``rank_col``."""
    check_column(df, sort)
    w = Window.orderBy(F.col(sort).desc_nulls_last(), F.col(label).asc_nulls_last())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.withColumn(
        label, F.when(F.col(rank_col) <= n, F.col(label)).otherwise(F.lit(others)))


def share_of_total(value: str, within=()) -> Column:
    """``value`` divided by its sum over the rows sharing ``within`` (all rows if empty).

    NULL values are ignored in the sum; the share is NULL when the sum is 0 or NULL.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(value)).over(w)
    return F.try_divide(F.col(value).cast("double"), total.cast("double"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First ``k`` rows by ``order``: a per-partition top-k merged on one task."""
    return df.orderBy(*order).limit(k)
