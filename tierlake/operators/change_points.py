"""Segments of a series between which its level changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = 1e-9  # costs closer than this share of the total are equal


def best_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments of the cheapest division of ``values``.

    A division costs the squared distances to the segments' means plus ``penalty`` per segment.
    Of equally cheap ones the one with the fewest segments counts, then the one that is cut
    earlier.  Built up from the best divisions of all beginnings of the series.
    """
    n = len(values)
    shifted = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(shifted)], np.r_[0, np.cumsum(shifted ** 2)]
    slack = SAME * max(float(squares[-1]), 1.0)
    costs, cuts = np.zeros(n + 1), [[]]
    costs[0] = 0.0
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size, 0)
        total = costs[:end] + spread + penalty
        least = np.flatnonzero(total <= total.min() + slack)
        start = min(least.tolist(), key=lambda s: (len(cuts[s]), cuts[s] + [s]))
        costs[end] = total[start]
        cuts.append(cuts[start] + [start])
    return cuts[n]


def level_changes(monthly: DataFrame, label: str, date: str, value: str) -> DataFrame:
    """Segments of every monthly series: one row per ``label`` (NULL is one) and segment.

    Months between the first and the last that have no row count as 0.  The penalty of a segment
    is 3 * ln(months) * half the mean squared difference between neighbouring months.  A series
    has a row per month, so each fits one task.
    """
    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        months = pd.PeriodIndex(pd.to_datetime(rows["date"]), freq="M")
        sums = pd.Series(rows["value"].to_numpy(float), index=months).groupby(level=0).sum()
        series = sums.reindex(pd.period_range(months.min(), months.max(), freq="M"), fill_value=0.0)
        values = series.to_numpy()
        steps = np.diff(values)
        penalty = 3 * np.log(len(values)) * (steps ** 2).mean() / 2 if len(steps) else 0.0
        starts = best_cuts(values, penalty)
        ends = starts[1:] + [len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        first = [series.index[i].to_timestamp().date() for i in starts]
        last = [series.index[i - 1].to_timestamp().date() for i in ends]
        return pd.DataFrame({"type": rows["type"].iloc[0], "segment": range(len(starts)), "start_date": first,
                             "end_date": last, "n_months": np.subtract(ends, starts), "mean": means,
                             "change": [None] + np.diff(means).tolist()})

    named = monthly.filter(F.col(date).isNotNull()).select(
        F.col(label).alias("type"), F.col(date).alias("date"), F.col(value).cast("double").alias("value"))
    return named.groupBy("type").applyInPandas(
        segments, "type string, segment int, start_date date, end_date date, n_months bigint, mean double, change double")
