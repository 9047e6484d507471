"""Correlations, retention, change points and text features against plain computations."""

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tierlake.operators.change_points import best_cuts, level_changes
from tierlake.operators.correlation import pair_correlations


def test_correlations_of_pairs_with_missing_values(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"b": rng.integers(0, 4, 300), "a": rng.normal(size=300) * 1e6, "flat": 7.0,
                         "c": rng.integers(0, 2, 300), "none": np.nan})
    rows["d"] = rows["b"] * 3 + rng.normal(size=300)
    for c in "abcd":
        rows[c] = rows[c].astype(float).mask(rng.random(300) < 0.2)
    data = [tuple(None if pd.isna(x) else float(x) for x in r) for r in rows.itertuples(index=False)]
    df = spark.createDataFrame(data, ", ".join(f"{c} double" for c in rows.columns))
    found = {(r.measure_a, r.measure_b): r for r in pair_correlations(df, list(rows.columns)).collect()}
    assert found.keys() == set(combinations(sorted(rows.columns), 2))
    for (a, b), r in found.items():
        both = rows[[a, b]].dropna()
        assert r.n == len(both)
        if "flat" in (a, b) or "none" in (a, b):
            assert r.pearson is None and r.spearman is None
            continue
        assert r.pearson == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-12)
        ranks = both.rank()
        assert r.spearman == pytest.approx(np.corrcoef(ranks[a], ranks[b])[0, 1], abs=1e-12)


def cheapest(values, penalty):
    """Every division of a short series, tried one by one."""
    n, found = len(values), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = np.split(values, cuts)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts)
            found.append((round(cost, 6), len(parts), [0, *cuts]))
    return min(found)[2]


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(150):
        values, penalty = rng.integers(0, 5, rng.integers(1, 10)).astype(float), float(rng.choice([0, 0.5, 1, 3]))
        assert best_cuts(values, penalty) == cheapest(values, penalty), (values, penalty)


def test_series_with_gaps_and_a_null_label(spark):
    day = lambda y, m: dt.date(y, m, 1)
    rows = [("a", day(2024, m), 10) for m in range(1, 7)] + [("a", day(2024, m), 90) for m in (7, 8, 9, 10, 12)]
    rows += [("a", day(2024, 11), 91), (None, day(2023, 12), 4), (None, day(2024, 3), 4), ("one", day(2024, 2), 5)]
    df = spark.createDataFrame(rows, "kind string, month date, n long")
    found = sorted(map(tuple, level_changes(df, "kind", "month", "n").collect()), key=str)
    assert found == sorted([("a", 0, day(2024, 1), day(2024, 6), 6, 10.0, None),
                            ("a", 1, day(2024, 7), day(2024, 12), 6, pytest.approx(541 / 6), pytest.approx(481 / 6)),
                            (None, 0, day(2023, 12), day(2024, 3), 4, 2.0, None),
                            ("one", 0, day(2024, 2), day(2024, 2), 1, 5.0, None)], key=str)
