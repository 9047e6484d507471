"""Distances between months against plain ones, from stored summaries only."""

import datetime as dt

import numpy as np
import pytest

from tierlake.plans.drift import drift_report, summarise_drops
from tierlake.plans.warehouse import scratch_database


def test_planted_shift_is_reported(spark):
    rng = np.random.default_rng(6)
    months = {1: (rng.integers(0, 1000, 900), "de"), 2: (rng.integers(0, 1000, 900), "de"),
              3: (rng.integers(300, 1300, 900), "fr"), 5: (rng.integers(300, 1300, 5), None)}
    rows = [(dt.datetime(2024, m, 1 + i % 20), int(v), lang if i % 3 else "en", [1] * (i % 4), f"id{i}", None)
            for m, (values, lang) in months.items() for i, v in enumerate(values)]
    schema = "exported_at timestamp, cents long, language string, votes array<int>, id_oid string, empty long"
    df = spark.createDataFrame(rows, schema)
    db = scratch_database(spark, "test")
    for number, part in enumerate(["exported_at < '2024-02-10'", "exported_at >= '2024-02-10'"], 1):
        summarise_drops(db, df.filter(part), "t", f"t-{number}")
    found = {(r.column_name, r.month.month): r for r in drift_report(db).collect()}
    assert {c for c, _ in found} == {"cents", "language", "votes", "empty"}
    for now, before in ((2, 1), (3, 2), (5, 3)):
        a, b = months[now][0], months[before][0]
        expected = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.r_[a, b])
        assert found["cents", now].drift == pytest.approx(expected, abs=0.005)
    assert found["cents", 1].drift is None and found["empty", 2].drift is None
    assert found["language", 2].drift == pytest.approx(0, abs=1e-12)
    assert found["language", 3].drift == pytest.approx(2 / 3) and found["votes", 3].drift == pytest.approx(0, abs=0.005)
    last = found["language", 5]
    assert last.n_rows == 5 and last.null_share == pytest.approx(3 / 5) and last.drift == pytest.approx(2 / 3)
