"""Support per country over time, against hand-made members and a month-by-month recount."""

import datetime as dt

import pytest

from tierlake.plans import history as H

COLUMNS = ("id_oid string, valid_from timestamp, valid_to timestamp, country string,"
           " patreon_status_is_patron boolean, patreon_status_campaign_lifetime_support_cents long,"
           " patreon_status_lifetime_support_cents long")


def test_support_by_month_and_its_trend(spark):
    # Made-up members: one moves, one has no dates, one has two versions tied in time.
    jan, feb, apr = (dt.datetime(2024, m, 5) for m in (1, 2, 4))
    undated = dt.datetime(1901, 1, 1)
    rows = [("a", jan, apr, "BR", True, 100, 200), ("a", apr, None, None, False, 300, None),
            ("b", undated, None, "None", None, None, None),
            ("c", feb, None, "BR", True, 50, 50), ("c", feb, None, "BR", False, 70, 70)]
    monthly = H.monthly_support_of(spark.createDataFrame(rows, COLUMNS))
    day = lambda m: dt.date(2024, m, 1)
    assert sorted(map(tuple, monthly.collect())) == [
        (day(1), "BR", 1, 1, 1.0, 2.0), (day(1), "None", 1, 0, 0.0, 0.0),
        (day(2), "BR", 2, 2, 2.2, 3.2), (day(2), "None", 1, 0, 0.0, 0.0),
        (day(3), "BR", 2, 2, 2.2, 3.2), (day(3), "None", 1, 0, 0.0, 0.0),
        (day(4), "BR", 1, 1, 1.2, 1.2), (day(4), "None", 2, 0, 3.0, 0.0)]
    trend = {(r.country, r.date): r for r in H.support_forecast_of(monthly, horizon=2).collect()}
    assert len(trend) == 12 and trend["BR", day(5)].campaign_support is None
    assert trend["None", day(6)].forecast == pytest.approx(0.9 * 5 - 0.6)
    assert trend["BR", day(1)].forecast == pytest.approx(1.65 - 1.5 * 0.06)


def test_support_history_of_one_month_and_of_none(spark):
    one = spark.createDataFrame([("a", dt.datetime(2024, 1, 5), None, "BR", True, 100, 200)], COLUMNS)
    got = H.support_forecast_of(H.monthly_support_of(one), horizon=1).collect()
    assert sorted((r.date.month, r.forecast) for r in got) == [(1, 1.0), (2, 1.0)]
    assert H.support_forecast_of(H.monthly_support_of(one.limit(0))).count() == 0


def test_support_history_equals_a_recount(spark, sf_small):
    versions = H.user_version_history(spark, sf_small).collect()
    got = {(r.date, r.country): (r.n_users, r.n_patrons, r.campaign_support)
           for r in H.monthly_support_history(spark, sf_small).collect()}
    for month in {d for d, _ in got}:
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        expected = {}
        for v in versions:
            if v.valid_from < end and (v.valid_to is None or v.valid_to >= end):
                ids, patrons, cents = expected.get(v.country or "None", (frozenset(), 0, 0))
                expected[v.country or "None"] = (
                    ids | {v.id_oid}, patrons + bool(v.patreon_status_is_patron),
                    cents + (v.patreon_status_campaign_lifetime_support_cents or 0))
        assert {c: x for (d, c), x in got.items() if d == month} == {
            c: (len(ids), patrons, cents / 100) for c, (ids, patrons, cents) in expected.items()}
