"""Reports bring the versions of each document together once and read every table once."""

import datetime as dt

from tierlake.operators.versions import CONTENT, latest_versions, with_content
from tierlake.plans import activity_reports, country_reports
from tierlake.plans.bronze import Layers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _moves(df):
    return [line for line in _plan(df).splitlines() if "Exchange " in line]


def test_one_shuffle_from_scan_to_bronze(spark, sf_small):
    layers = Layers(spark, sf_small)
    for layer in (layers.posts, layers.translations, layers.comments, layers.ballots, layers.choices, layers.users):
        moves = _moves(layer)
        assert len(moves) == 1 and "hashpartitioning(id_oid" in moves[0]


def test_comment_texts_stay_out_of_shuffles_that_only_count(spark, sf_small):
    below = _plan(Layers(spark, sf_small).comments.groupBy("post_id_oid").count()).split("REPARTITION_BY_COL")
    assert "body#" not in below[0] and "body#" in below[1]


def test_reports_read_each_table_once(spark, sf_small):
    assert _plan(country_reports.top_countries(spark, sf_small)).count("FileScan") == 3
    assert _plan(activity_reports.monthly_activity_trend(spark, sf_small)).count("FileScan") == 2


def test_content_tells_apart_where_values_are_missing(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", day, day, "x", None, [1]), ("a", day, day, None, "x", [1]), ("a", day, day, None, "x", [1]),
            ("a", day, day, None, "x", [None, 1]), ("a", day, day, None, "x", None), ("b", day, day, "", None, []),
            ("b", day, day, None, None, []), (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id_oid string, created_at_date timestamp, updated_at_date timestamp, "
                                     "country string, language string, marks array<int>")
    got = latest_versions(with_content(df))
    assert CONTENT not in got.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.distinct().collect()))


def test_activity_of_tied_and_unknown_members(spark):
    """Made-up members: u1 has two current rows, u9 is unknown, u3 has no activity."""
    users = spark.createDataFrame(
        [("u1", "DE", True, 1000), ("u1", "FR", None, 250), ("u2", None, False, None), ("u3", "DE", True, 500)],
        "id_oid string, country string, patreon_status_is_patron boolean, "
        "patreon_status_campaign_lifetime_support_cents long").selectExpr(
        "*", *[f"cast(null as string) {c}" for c in (
            "language", "patreon_status_is_follower", "patreon_status_is_free_trial",
            "patreon_status_lifetime_support_cents", "patreon_status_last_charge_status",
            "patreon_status_last_charge_date_date")])
    day = dt.datetime(2024, 1, 1)
    comments = spark.createDataFrame([("u1", day), ("u1", day), ("u9", day), (None, day), ("u2", None)],
                                     "user_id_oid string, created_at_date timestamp")
    choices = spark.createDataFrame([("u1", day, 3), ("u1", day, None), ("u9", day, None)],
                                    "user_id_oid string, created_at_date timestamp, vote_weight long")
    got = {tuple(r) for r in country_reports.country_metrics_of(users, comments, choices).collect()}
    assert got == {("DE", 2, 15.0, 2, 7.5, 2, 2, 3), ("FR", None, 3.0, 1, None, 2, 2, 3),
                   ("None", 0, None, 1, None, 2, 1, None)}
    by_patron = activity_reports.comments_by_country_patron_of(comments, users)
    assert [tuple(r) for r in by_patron.collect()] == [("DE", "true", 2), ("FR", "false", 2), ("None", "false", 2)]


def test_poll_texts_do_not_travel_to_members(spark, sf_small):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        moves = _moves(Layers(spark, sf_small).votes_enriched)
    finally:
        spark.conf.set(setting, before)
    # The plan names the last join first: polls and their options come after the members.
    order = [next(k for k in ("post_id_oid", "user_id_oid") if f"hashpartitioning({k}" in m)
             for m in moves if "hashpartitioning(post_id_oid" in m or "hashpartitioning(user_id_oid" in m]
    assert order == ["post_id_oid", "user_id_oid"]
