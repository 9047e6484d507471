"""Quality, history and reply jobs: reference SQL where it exists, brute force elsewhere."""

import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tierlake.functions.replies import decode_content
from tierlake.operators.quality import QualityError, assert_no_nulls, assert_unique, null_counts
from tierlake.plans import checks, history, replies


@pytest.mark.parametrize("fn,sql", [
    (checks.orphan_references, checks.ORPHAN_REFERENCES_SQL),
    (replies.model_usage_cost, replies.MODEL_USAGE_COST_SQL),
    (replies.model_cost_by_month, replies.MODEL_COST_BY_MONTH_SQL),
])
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    d = request.getfixturevalue(folder)
    assert_matches(fn(spark, d), d, sql)


def test_null_counts_lists_every_column_and_gate_raises(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("c", "x")], "k string, v string")
    rows = {r.column_name: (r.n_nulls, r.passed) for r in null_counts(df, ["k", "v"]).collect()}
    assert rows == {"k": (1, False), "v": (2, False)}
    assert null_counts(df, []).count() == 0
    with pytest.raises(QualityError):
        assert_no_nulls(df, ["k"])
    assert_no_nulls(df.filter(F.col("k").isNotNull()), ["k"])


def test_duplicate_keys_group_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, None), (None, None), ("b", 2)],
                               "id string, i long")
    from tierlake.operators.quality import duplicate_keys
    got = {(r.id, r.i, r.n_rows) for r in duplicate_keys(df, ["id", "i"]).collect()}
    assert got == {(None, None, 2), ("a", 1, 2)}
    with pytest.raises(QualityError):
        assert_unique(df, ["id", "i"])


def test_late_arrivals_brute_force(spark, sf_small):
    from tierlake.functions.columns import version_time
    from tierlake.plans import raw
    flat = raw.raw_rows(spark, sf_small, "comments").withColumn("_v", version_time())
    rows = flat.select("id_oid", "exported_at", "_v").collect()
    stale = 0
    for r in rows:
        if r.id_oid is None:
            continue
        if any(o.id_oid == r.id_oid and o.exported_at < r.exported_at and o._v > r._v for o in rows):
            stale += 1
    got = {r.entity: r for r in checks.late_arrivals_report(spark, sf_small).collect()}
    assert got["comments"].n_stale == stale
    assert got["comments"].n_rows == len(rows)


def test_version_history_intervals_chain(spark, sf_small):
    h = history.user_version_history(spark, sf_small).collect()
    by_id = {}
    for r in h:
        by_id.setdefault(r.id_oid, []).append(r)
    for rows in by_id.values():
        times = sorted({r.valid_from for r in rows})
        for r in rows:
            later = [t for t in times if t > r.valid_from]
            assert r.valid_to == (later[0] if later else None)
            assert r.is_current == (r.valid_to is None)


def test_decode_content_is_strict():
    # Reply texts below are made up for the test.
    assert decode_content('{"summary": "ok", "keywords": ["a"]}') == (True, "ok", ["a"])
    assert decode_content('  {"summary": "s\\u00e9", "x": 1}\n') == (True, "sé", None)
    assert decode_content('{"summary": 3}')[0] is False
    assert decode_content('Sure! {"summary": "x"}')[0] is False
    assert decode_content('{"summary": "x"} trailing')[0] is False
    assert decode_content('{"summary": "x", "keywords": [1]}') == (True, "x", None)
    assert decode_content(json.dumps({"summary": "x"})[:-2])[0] is False
    assert decode_content(None)[0] is False


def test_cost_of_thousand_in_five_hundred_out(spark):
    df = spark.createDataFrame(
        [("r1", "p", None, {"usage": {"prompt_tokens": 1000, "completion_tokens": 500}})],
        "request_id string, post_id string, requested_at timestamp, "
        "response struct<usage: struct<prompt_tokens: bigint, completion_tokens: bigint>>")
    assert replies.usage_cost_of(df).collect()[0].cost_usd == pytest.approx(0.002)
