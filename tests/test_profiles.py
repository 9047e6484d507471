"""Column profiles against a plain computation over small rows."""

import math

from tierlake.plans.profiles import profile

ROWS = [("é" * n, n * n - 5, [n % 3, None] * (n % 4), n % 2 == 0) for n in range(12)] + \
       [("x" * 90, 10**12, None, None), ("x" * 90, 10**12, [], True), (None, None, None, None)]
SCHEMA = "word string, amount bigint, items array<bigint>, flag boolean"


def expected(values, size):
    known = [v for v in values if v is not None]
    sizes = sorted(map(size, known)) if size else []
    q = [sizes[math.ceil(len(sizes) * p) - 1] for p in (0.25, 0.5, 0.75)] if sizes else [None] * 3
    reach = 1.5 * (q[2] - q[0]) if sizes else 0
    outliers = sum(s < q[0] - reach or s > q[2] + reach for s in sizes) if sizes else None
    return [len(values), len(values) - len(known), len(set(map(repr, known))), *q, outliers]


def test_profile_equals_plain_computation(spark):
    found = {r.column_name: r for r in profile(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    for i, (name, size) in enumerate({"word": len, "amount": int, "items": len, "flag": None}.items()):
        r = found[name]
        got = [r.n_rows, r.n_nulls, r.n_distinct, r.q1, r["median"], r.q3, r.n_outliers]
        assert got == expected([row[i] for row in ROWS], size), name
    assert (found["amount"].min_value, found["amount"].max_value) == ("-5", str(10**12))
    assert (found["flag"].min_value, found["flag"].max_value) == ("false", "true")
    assert found["items"].min_value is None and found["word"].max_value == "é" * 11


def test_times_and_empty_tables(spark):
    times = spark.sql("SELECT timestamp_micros(-1) AS t UNION ALL SELECT timestamp_micros(1675209599123456)")
    r = profile(times).first()
    assert (r.min_value, r.max_value) == ("1969-12-31T23:59:59.999999Z", "2023-01-31T23:59:59.123456Z")
    assert [tuple(r) for r in profile(times.limit(0)).collect()] == [("t", 0, 0, 0) + (None,) * 6]
