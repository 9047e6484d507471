"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

DOC_TABLES = ["user_docs", "post_docs", "comment_docs", "ballot_docs", "summary_replies"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DOC_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else x) for x in row)


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False):
    """Rows of ``df`` equal the rows of ``sql``, as a multiset unless ``ordered``."""
    names, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        got = sorted(got, key=lambda r: repr(r))
        exp = sorted(exp, key=lambda r: repr(r))
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        assert g == e, f"row differs:\n  spark  {g}\n  duckdb {e}"
