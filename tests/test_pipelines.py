"""Load pipelines on a table db: gates, upserts, restarts and agreement with bronze."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tierlake.operators.quality import QualityError
from tierlake.operators.upsert import reject_repeated_keys, upsert_rows
from tierlake.plans import pipelines as P
from tierlake.plans import raw
from tierlake.plans.bronze import BRONZE_SQL, Layers
from tierlake.plans.warehouse import Database, scratch_database


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("fn,layer", [
    (P.refine_users, "users"), (P.refine_posts, "posts"),
    (P.post_translations_bronze, "translations"), (P.refine_comments, "comments"),
])
def test_refine_jobs_equal_bronze(spark, sf_small, fn, layer):
    _same(fn(spark, sf_small), getattr(Layers(spark, sf_small), layer))


def test_refine_votes_quarantines_repeated_option(spark, odd_dir):
    got = P.refine_votes(spark, odd_dir)
    choices = Layers(spark, odd_dir).choices
    dup = choices.groupBy("id_oid", "vote_index").count().filter("count > 1")
    expected = choices.join(dup, ["id_oid", "vote_index"], "left_anti")
    _same(got, expected.select(*got.columns))


def test_ingest_users_matches_flattened_rows(spark, sf_medium):
    sql = BRONZE_SQL + " SELECT * FROM users_flat"
    assert_matches(P.ingest_users(spark, sf_medium), sf_medium, sql)


def test_ingest_gate_quarantines_conflicts(spark, scratch_dir):
    # Made-up comment documents: a repeat, a conflict within one drop, a bad date.
    d1 = dt.datetime(2024, 1, 1, 2)
    rows = [
        ({"$oid": "a"}, {"$date": "2024-01-01T00:00:00Z"}, {"$date": "2024-01-01T00:00:00Z"},
         None, None, "hi", d1),
        ({"$oid": "a"}, {"$date": "2024-01-01T00:00:00Z"}, {"$date": "2024-01-01T00:00:00Z"},
         None, None, "hi", d1),
        ({"$oid": "b"}, {"$date": "2024-01-01T00:00:00Z"}, {"$date": "2024-01-01T00:00:00Z"},
         None, None, "x", d1),
        ({"$oid": "b"}, {"$date": "2024-01-01T00:00:00Z"}, {"$date": "2024-01-01T00:00:00Z"},
         None, None, "y", d1),
        ({"$oid": "c"}, {"$date": "2024-02-30T00:00:00Z"}, {"$date": "2024-01-01T00:00:00Z"},
         None, None, "z", d1),
    ]
    from tierlake.sources.documents import COMMENT_SCHEMA, with_exported_at
    docs = spark.createDataFrame(rows, with_exported_at(COMMENT_SCHEMA))
    db = scratch_database(spark, "test")
    counts = P.ingest(db, docs, "comments")
    assert counts == {"loaded": 2, "quarantined": 3}
    q = {(r.id_oid, r.reason) for r in db.read("comments_quarantine").collect()}
    assert q == {("b", raw.CONFLICT), ("c", raw.BAD_CREATED)}
    reopened = Database(spark, db.name)
    assert reopened.read("posts_comments_raw").count() == 2


def test_ballot_ingest_resumes_and_is_idempotent(spark, sf_small, scratch_dir):
    docs = P.read_export(spark, sf_small, "ballots")
    full = scratch_database(spark, "test")
    P.ingest_drop_by_drop(full, docs, "ballots", drops_per_step=200)
    drops = P.export_drops(docs)
    part = scratch_database(spark, "test")
    P.ingest_drop_by_drop(part, P.in_step(docs, (drops[0], drops[300])),
                          "ballots", drops_per_step=100)
    resumed = Database(spark, part.name)
    P.ingest_drop_by_drop(resumed, docs, "ballots", drops_per_step=500)
    _same(full.read("votes_raw"), resumed.read("votes_raw"))
    P.ingest_drop_by_drop(resumed, docs, "ballots")
    _same(full.read("votes_raw"), resumed.read("votes_raw"))
    one = full.read("votes_raw")
    assert one.count() == one.select("id_oid").distinct().count()


def test_failed_gate_writes_nothing(spark, scratch_dir):
    # Made-up ballot documents; the second one lists option 1 twice.
    from tierlake.sources.documents import BALLOT_SCHEMA, with_exported_at
    d1 = dt.datetime(2024, 1, 1, 2)
    t = {"$date": "2024-01-01T00:00:00Z"}
    rows = [({"$oid": "v1"}, t, t, {"$oid": "p"}, {"$oid": "u"}, [{"index": 0, "weight": 1}], d1),
            ({"$oid": "v2"}, t, t, {"$oid": "p"}, {"$oid": "u"},
             [{"index": 1, "weight": 1}, {"index": 1, "weight": 5}], d1)]
    db = scratch_database(spark, "test")
    P.ingest(db, spark.createDataFrame(rows, with_exported_at(BALLOT_SCHEMA)), "ballots")
    with pytest.raises(QualityError):
        P.refine(db, "ballots")
    assert not db.exists("votes_bronze")
    P.refine(db, "ballots", on_key_violation="quarantine")
    assert [r.id_oid for r in db.read("votes_bronze").collect()] == ["v1"]
    assert db.read("votes_bronze_quarantine").count() == 2


def test_a_step_refines_only_documents_that_came_in_it(spark):
    # Made-up ballots: v1 changes on day 2, and an old version of v2 arrives late.
    from tierlake.sources.documents import BALLOT_SCHEMA, with_exported_at

    def ballot(name, updated, option, day):
        at = {"$date": f"2024-01-{updated:02d}T00:00:00Z"}
        return ({"$oid": name}, at, at, {"$oid": "p"}, {"$oid": "u"}, [{"index": option, "weight": 1}], dt.datetime(2024, 1, day, 2))

    days = [[ballot("v1", 5, 0, 11), ballot("v2", 6, 0, 11), ballot("v3", 7, 0, 11)],
            [ballot("v1", 8, 1, 12), ballot("v2", 4, 1, 12)]]
    db, whole, written = scratch_database(spark, "test"), scratch_database(spark, "test"), []
    for rows in days:
        docs = spark.createDataFrame(rows, with_exported_at(BALLOT_SCHEMA))
        for target in (db, whole):
            P.ingest(target, docs, "ballots")
        drop = P.export_drops(docs)[0]
        written.append(P.refine(db, "ballots", children="record_setting", step=(drop, drop))["votes_bronze"])
        P.refine(whole, "ballots", children="record_setting")
    assert written == [3, 3]
    _same(db.read("votes_bronze"), whole.read("votes_bronze"))


def test_upsert_rows_semantics(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")],
                                   "k string, v long, keep string")
    batch = spark.createDataFrame([("a", 0, "new"), (None, 9, "n"), ("c", 5, "n")],
                                  "k string, v long, added string")
    got = {tuple(r) for r in upsert_rows(target, batch, ["k"]).collect()}
    assert got == {("a", 0, "x", "new"), ("b", 2, "y", None), (None, 3, "z", None),
                   (None, 9, None, "n"), ("c", 5, None, "n")}
    again = upsert_rows(upsert_rows(target, batch, ["k"]), batch, ["k"])
    assert {tuple(r) for r in again.collect()} == got
    with pytest.raises(QualityError):
        reject_repeated_keys(batch.unionByName(batch), ["k"])
    reject_repeated_keys(batch.filter(F.col("k").isNull()).unionByName(
        batch.filter(F.col("k").isNull())), ["k"])
