"""Upserts rewrite only what they touch, and translations that cannot be used are set apart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlake.operators.quality import QualityError
from tierlake.operators.upsert import upsert_rows
from tierlake.operators.versions import latest_versions
from tierlake.plans import pipelines as P
from tierlake.plans.warehouse import Database, id_buckets, scratch_database
from tierlake.sources.documents import POST_SCHEMA, with_exported_at


def files(db, table):
    rows = db.spark.table(db.full(table)).select(F.col("_metadata.file_path").alias("f")).distinct()
    return {r.f for r in rows.collect()}


def test_untouched_parts_keep_their_files(spark):
    db = scratch_database(spark, "test", parts=16)
    first = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    db.upsert("t", first, ["k"])
    before = files(db, "t")
    batch = spark.createDataFrame([("7", 2, "x"), ("new", 3, "y")], "k string, v int, added string")
    Database(spark, db.name, parts=5).upsert("t", batch, ["k"])  # the table keeps its 16 parts
    assert len(before) == 16 and len(before & files(db, "t")) >= 14
    rows = {r.k: (r.v, r.added) for r in db.read("t").collect()}
    assert len(rows) == 1001 == db.read("t").count()
    assert rows["7"] == (2, "x") and rows["new"] == (3, "y") and rows["8"] == (1, None)
    db.upsert("t", batch.drop("added"), ["k"])
    assert {r.k: (r.v, r.added) for r in db.read("t").collect()} == rows


def test_stored_documents_stay_where_they_are(spark, sf_small):
    db = scratch_database(spark, "test")
    P.ingest(db, P.read_export(spark, sf_small, "comments"), "comments")
    P.refine(db, "comments")
    stored = db.read("posts_comments_bronze")
    merged = upsert_rows(stored, db.read("posts_comments_bronze").hint("merge"), ["id_oid"])
    for rows in (latest_versions(P.raw_history(db, "comments")), merged.repartition(id_buckets(spark), "id_oid")):
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert len(files(db, "posts_comments_bronze")) <= id_buckets(spark)


def post(i, translations, drop=1):
    day = {"$date": f"2024-01-0{drop}T00:00:00Z"}
    return ({"$oid": i}, day, day, "post", None, [
        {"language": lang, "title": lang or "none", "description": None, "options": [], "created_at": {"$date": date}}
        for lang, date in translations], dt.datetime(2024, 1, drop, 2))


def test_a_bad_translation_costs_no_other_row(spark):
    # Made-up posts: one translation has a month 13, one no language, and one language stands twice.
    good = "2024-01-01T00:00:00Z"
    rows = [post("a", [("en", good), ("fr", "2024-13-01T00:00:00Z")]), post("b", [(None, good), ("de", good)]),
            post("c", [("en", good), ("en", good), ("es", good)])]
    db = scratch_database(spark, "test")
    P.ingest(db, spark.createDataFrame(rows, with_exported_at(POST_SCHEMA)), "posts")
    with pytest.raises(QualityError):
        P.refine(db, "posts")
    assert not db.exists("posts_bronze")
    for children in ("latest", "record_setting"):
        P.refine(db, "posts", children=children, on_key_violation="quarantine")
        kept = {(r.id_oid, r.translations_language) for r in db.read("posts_translations_bronze").collect()}
        assert kept == {("a", "en"), ("b", "de"), ("c", "es")} and db.read("posts_bronze").count() == 3
        refused = sorted((r.id_oid, r.reason) for r in db.read("posts_translations_bronze_quarantine").collect())
        assert refused == [("a", "bad_created_at"), ("b", "missing_language"), ("c", "repeated_language"),
                           ("c", "repeated_language")]
