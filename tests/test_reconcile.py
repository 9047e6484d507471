"""Reconciliation notices rows that a refined table has lost, and invalid replies are set apart."""

from tierlake.plans import checks, replies
from tierlake.plans.bronze import Layers
from tierlake.plans.pipelines import ingest, load_all, read_export, refine
from tierlake.plans.warehouse import scratch_database


def test_a_lost_row_of_each_entity_is_noticed(spark, sf_small):
    layers, db = Layers(spark, sf_small), load_all(spark, sf_small, "reconcile-test")
    whole = {r.metric: r for r in checks.reconcile(layers, db).collect()}
    assert len(whole) == 8
    assert all(whole[m].equal for m in ("users_ids", "users_lifetime_cents", "comments_ids", "comments_body_chars"))
    for table in ("users_bronze", "posts_comments_bronze", "votes_bronze"):
        rows = db.read(table)
        first = rows.agg({"id_oid": "min"}).first()[0]
        db.replace({table: (rows.filter(rows.id_oid != first), ["id_oid"])})
    after = {r.metric: r for r in checks.reconcile(layers, db).collect()}
    for metric in ("users_ids", "comments_ids", "votes_entries"):
        assert not after[metric].equal and after[metric].refined_value < whole[metric].refined_value
    assert all(after[m].source_value == whole[m].source_value for m in whole)


def test_stored_comments_are_told_apart_where_they_lie(spark, sf_small):
    db = scratch_database(spark, "test")
    ingest(db, read_export(spark, sf_small, "comments"), "comments")
    refine(db, "comments")
    comments = db.read("posts_comments_bronze").select("id_oid", "body").distinct()
    assert "hashpartitioning" not in comments._jdf.queryExecution().executedPlan().toString()


def test_only_lengths_of_texts_are_moved_to_compare_them(spark, sf_small):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    db, before = load_all(spark, sf_small, "reconcile-test"), spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        for totals in (checks.document_totals(Layers(spark, sf_small)), checks.refined_totals(db)):
            plan = totals._jdf.queryExecution().executedPlan().toString().splitlines()
            measured = next(i for i, line in enumerate(plan) if "length(body#" in line)
            scanned = next(i for i, line in enumerate(plan) if "FileScan" in line and "body#" in line)
            assert measured < scanned and not [x for x in plan[measured:scanned] if "Exchange" in x]
    finally:
        spark.conf.set(setting, before)


def test_invalid_replies_are_set_apart(spark, tmp_path):
    # Made-up replies: one valid, one prose.
    schema = ("request_id string, post_id string, requested_at timestamp, response struct<choices: array<struct<"
              "index: bigint, message: struct<role: string, content: string>, finish_reason: string>>>")
    rows = [(r, "p", None, ([(0, ("assistant", text), "stop")],)) for r, text in
            {"good": '{"summary": "fine"}', "prose": "It went well."}.items()]
    db = scratch_database(spark, "test")
    assert replies.store_choices(db, spark.createDataFrame(rows, schema)).count() == 2
    assert [r.request_id for r in db.read("invalid_replies").collect()] == ["prose"]
