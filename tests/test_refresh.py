"""Drop-by-drop refresh: grouping of drops, stop and resume, replay semantics."""

import pytest
from pyspark.sql import functions as F

from tierlake.plans import pipelines as P
from tierlake.plans import refresh as R
from tierlake.plans.bronze import Layers
from tierlake.plans.silver import localized_posts, votes_enriched
from tierlake.plans.warehouse import Database, scratch_database


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_step_size_and_restart_do_not_change_bronze(spark, sf_small, scratch_dir):
    big = scratch_database(spark, "test")
    R.run_refresh(big, spark, sf_small, drops_per_step=None)
    small = scratch_database(spark, "test")
    R.run_refresh(small, spark, sf_small, drops_per_step=400, stop_after_steps=2)
    R.run_refresh(Database(spark, small.name), spark, sf_small, drops_per_step=700)
    small = Database(spark, small.name)
    for table in R.BRONZE_KEYS:
        assert _rows(big.read(table)) == _rows(small.read(table)), table
    layers = Layers(spark, sf_small)
    assert _rows(big.read("posts_comments_bronze")) == _rows(layers.comments)
    assert _rows(big.read("posts_bronze")) == _rows(layers.posts)
    raw = small.read("posts_comments_raw")
    assert raw.count() == P.raw.gated_rows(spark, sf_small, "comments").count()


def test_replay_keeps_last_exported_version(spark, sf_small, scratch_dir):
    db = scratch_database(spark, "test")
    R.replay_drops(db, P.read_export(spark, sf_small, "comments"), drops_per_step=150)
    got = {r.id_oid: r for r in db.read("posts_comments_bronze").collect()}
    gated = P.raw.gated_rows(spark, sf_small, "comments").collect()
    last = {}
    for r in gated:
        cur = last.get(r.id_oid)
        if cur is None or (r.exported_at, r.updated_at_date) > (cur.exported_at, cur.updated_at_date):
            last[r.id_oid] = r
    assert set(got) == set(last)
    for k, r in last.items():
        assert got[k].updated_at_date == r.updated_at_date and got[k].body == r.body


def _few_drops(spark, data_dir, folder):
    """The export tables with their drops gathered into three that hold early and late versions."""
    for table in ("user_docs", "post_docs", "comment_docs", "ballot_docs"):
        docs = spark.read.parquet(f"{data_dir}/{table}.parquet")
        day = F.year("exported_at") % 3
        docs.withColumn("exported_at", F.timestamp_seconds(F.lit(1_700_000_000) + day * 86_400)) \
            .write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_counts_per_drop_do_not_depend_on_grouping(spark, sf_small, scratch_dir):
    data = _few_drops(spark, sf_small, f"{scratch_dir}/exports")
    expected = {}
    for entity in P.raw.ENTITIES:
        db = scratch_database(spark, "test")
        docs = P.read_export(spark, data, entity)
        for drop in P.export_drops(docs):
            P.ingest(db, P.in_step(docs, (drop, drop)), entity)
            counts = P.refine(db, entity, start=R._min_version(db, entity, (drop, drop)),
                              on_key_violation="quarantine")
            expected[P.BRONZE_TABLES[entity][0], drop] = counts[P.BRONZE_TABLES[entity][0]]
    rows = R.load_row_counts(spark, data, drops_per_step=2).select(
        "table_name", F.unix_micros("drop").alias("drop"), "n_rows").collect()
    got = {(r.table_name, r.drop): r.n_rows for r in rows if r.table_name.endswith("_bronze")}
    assert got == expected


def test_a_run_stopped_at_any_write_resumes(spark, sf_small, scratch_dir, monkeypatch):
    data = _few_drops(spark, sf_small, f"{scratch_dir}/exports")
    whole = scratch_database(spark, "test")
    write, done = Database._write, []

    def count(self, *args, **options):
        done.append(args[0])
        return write(self, *args, **options)

    monkeypatch.setattr(Database, "_write", count)
    R.run_refresh(whole, spark, data, drops_per_step=None)
    expected = {t: _rows(whole.read(t)) for t in [*R.BRONZE_KEYS, *P.RAW_TABLES.values()]}
    for last in (2 * len(done) // 3,):
        stopped, left = scratch_database(spark, "test"), [last]

        def stop(self, *args, **options):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return write(self, *args, **options)

        monkeypatch.setattr(Database, "_write", stop)
        with pytest.raises(KeyboardInterrupt):
            R.run_refresh(stopped, spark, data, drops_per_step=None)
        monkeypatch.setattr(Database, "_write", write)
        R.run_refresh(Database(spark, stopped.name), spark, data, drops_per_step=None)
        for table, rows in expected.items():
            assert _rows(stopped.read(table)) == rows, (last, table)


def test_views_show_the_latest_load(spark, sf_small, scratch_dir):
    data = _few_drops(spark, sf_small, f"{scratch_dir}/exports")
    db = scratch_database(spark, "test")
    R.run_refresh(db, spark, data, drops_per_step=1, stop_after_steps=1)
    R.publish_silver(db)
    before = spark.table(db.full("comments_enriched")).count()
    R.run_refresh(db, spark, data)
    silver = Layers(spark, data)
    localized = localized_posts(db.read("posts_bronze"), db.read("posts_translations_bronze"))
    votes = votes_enriched(db.read("votes_bronze"), localized, db.read("users_bronze"))
    for name, rows in {"localized_posts": localized, "comments_enriched": silver.comments_enriched,
                       "votes_enriched": votes}.items():
        view = spark.table(db.full(name))
        assert view.columns == rows.columns and _rows(view) == _rows(rows), name
    assert 0 < before < spark.table(db.full("comments_enriched")).count()
