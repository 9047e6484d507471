"""Erased members leave no row and no file, and later exports bring nothing back."""

from pyspark.sql import functions as F

from tierlake.plans import pipelines as P
from tierlake.plans.erasure import OWNERS, erase
from tierlake.plans.warehouse import Database, scratch_database


def test_members_leave_all_tables(spark, sf_small):
    db = P.load_all(spark, sf_small, "test")
    before = {t: db.read(t).count() for t in OWNERS if db.exists(t)}
    wanted = [r[0] for r in db.read("posts_comments_bronze").filter("user_id_oid IS NOT NULL")
              .groupBy("user_id_oid").count().orderBy(F.desc("count"), "user_id_oid").limit(3).collect()]
    members = spark.createDataFrame([(i,) for i in [*wanted, wanted[0], None, "no such member"]], "id_oid string")
    expected = {t: db.read(t).filter(F.col(OWNERS[t]).isin(wanted)).count() for t in before}
    kept = sorted(map(repr, db.read("votes_raw").filter(~F.col("user_id_oid").isin(wanted) | F.col("user_id_oid").isNull()).collect()))
    counts = {r.table_name: (r.n_erased, r.n_left) for r in erase(db, members).collect()}
    assert len(counts) == 6 and counts["posts_comments_bronze"][0] > 0
    assert all(c == (expected[t], before[t] - expected[t]) for t, c in counts.items())
    assert sorted(map(repr, db.read("votes_raw").collect())) == kept
    for table in before:
        place = spark.sql(f"DESCRIBE FORMATTED {db.full(table)}").filter("col_name = 'Location'").first().data_type
        stored = spark.read.schema(db.read(table).schema).option("recursiveFileLookup", True).parquet(place)  # every file that is left, listed or not
        assert stored.filter(F.col(OWNERS[table]).isin(wanted)).isEmpty(), table
    P.ingest(db, P.read_export(spark, sf_small, "comments"), "comments")
    assert db.read("posts_comments_raw").filter(F.col("user_id_oid").isin(wanted)).isEmpty()
    assert all(r.n_erased == 0 for r in erase(db, members).collect())


def test_rows_are_not_brought_to_their_members(spark, sf_small, monkeypatch):
    db, plans, delete = scratch_database(spark, "test"), {}, Database.delete
    P.ingest(db, P.read_export(spark, sf_small, "comments"), "comments")
    members = db.read("posts_comments_raw").select(F.col("user_id_oid").alias("id_oid")).limit(2)

    def watched(self, table, chosen, others):
        plans[table] = others(spark.table(self.full(table)))._jdf.queryExecution().optimizedPlan().toString()
        return delete(self, table, chosen, others)

    monkeypatch.setattr(Database, "delete", watched)
    erase(db, members)
    join = next(line for line in plans["posts_comments_raw"].splitlines() if "LeftAnti" in line)
    assert "(id_oid#" in join  # by document, as the table lies
