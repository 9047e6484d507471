"""Stored report tables hold what the reports over the documents give."""
from tierlake.plans import pipelines as P
from tierlake.plans import publish
from tierlake.plans.raw import ENTITIES
from tierlake.plans.silver import votes_enriched
from tierlake.plans.warehouse import scratch_database


def test_reports_count_stored_members_where_they_lie(spark, sf_small):
    db = scratch_database(spark, "test")
    P.ingest(db, P.read_export(spark, sf_small, "users"), "users")
    P.refine(db, "users")
    totals = publish.mem.totals_of(db.read("users_bronze"))
    assert "hashpartitioning" not in totals._jdf.queryExecution().executedPlan().toString()
