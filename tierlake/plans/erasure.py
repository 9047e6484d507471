"""Erase members on request, with all they wrote and voted, from every stored table.

Rows are removed by rewriting the table partitions that hold any of them, so no stored file
keeps an erased row, and all other partitions keep their files.  The erased ids are remembered,
and later loads refuse their documents when an export brings them once more.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.plans import pipelines as P
from tierlake.plans.warehouse import Database

# Tables that hold members' rows, and the column with the member's id.
OWNERS = {
    "users_raw": "id_oid", "users_bronze": "id_oid", "users_quarantine": "id_oid",
    "posts_comments_raw": "user_id_oid", "posts_comments_bronze": "user_id_oid", "comments_quarantine": "user_id_oid",
    "votes_raw": "user_id_oid", P.BALLOT_HISTORY: "user_id_oid", "votes_bronze": "user_id_oid",
    "ballots_quarantine": "user_id_oid", "votes_bronze_quarantine": "user_id_oid",
}
# Tables of one entity whose rows all have an id.  Their members are looked up once for all of them.
IDENTIFIED = (("posts_comments_raw", "posts_comments_bronze"), ("votes_raw", P.BALLOT_HISTORY, "votes_bronze"))
REPORTED = ("users_raw", "posts_comments_raw", "votes_raw", "users_bronze", "posts_comments_bronze", "votes_bronze")


def _store_owned(db: Database, name: str, tables: list[str], ids: DataFrame) -> DataFrame:
    """Store as ``name`` the pairs of document and member in ``tables`` whose member is to be erased.

    Only these pairs are brought to the members and back, not the rows of the tables.  They
    are a table of their own, as a cached frame would be computed anew whenever one of
    ``tables`` changes.  ``ids`` are distinct, so the join repeats no pair.
    """
    pairs = reduce(DataFrame.unionByName, [db.read(t).select("id_oid", "user_id_oid") for t in tables]).distinct()
    db.upsert(name, pairs.join(ids, pairs["user_id_oid"] == ids["_erased"]).select("id_oid", "_erased"), ["id_oid"])
    return db.read(name).withColumnRenamed("id_oid", "_id")


def erase(db: Database, members: DataFrame) -> DataFrame:
    """Erase the members whose ids stand in the column ``id_oid`` of ``members``.

    Returns the rows removed from and left in each table.  Ids match exactly; rows without a
    member stay.  The ids are remembered first, so a stopped run can simply be repeated.
    """
    wanted = members.select("id_oid").filter(F.col("id_oid").isNotNull()).distinct()
    db.upsert(P.ERASED, wanted, ["id_oid"])
    ids = db.read(P.ERASED).select(F.col("id_oid").alias("_erased"))
    counts = []

    def delete(table: str, erased: DataFrame) -> None:
        def joined(how):
            def rows_of(rows: DataFrame) -> DataFrame:
                same = rows[OWNERS[table]] == erased["_erased"]
                return rows.join(erased, same & (rows["id_oid"] == erased["_id"]) if "_id" in erased.columns else same, how)
            return rows_of
        counts.append((table, *db.delete(table, joined("left_semi"), joined("left_anti"))))

    for group in IDENTIFIED:
        tables = [t for t in group if db.exists(t)]
        if tables:
            name = f"erasing_{uuid.uuid4().hex[:12]}"
            try:
                owned = _store_owned(db, name, tables, ids)
                for table in tables:
                    delete(table, owned)
            finally:
                db.spark.sql(f"DROP TABLE IF EXISTS {db.full(name)}")
    for table in OWNERS.keys() - {t for group in IDENTIFIED for t in group}:
        if db.exists(table):
            delete(table, ids)
    return db.spark.createDataFrame([c for c in counts if c[0] in REPORTED],
                                    "table_name string, n_erased bigint, n_left bigint")
