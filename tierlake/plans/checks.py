"""Data-quality jobs: gate findings, rejected rows, orphans, reconciliation, lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import version_time
from tierlake.operators.children import explode_ballots
from tierlake.operators.quality import duplicate_keys as find_duplicate_keys
from tierlake.operators.quality import null_counts as count_nulls
from tierlake.plans import raw
from tierlake.plans.bronze import BRONZE_SQL, Layers
from tierlake.plans.member_reports import LIFETIME
from tierlake.plans.pipelines import load_all
from tierlake.plans.silver import comments_enriched, localized_posts, votes_enriched
from tierlake.plans.warehouse import Database
from tierlake.sources.documents import read_documents

COMMENT_GATED_COLUMNS = ["id_oid", "created_at_date", "updated_at_date", "post_id_oid",
                         "user_id_oid", "body"]


def null_counts(spark: SparkSession, data_dir: str, columns=tuple(COMMENT_GATED_COLUMNS)) -> DataFrame:
    """NULLs per gated column of the flattened comment documents (before any gate).

    ``tierlake.operators.quality.assert_no_nulls`` is the gate that raises on them.
    """
    return count_nulls(raw.raw_rows(spark, data_dir, "comments"), list(columns))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice keys (ballot id, option index) occurring more than once in the exploded
    ballots, after identical ballot rows are merged.

    ``tierlake.operators.quality.assert_unique`` is the gate that raises on them.
    """
    ballots = raw.raw_rows(spark, data_dir, "ballots").drop("exported_at").distinct()
    return find_duplicate_keys(explode_ballots(ballots).select("id_oid", "vote_index"),
                               ["id_oid", "vote_index"])


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row a load gate rejects for a NULL id or bad date text, with the reason."""
    parts = [raw.rejections(read_documents(spark, data_dir, e), e) for e in raw.ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def _orphans(rows: DataFrame, ref: str, known: DataFrame, entity: str, side: str) -> DataFrame:
    ids = known.select(F.col("id_oid").alias("_known")).distinct()
    missing = rows.select(F.col(ref).alias("_ref")).join(
        ids, F.col("_ref") == F.col("_known"), "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("n_orphans"),
                       F.countDistinct("_ref").alias("n_ids")).select(
        F.lit(entity).alias("entity"), F.lit(side).alias("side"), "n_orphans", "n_ids")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and choices whose post or user is NULL or unknown to bronze.

    Orphans are found with anti joins (a NULL reference never matches), then one
    global aggregate per entity and side, so all four rows always appear.
    """
    layers = Layers(spark, data_dir)
    parts = [
        _orphans(layers.comments, "post_id_oid", layers.posts, "comments", "post"),
        _orphans(layers.comments, "user_id_oid", layers.users, "comments", "user"),
        _orphans(layers.choices, "post_id_oid", layers.posts, "choices", "post"),
        _orphans(layers.choices, "user_id_oid", layers.users, "choices", "user"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _long(totals: DataFrame, value: str) -> DataFrame:
    """One row per column of a one-row aggregate: ``metric`` and its value, NULL as 0."""
    numbers = totals.select(*[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in totals.columns])
    return numbers.unpivot([], numbers.columns, "metric", value)


def document_totals(layers: Layers) -> DataFrame:
    """Totals of the latest version of each document: ``metric`` and ``source_value``."""
    weight = F.aggregate("votes", F.lit(0).cast("bigint"),
                         lambda total, v: total + F.coalesce(v.getField("weight"), F.lit(0)))
    comments = layers.latest("comments", {"_chars": F.length("body")})
    ballots = layers.latest("ballots", {"_entries": F.array_size("votes"), "_weight": weight})
    return reduce(DataFrame.unionByName, [_long(t, "source_value") for t in (
        layers.users.agg(F.countDistinct("id_oid").alias("users_ids"), F.sum(LIFETIME).alias("users_lifetime_cents")),
        layers.post_versions.agg(F.countDistinct("id_oid").alias("posts_ids"),
                                 F.count_if("multiple_votes").alias("posts_multiple_votes")),
        comments.agg(F.countDistinct("id_oid").alias("comments_ids"), F.sum("_chars").alias("comments_body_chars")),
        ballots.agg(F.sum("_entries").alias("votes_entries"), F.sum("_weight").alias("votes_weight")))])


def refined_totals(db: Database) -> DataFrame:
    """The same totals of the stored bronze tables and their silver views, as ``refined_value``.

    Comments go through their view with the length and a hash of the text in its place, which
    tell two texts apart as well and are all that the joins have to move.
    """
    users, posts = db.read("users_bronze"), db.read("posts_bronze")
    localized = localized_posts(posts, db.read("posts_translations_bronze"))
    text = F.struct(F.length("body").alias("chars"), F.xxhash64("body").alias("hash"))
    comments = comments_enriched(db.read("posts_comments_bronze").withColumn("body", text), posts, users)
    votes = votes_enriched(db.read("votes_bronze"), localized, users)
    return reduce(DataFrame.unionByName, [_long(t, "refined_value") for t in (
        users.agg(F.countDistinct("id_oid").alias("users_ids"), F.sum(LIFETIME).alias("users_lifetime_cents")),
        localized.select("id_oid", "multiple_votes").distinct().agg(
            F.countDistinct("id_oid").alias("posts_ids"), F.count_if("multiple_votes").alias("posts_multiple_votes")),
        comments.select("post_comments_id_oid", "body").distinct().agg(
            F.countDistinct("post_comments_id_oid").alias("comments_ids"),
            F.sum("body.chars").alias("comments_body_chars")),
        votes.agg(F.count(F.lit(1)).alias("votes_entries"), F.sum("vote_weight").alias("votes_weight")))])


def reconcile(layers: Layers, db: Database) -> DataFrame:
    """Document totals against those of a database's refined tables, one row per invariant.

    Each table is aggregated once per side.  Mismatches are reported, never raised.
    """
    return document_totals(layers).join(refined_totals(db), "metric").select(
        "metric", "source_value", "refined_value", (F.col("source_value") == F.col("refined_value")).alias("equal"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into bronze tables and compare these with the documents."""
    return reconcile(Layers(spark, data_dir), load_all(spark, data_dir, "reconcile"))


def stale_rows(flat: DataFrame) -> DataFrame:
    """Flag rows exported after a newer version of the same document.

    A row is stale when a row of the same id with a strictly earlier export time
    has a strictly greater version time.  The running maximum over earlier drops
    is a range frame keyed by the export time in microseconds; the window is
    partitioned by document id, whose groups are small.
    """
    t = flat.select("id_oid", "exported_at", "updated_at_date",
                    version_time().alias("_v"),
                    F.unix_micros("exported_at").alias("_e"))
    w = Window.partitionBy("id_oid").orderBy("_e").rangeBetween(Window.unboundedPreceding, -1)
    prior = F.max("_v").over(w)
    return t.withColumn("stale", F.col("id_oid").isNotNull() & F.coalesce(F.col("_v") < prior,
                                                                          F.lit(False)))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: rows, stale rows, ids with a stale row and the greatest export delay."""
    parts = []
    for entity in raw.ENTITIES:
        t = stale_rows(raw.raw_rows(spark, data_dir, entity))
        delay = F.floor((F.unix_micros("exported_at") - F.unix_micros("updated_at_date"))
                        / F.lit(86_400_000_000))
        parts.append(t.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if("stale").alias("n_stale"),
            F.countDistinct(F.when(F.col("stale"), F.col("id_oid"))).alias("n_stale_ids"),
            F.max(delay).cast("bigint").alias("max_delay_days"),
        ).select(F.lit(entity).alias("entity"), "n_rows", "n_stale", "n_stale_ids",
                 "max_delay_days"))
    return reduce(DataFrame.unionByName, parts)


# --- Reference SQL (DuckDB) --------------------------------------------------------

ORPHAN_REFERENCES_SQL = BRONZE_SQL + """
SELECT 'comments' AS entity, 'post' AS side, count(*) AS n_orphans, count(DISTINCT post_id_oid) AS n_ids
FROM comments_bronze c WHERE NOT EXISTS (SELECT 1 FROM posts_bronze p WHERE p.id_oid = c.post_id_oid)
UNION ALL
SELECT 'comments', 'user', count(*), count(DISTINCT user_id_oid)
FROM comments_bronze c WHERE NOT EXISTS (SELECT 1 FROM users_bronze u WHERE u.id_oid = c.user_id_oid)
UNION ALL
SELECT 'choices', 'post', count(*), count(DISTINCT post_id_oid)
FROM choices_bronze c WHERE NOT EXISTS (SELECT 1 FROM posts_bronze p WHERE p.id_oid = c.post_id_oid)
UNION ALL
SELECT 'choices', 'user', count(*), count(DISTINCT user_id_oid)
FROM choices_bronze c WHERE NOT EXISTS (SELECT 1 FROM users_bronze u WHERE u.id_oid = c.user_id_oid)
"""
