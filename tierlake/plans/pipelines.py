"""Load pipelines: ingest export drops into raw tables and refine them into bronze.

``ingest`` flattens and gates one batch of export rows and adds it to the raw
table (ballots are upserted instead, one row per ballot, the last loaded
version); rejected rows go to a quarantine table.
``refine`` picks the latest version of each document inside an update window
from the raw history and upserts it into bronze, after the key gates pass; a
failed gate writes nothing.  Both write ordinary tables of a ``Database``, and
repeating one that was stopped gives the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators.children import (explode_ballots, explode_translations, split_choices,
                                         split_translations)
from tierlake.operators.versions import VERSION, latest_versions, with_version
from tierlake.plans import bronze as B
from tierlake.plans import raw
from tierlake.plans.warehouse import Database, id_buckets, scratch_database
from tierlake.sources.documents import DOCUMENT_SCHEMAS, table_path, with_exported_at

RAW_TABLES = {"users": "users_raw", "posts": "posts_raw", "comments": "posts_comments_raw",
              "ballots": "votes_raw"}
# Append-only history of gated ballot rows: the raw ballot table keeps only the
# last loaded version, but refining needs every version to find the newest.
BALLOT_HISTORY = "votes_raw_history"
BRONZE_TABLES = {"users": ["users_bronze"], "posts": ["posts_bronze", "posts_translations_bronze"],
                 "comments": ["posts_comments_bronze"], "ballots": ["votes_bronze"]}


ERASED = "erased_members"


def without_erased(db: Database, docs: DataFrame, entity: str) -> DataFrame:
    """Export documents less those of members who had themselves erased."""
    if entity == "posts" or not db.exists(ERASED):
        return docs
    owner = F.col("_id" if entity == "users" else "user_id").getField("$oid")
    erased = db.read(ERASED).select(F.col("id_oid").alias("_erased"))
    return docs.join(erased, owner == F.col("_erased"), "left_anti")


def quarantine_table(entity: str) -> str:
    return f"{entity}_quarantine"


def read_export(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Export rows of an entity read with the declared document schema (no inference)."""
    table = {"users": "user_docs", "posts": "post_docs", "comments": "comment_docs",
             "ballots": "ballot_docs"}[entity]
    schema = with_exported_at(DOCUMENT_SCHEMAS[entity])
    return spark.read.schema(schema).parquet(table_path(data_dir, table))


def export_drops(docs: DataFrame) -> list:
    """Distinct export drop times in epoch microseconds, ascending: one value per drop."""
    drops = docs.select("exported_at").distinct().select(F.unix_micros("exported_at"))
    return sorted(r[0] for r in drops.collect())


def drop_steps(drops: list, drops_per_step: int | None) -> list[tuple]:
    """Consecutive groups of drops as (first, last) pairs; ``None`` means one group."""
    if not drops:
        return []
    n = len(drops) if not drops_per_step else drops_per_step
    return [(drops[i], drops[min(i + n, len(drops)) - 1]) for i in range(0, len(drops), n)]


def in_step(docs: DataFrame, step: tuple) -> DataFrame:
    """Rows of the drops from the first to the last one of a step."""
    first, last = (F.timestamp_micros(F.lit(t)) for t in step)
    return docs.filter(F.col("exported_at").between(first, last))


def after_drop(docs: DataFrame, drop: int | None) -> DataFrame:
    """Rows exported after a drop; all rows if it is ``None``."""
    return docs if drop is None else docs.filter(F.col("exported_at") > F.timestamp_micros(F.lit(drop)))


# --- ingest ------------------------------------------------------------------------

def last_loaded(rows: DataFrame) -> DataFrame:
    """Per ballot id, the row of the latest export drop (rows of one drop agree)."""
    w = Window.partitionBy("id_oid").orderBy(F.col("exported_at").desc())
    return rows.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r")


def load_name(entity: str, number: int) -> str:
    return f"{entity}-{number:06d}"


def kept_together(rows: DataFrame, by: str | None = "id_oid") -> DataFrame:
    """``rows`` kept for several uses, with all versions of a document in one partition.

    ``by`` names another column to bring rows together by, or none to leave them in place.  They are computed here and now, as only then Spark knows how they are partitioned when it
    plans what follows: gates, choices of versions and joins by id need no further shuffle.
    """
    kept = (rows.repartition(id_buckets(rows.sparkSession), by) if by else rows).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def ingest(db: Database, docs: DataFrame, entity: str, progress: dict | None = None,
           side_tables: dict[str, DataFrame] | None = None) -> dict:
    """Flatten, gate and load one batch of export rows; returns row counts.

    ``side_tables`` maps table names to rows that belong to the same load.  Loads are
    numbered; the number counts as used once ``progress`` is recorded, after all tables.
    """
    mark = f"loads:{entity}"
    number = (db.progress.get(mark) or 0) + 1
    load = load_name(entity, number)
    flat = kept_together(raw.flatten_entity(without_erased(db, docs, entity), entity))
    loaded, rejected = raw.gate(flat, entity)
    try:
        counts = {"loaded": db.load(BALLOT_HISTORY if entity == "ballots" else RAW_TABLES[entity], loaded, load),
                  "quarantined": db.load(quarantine_table(entity), rejected, load)}
        if entity == "ballots":
            db.upsert(RAW_TABLES[entity], last_loaded(loaded), ["id_oid"])
        for table, rows in (side_tables or {}).items():
            db.load(table, rows, load)
    finally:
        flat.unpersist()
    db.mark({mark: number} | (progress or {}))
    return counts


def raw_history(db: Database, entity: str) -> DataFrame:
    return db.read(BALLOT_HISTORY if entity == "ballots" else RAW_TABLES[entity])


# --- refine ------------------------------------------------------------------------

def record_setting(rows: DataFrame) -> DataFrame:
    """Versions that were the newest of their document when their drop arrived.

    A row sets a record when its version time exceeds every version of the same id
    exported in an earlier drop.  Children of every such version were upserted
    when loads ran drop by drop, so this recovers them when drops are grouped.
    The result keeps the ``_version`` column.
    """
    v = rows if VERSION in rows.columns else with_version(rows)
    w = (Window.partitionBy("id_oid").orderBy(F.unix_micros("exported_at"))
         .rangeBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("_prior", F.max(VERSION).over(w))
    return v.filter(F.col("_prior").isNull() | (F.col(VERSION) > F.col("_prior"))).drop("_prior")


def _children(history: DataFrame, latest: DataFrame, children: str, start, end, explode, split,
              key) -> tuple[DataFrame, DataFrame]:
    """(children to load, refused ones) of the latest or of all record-setting versions."""
    if children == "latest":
        return split(explode(latest, False))
    from tierlake.functions.columns import closed_range
    v = with_version(history)
    v = v.filter(closed_range(F.col(VERSION), start, end))
    good, refused = split(explode(record_setting(v).drop("exported_at"), True), [VERSION])
    w = Window.partitionBy(*key).orderBy(F.col(VERSION).desc())
    newest = good.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", VERSION)
    return newest, refused.drop(VERSION)


def refine(db: Database, entity: str, start=None, end=None, children: str = "latest",
           progress: dict | None = None, on_key_violation: str = "fail",
           replace: bool = False, step: tuple | None = None) -> dict:
    """Upsert the latest version per document in ``[start, end]`` into bronze.

    ``children`` = 'latest' explodes the latest versions only (one run over all
    rows); 'record_setting' also keeps children of versions superseded within the
    same batch of drops, as drop-by-drop loading would.  Gates run on the incoming
    rows before anything is written.  With ``on_key_violation='quarantine'`` the
    translations and choices that ``split_translations`` and ``split_choices`` refuse
    go to ``<table>_quarantine``, which holds those of the last run that refused any of
    a document; otherwise they fail the run.  ``replace`` leaves out what the bronze
    tables held before; the old tables stay until the new ones are written.  With ``step``,
    only documents that came in its drops are refined, as bronze has all others already.
    """
    history, kept, refused = raw_history(db, entity), [], None
    if step is not None:
        first, last = (F.timestamp_micros(F.lit(t)) for t in step)
        came = F.max(F.col("exported_at").between(first, last)).over(Window.partitionBy("id_oid"))
        history = history.withColumn("_came", came).filter("_came").drop("_came")
    try:
        if children != "latest" and entity in ("posts", "ballots"):  # these read the history again
            history = kept_together(history)
            kept.append(history)
        latest = kept_together(latest_versions(history, start=start, end=end), by=None)
        kept.append(latest)
        if entity == "users":
            B.check_users(latest)
            plan = {"users_bronze": (latest, B.USER_KEY)}
        elif entity == "comments":
            B.check_comments(latest)
            plan = {"posts_comments_bronze": (latest, B.COMMENT_KEY)}
        else:
            if entity == "posts":
                table, key, split = "posts_translations_bronze", B.TRANSLATION_KEY, split_translations
                explode = lambda v, versions: explode_translations(v, ("id_oid", VERSION) if versions else ("id_oid",))
            else:
                table, key, split = "votes_bronze", B.CHOICE_KEY, split_choices
                explode = lambda v, versions: explode_ballots(v)
            rows, refused = (kept_together(x, by=None) for x in _children(
                history, latest, children, start, end, explode, split, key))
            kept += [rows, refused]
            if entity == "posts":
                B.check_posts(B.post_parents(latest))
            if on_key_violation != "quarantine":
                B.check_refused(refused, table)
            plan = {"posts_bronze": (B.post_parents(latest), B.POST_KEY)} if entity == "posts" else {}
            plan[table] = (rows, key)
        if replace:
            counts = db.replace(plan)
        else:
            counts = {}
            for name, (incoming, key) in plan.items():
                db.upsert(name, incoming, key)
                counts[name] = incoming.count()
        if refused is not None:
            db.upsert(f"{table}_quarantine", refused, ["id_oid"])
    finally:
        for f in kept:
            f.unpersist()
    db.mark(progress or {})
    return counts


# --- jobs over a data folder --------------------------------------------------------

def _ingest_all(spark, data_dir, entity, db=None) -> Database:
    db = db or scratch_database(spark, f"ingest-{entity}")
    if entity == "ballots":
        ingest_drop_by_drop(db, read_export(spark, data_dir, entity), entity, None)
    else:
        ingest(db, read_export(spark, data_dir, entity), entity)
    return db


def ingest_drop_by_drop(db: Database, docs: DataFrame, entity: str,
                        drops_per_step: int | None = 366) -> Database:
    """Load export drops in arrival order, resuming after the last finished drop.

    Drops are taken ``drops_per_step`` at a time; within a step the latest drop of
    each ballot wins, which gives the same table as one upsert per drop.
    """
    key = f"ingest:{entity}"
    done = db.progress.get(key)
    pending = after_drop(docs, done)
    for step in drop_steps(export_drops(pending), drops_per_step):
        ingest(db, in_step(pending, step), entity, progress={key: step[1]})
    return db


def load_all(spark: SparkSession, data_dir: str, purpose: str) -> Database:
    """A new db holding the raw and bronze tables of all documents of a folder."""
    db = scratch_database(spark, purpose)
    for entity in raw.ENTITIES:
        ingest(db, read_export(spark, data_dir, entity), entity)
        refine(db, entity, on_key_violation="quarantine")
    return db


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member export rows flattened through every level, all versions kept."""
    return _ingest_all(spark, data_dir, "users").read(RAW_TABLES["users"])


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post export rows flattened one level and gated on id and dates."""
    return _ingest_all(spark, data_dir, "posts").read(RAW_TABLES["posts"])


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment export rows flattened one level and gated on id and dates."""
    return _ingest_all(spark, data_dir, "comments").read(RAW_TABLES["comments"])


def ingest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ballot table after upserting every drop: one row per ballot, last loaded."""
    return _ingest_all(spark, data_dir, "ballots").read(RAW_TABLES["ballots"])


def _refined(spark, data_dir, entity, start=None, end=None) -> Database:
    db = _ingest_all(spark, data_dir, entity, scratch_database(spark, f"refine-{entity}"))
    refine(db, entity, start, end, on_key_violation="quarantine")
    return db


def refine_users(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Bronze members: the latest version(s) of each member in the update window."""
    return _refined(spark, data_dir, "users", start, end).read("users_bronze")


def refine_posts(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Bronze posts: the latest version of each post, without translations."""
    return _refined(spark, data_dir, "posts", start, end).read("posts_bronze")


def post_translations_bronze(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Bronze translations written by the same post refine run."""
    return _refined(spark, data_dir, "posts", start, end).read("posts_translations_bronze")


def refine_comments(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Bronze comments: the latest version of each comment."""
    return _refined(spark, data_dir, "comments", start, end).read("posts_comments_bronze")


def refine_votes(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Bronze choices: one row per option chosen in the latest version of each ballot."""
    return _refined(spark, data_dir, "ballots", start, end).read("votes_bronze")
