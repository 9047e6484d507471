"""The whole load, drop by drop: ingest and refine every entity, resumable.

Drops are processed in arrival order, ``drops_per_step`` at a time.  Grouping
drops does not change the result: raw tables are appends (ballots keep the last
loaded version), bronze keeps the greatest version time, and children (post
translations, ballot choices) are taken from every version that was the newest
when its drop arrived, exactly as single-drop steps would have written them.
Ingesting and refining each end with a progress mark of their own, so a run
stopped anywhere resumes with the work it had not finished and loads no drop twice.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators.children import explode_ballots, split_choices
from tierlake.operators.versions import CONTENT, VERSION, with_content, with_version
from tierlake.plans import bronze as B
from tierlake.plans import pipelines as P
from tierlake.plans import raw
from tierlake.plans.maintenance import table_counts
from tierlake.plans.silver import SILVER_VIEWS
from tierlake.plans.warehouse import Database, scratch_database

LOAD_COUNTS = "load_counts"
BRONZE_KEYS = {"users_bronze": B.USER_KEY, "posts_bronze": B.POST_KEY,
               "posts_translations_bronze": B.TRANSLATION_KEY,
               "posts_comments_bronze": B.COMMENT_KEY, "votes_bronze": B.CHOICE_KEY}
COUNTED_TABLES = ["users_raw", "posts_raw", "posts_comments_raw", "users_bronze", "posts_bronze",
                  "posts_comments_bronze", "votes_bronze"]


def _min_version(db: Database, entity: str, step: tuple):
    hist = P.in_step(P.raw_history(db, entity), step)
    first = with_version(hist).agg(F.unix_micros(F.min(VERSION))).first()[0]
    return None if first is None else F.timestamp_micros(F.lit(first))


def run_refresh(db: Database, spark: SparkSession, data_dir: str,
                drops_per_step: int | None = 366, stop_after_steps: int | None = None) -> None:
    """Load every pending export drop of all four entities into raw and bronze."""
    docs = {e: P.read_export(spark, data_dir, e) for e in raw.ENTITIES}
    refined = [db.progress.get(f"refined:{e}") for e in raw.ENTITIES]
    done = None if None in refined else min(refined)
    drops = sorted(set().union(*[P.export_drops(P.after_drop(d, done)) for d in docs.values()]))
    for i, step in enumerate(P.drop_steps(drops, drops_per_step)):
        if stop_after_steps is not None and i >= stop_after_steps:
            return
        for entity in raw.ENTITIES:
            _load_step(db, docs[entity], entity, step)


def _load_step(db: Database, docs: DataFrame, entity: str, step: tuple) -> None:
    """Ingest, then refine one step of drops; each ends with its own mark."""
    ingested, refined = f"ingested:{entity}", f"refined:{entity}"
    loaded = db.progress.get(ingested)
    if loaded is None or loaded < step[1]:
        P.ingest(db, P.after_drop(P.in_step(docs, step), loaded), entity, {ingested: step[1]})
    if db.progress.get(refined) is not None and db.progress[refined] >= step[1]:
        return
    start = _min_version(db, entity, step)
    if start is None and all(db.exists(t) for t in P.BRONZE_TABLES[entity]):
        db.mark({refined: step[1]})
    else:
        P.refine(db, entity, start=start, children="record_setting",
                 progress={refined: step[1]}, on_key_violation="quarantine", step=step)


# --- rows written per drop ----------------------------------------------------------

def upserted_rows(history: DataFrame, weigh=None) -> DataFrame:
    """Rows that refining each drop on its own upserts: ``drop`` and ``n_rows``.

    Refining a drop writes every document whose latest version so far is no older than
    the drop's oldest one.  So a version counts from the drop that makes it the latest
    until the drop that replaces it, wherever the drop's window reaches back to it.
    ``weigh`` turns distinct versions into ``id_oid``, ``_version``, ``_first`` and
    ``n`` rows each; by default every distinct version is one row.
    """
    rows = with_version(with_content(history)).withColumn("_drop", F.unix_micros("exported_at")) \
        .withColumn(VERSION, F.unix_micros(VERSION))
    content = ["id_oid", VERSION, CONTENT]
    once = rows.select(*content, "_drop").repartition("id_oid").groupBy(*content).agg(F.min("_drop").alias("_first"))
    weighed = once.withColumn("n", F.lit(1)) if weigh is None else weigh(once)
    so_far = Window.partitionBy("id_oid").orderBy("_first").rangeBetween(Window.unboundedPreceding, 0)
    newer = Window.partitionBy("id_oid").orderBy(VERSION).rangeBetween(1, Window.unboundedFollowing)
    latest = (weighed.withColumn("_top", F.max(VERSION).over(so_far)).filter(F.col(VERSION) == F.col("_top"))
              .withColumn("_replaced", F.min("_first").over(newer)))
    changes = latest.select(VERSION, F.explode(F.array(
        F.struct(F.col("_first").alias("drop"), F.col("n").cast("long").alias("n")),
        F.struct(F.col("_replaced").alias("drop"), (-F.col("n")).cast("long").alias("n")))).alias("c")) \
        .select(VERSION, "c.drop", "c.n").filter(F.col("drop").isNotNull())
    windows = rows.groupBy(F.col("_drop").alias("drop")).agg(F.min(VERSION).alias("start"))
    starts = np.unique([r.start for r in windows.select("start").distinct().collect()]).astype("int64")

    @F.pandas_udf("long")
    def reach(version: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, version.to_numpy(), side="right"))

    def running(changes_and_windows: pd.DataFrame) -> pd.DataFrame:
        table, out = np.zeros(len(starts) + 1, "int64"), []
        for drop, g in changes_and_windows.sort_values("drop").groupby("drop"):
            np.add.at(table, g["reach"].to_numpy(), g["n"].to_numpy())
            window = g.loc[g["is_window"], "reach"]
            if len(window):
                out.append((drop, table[window.iloc[0]:].sum()))
        return pd.DataFrame(out, columns=["drop", "n_rows"])

    # One row per drop and reach: their number follows the days of the history, not its rows.
    summed = changes.select("drop", "n", reach(VERSION).alias("reach")).groupBy("drop", "reach") \
        .agg(F.sum("n").alias("n")).select("drop", "reach", "n", F.lit(False).alias("is_window"))
    asked = windows.select("drop", reach("start").alias("reach"), F.lit(0).cast("long").alias("n"),
                           F.lit(True).alias("is_window"))
    return summed.unionByName(asked).groupBy().applyInPandas(running, "drop long, n_rows long") \
        .select(F.timestamp_micros("drop").alias("drop"), "n_rows")


def _choices_per_version(ballots: DataFrame) -> DataFrame:
    votes = ballots.select("id_oid", VERSION, "_first", F.col(CONTENT).getField("votes").alias("votes"))
    choices = split_choices(explode_ballots(votes), [VERSION])[0]
    n = choices.groupBy("id_oid", VERSION, "_first").agg(F.count(F.lit(1)).alias("n"))
    return ballots.select("id_oid", VERSION, "_first").join(n, ["id_oid", VERSION, "_first"], "left") \
        .fillna(0, ["n"])


def record_load_counts(db: Database) -> None:
    """Write the side table of rows that each drop appended to raw and upserted to bronze."""
    parts = []
    for entity in raw.ENTITIES:
        history = P.raw_history(db, entity)
        if entity != "ballots":
            appended = history.groupBy(F.col("exported_at").alias("drop")).agg(F.count(F.lit(1)).alias("n_rows"))
            parts.append(appended.withColumn("table_name", F.lit(P.RAW_TABLES[entity])))
        upserted = upserted_rows(history, _choices_per_version if entity == "ballots" else None)
        parts.append(upserted.withColumn("table_name", F.lit(P.BRONZE_TABLES[entity][0])))
    db.replace({LOAD_COUNTS: (reduce(DataFrame.unionByName, parts).select("table_name", "drop", "n_rows"), None)})


def daily_refresh(spark: SparkSession, data_dir: str, drops_per_step: int | None = 1000) -> DataFrame:
    """Load all drops into raw and bronze and report rows and keys of each bronze table."""
    db = scratch_database(spark, "refresh")
    run_refresh(db, spark, data_dir, drops_per_step)
    publish_silver(db)
    return table_counts(db, BRONZE_KEYS)


def publish_silver(db: Database) -> None:
    """Create the silver views in the database; they always show the rows of the latest load."""
    for name, text in SILVER_VIEWS.items():
        db.spark.sql(f"CREATE OR REPLACE VIEW {db.full(name)} AS {text.format(db=f'`{db.name}`')}")


def load_row_counts(spark: SparkSession, data_dir: str, drops_per_step: int | None = 1000) -> DataFrame:
    """Rows written per table and export drop by a full refresh; 0 when a drop wrote nothing.

    The counts are those of loading every drop on its own, whatever ``drops_per_step`` is.
    """
    db = scratch_database(spark, "refresh")
    run_refresh(db, spark, data_dir, drops_per_step)
    record_load_counts(db)
    counts = db.read(LOAD_COUNTS)
    docs = [P.read_export(spark, data_dir, e).select(F.col("exported_at").alias("drop"))
            for e in raw.ENTITIES]
    grid = reduce(DataFrame.unionByName, docs).distinct().select(
        F.explode(F.array(*[F.lit(t) for t in COUNTED_TABLES])).alias("table_name"), "drop")
    out = grid.join(counts, ["table_name", "drop"], "left")
    return out.select("table_name", "drop", F.coalesce("n_rows", F.lit(0)).cast("bigint")
                      .alias("n_rows")).orderBy("table_name", "drop")


# --- replay: the last exported version wins -----------------------------------------

def last_exported(rows: DataFrame) -> DataFrame:
    """Per id, the latest version within the latest drop that carries the id."""
    w = Window.partitionBy("id_oid").orderBy(F.col("exported_at").desc(), F.col(VERSION).desc())
    v = with_version(rows)
    return v.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1) \
        .drop("_r", VERSION, "exported_at").distinct()


def replay_drops(db: Database, docs: DataFrame, drops_per_step: int | None = 366) -> None:
    """Upsert comment drops in arrival order; an incoming row replaces even a newer one."""
    done = db.progress.get("replay")
    for step in P.drop_steps(P.export_drops(docs), drops_per_step):
        if done is not None and step[1] <= done:
            continue
        loaded, _ = raw.gate(raw.flatten_entity(P.in_step(docs, step), "comments"), "comments")
        incoming = last_exported(loaded)
        db.upsert("posts_comments_bronze", incoming, ["id_oid"])
        db.mark({"replay": step[1]})


def replay_export_drops(spark: SparkSession, data_dir: str, drops_per_step: int | None = 1000) -> DataFrame:
    """Bronze comments rebuilt by replaying drops, the last exported version winning."""
    db = scratch_database(spark, "replay")
    replay_drops(db, P.read_export(spark, data_dir, "comments"), drops_per_step)
    return db.read("posts_comments_bronze")
