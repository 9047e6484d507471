"""Raw layer: flatten and type export rows, and gate them before loading.

Shapes per entity:

* users are flattened through every struct level and never rejected;
* posts, comments and ballots are flattened one level (arrays stay arrays);
* posts and comments need an id and both parseable dates, and two different rows
  of one id in one export drop are both rejected;
* ballots need an id and a parseable update time; within one drop the greatest
  update time wins and a tie at the top rejects the tied rows.

``gate`` returns the rows to load and the rejected rows with a reason, lazily.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators.normalize import flatten_documents
from tierlake.operators.quality import conflicting_rows
from tierlake.operators.versions import CONTENT
from tierlake.sources.documents import read_documents

ENTITIES = ("users", "posts", "comments", "ballots")

# Reasons a load gate gives for a rejected row.
NULL_ID = "null_id"
BAD_CREATED = "bad_created_at"
BAD_UPDATED = "bad_updated_at"
CONFLICT = "conflicting_versions"


@dataclass(frozen=True)
class EntitySpec:
    name: str
    depth: int | None          # struct levels flattened; None = all
    required_dates: tuple      # date columns that must parse
    resolve_in_drop: str       # 'reject_all' or 'latest_wins'


SPECS = {
    "users": EntitySpec("users", None, (), "none"),
    "posts": EntitySpec("posts", 1, ("created_at_date", "updated_at_date"), "reject_all"),
    "comments": EntitySpec("comments", 1, ("created_at_date", "updated_at_date"), "reject_all"),
    "ballots": EntitySpec("ballots", 1, ("updated_at_date",), "latest_wins"),
}

_DATE_SOURCES = {"created_at_date": ("created_at", BAD_CREATED),
                 "updated_at_date": ("updated_at", BAD_UPDATED)}


def flatten_entity(docs: DataFrame, entity: str) -> DataFrame:
    """Export rows of an entity in raw-table shape (no gate)."""
    return flatten_documents(docs, SPECS[entity].depth)


def raw_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Flattened, typed rows of every export row of an entity (no gate)."""
    return flatten_entity(read_documents(spark, data_dir, entity), entity)


def rejections(docs: DataFrame, entity: str) -> DataFrame:
    """Rows failing the NULL-id and date checks: one row per failing check.

    Columns: entity, id_oid, exported_at, reason, raw_value (the offending text,
    NULL when missing).  Conflicts within a drop are reported by ``gate``.
    """
    from tierlake.functions.columns import parse_utc_timestamp

    spec = SPECS[entity]
    checks = [F.when(F.col("_id").getField("$oid").isNull(),
                     F.struct(F.lit(NULL_ID).alias("reason"),
                              F.lit(None).cast("string").alias("raw_value")))]
    for col in spec.required_dates:
        src, reason = _DATE_SOURCES[col]
        text = F.col(src).getField("$date")
        checks.append(F.when(parse_utc_timestamp(text).isNull(),
                             F.struct(F.lit(reason).alias("reason"), text.alias("raw_value"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (docs.select(F.lit(entity).alias("entity"),
                        F.col("_id").getField("$oid").alias("id_oid"),
                        "exported_at", F.explode(found).alias("r"))
            .select("entity", "id_oid", "exported_at", "r.reason", "r.raw_value"))


def gate(flat: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Split flattened rows into (loaded, rejected).

    ``rejected`` has the raw-table columns plus ``reason``; a row failing the
    NULL checks gets the first failing reason.  Ballots keep one row per id and
    drop, the latest; superseded rows of the same drop are neither loaded nor
    rejected.  Equal rows of a ballot all pass when they bring their ``_content``, as
    ``latest_versions`` then tells them apart.
    """
    spec = SPECS[entity]
    reason = F.when(F.col("id_oid").isNull(), F.lit(NULL_ID))
    for col in spec.required_dates:
        reason = reason.when(F.col(col).isNull(), F.lit(_DATE_SOURCES[col][1]))
    tagged = flat.withColumn("reason", reason)
    if spec.resolve_in_drop == "none":
        return flat, tagged.filter(F.col("reason").isNotNull())

    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    drop_key = ["exported_at", "id_oid"]
    if spec.resolve_in_drop == "reject_all":
        flagged = good.withColumn("_conflict", conflicting_rows(good, drop_key))
    else:
        w = Window.partitionBy(*drop_key)
        top = (good.withColumn("_top", F.max("updated_at_date").over(w))
               .filter(F.col("updated_at_date") == F.col("_top")).drop("_top"))
        flagged = top.withColumn("_conflict", conflicting_rows(top, drop_key))
    loaded = flagged.filter(~F.col("_conflict")).drop("_conflict")
    conflicts = (flagged.filter(F.col("_conflict")).drop("_conflict")
                 .withColumn("reason", F.lit(CONFLICT)))
    if spec.resolve_in_drop == "latest_wins" and CONTENT not in flat.columns:
        loaded = loaded.dropDuplicates()
    return loaded, bad.unionByName(conflicts)


def gated_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Rows of an entity that pass its load gate, in raw-table shape."""
    return gate(raw_rows(spark, data_dir, entity), entity)[0]
