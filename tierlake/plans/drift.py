"""Drift of exported values: columns whose values change from one month of drops to the next.

Every drop leaves a small summary of each column: a sketch of its sizes, or the counts of its
values.  Summaries of drops merge into those of months, so a new drop is compared with the
past without reading any older row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.columns import utc_month
from tierlake.plans import raw
from tierlake.plans.pipelines import RAW_TABLES
from tierlake.plans.warehouse import Database, scratch_database

DROPS, VALUES = "column_summaries", "column_values"
SKETCH_SIZE = 4000  # ranks are right to about 0.0015; up to that many values they are exact
LONG_TEXTS = ("body",)
KEY = ["table_name", "column_name"]


def summarise_drops(db: Database, rows: DataFrame, table_name: str, load: str) -> None:
    """Store a summary of each column of flattened export rows, per drop.

    Numbers, arrays and long texts are described by size, all else by value.  Ids and dates
    differ in every row and are left out.
    """
    cells = []
    for f in rows.schema.fields:
        if f.name == "exported_at" or f.name.endswith(("_oid", "_date")):
            continue
        c, size, value = F.col(f"`{f.name}`"), F.lit(None).cast("long"), F.lit(None).cast("string")
        if isinstance(f.dataType, T.ArrayType):
            size = F.when(c.isNotNull(), F.size(c).cast("long"))
        elif f.name in LONG_TEXTS:
            size = F.length(c).cast("long")
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            value = c.cast("string")
        else:
            size = c.cast("long")
        cells.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                              size.alias("size"), value.alias("value")))
    found = rows.select("exported_at", F.explode(F.array(*cells)).alias("c")).select("exported_at", "c.*")
    filled = F.count_if(F.col("size").isNotNull() | F.col("value").isNotNull())
    db.load(DROPS, found.groupBy(*KEY, "exported_at").agg(
        F.count(F.lit(1)).alias("n_rows"), filled.alias("n_filled"), F.count("size").alias("n_sized"),
        F.kll_sketch_agg_bigint("size", F.lit(SKETCH_SIZE)).alias("sizes")), load)
    db.load(VALUES, found.filter(F.col("value").isNotNull()).groupBy(*KEY, "exported_at", "value")
            .agg(F.count(F.lit(1)).alias("n")), load)


def _size_distances(months: DataFrame, points: int = 1000) -> DataFrame:
    """``sizes_apart``: greatest difference between the shares of values up to any size.

    Each of the two sketches gives ``points`` evenly spread quantiles, which stand for its values.
    """
    shares = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])

    def signed(sketch: str, sign: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_bigint(sketch, shares),
                           lambda q: F.struct(q.alias("size"), F.lit(sign).alias("sign")))

    steps = (months.filter((F.col("n_sized") > 0) & (F.col("sized_before") > 0))
             .select(*KEY, "month", F.explode(F.concat(signed("sizes", 1), signed("before", -1))).alias("p"))
             .groupBy(*KEY, "month", "p.size").agg(F.sum("p.sign").alias("step")))
    upto = Window.partitionBy(*KEY, "month").orderBy("size")  # at most 2 * points rows
    return (steps.withColumn("apart", F.abs(F.sum("step").over(upto)) / points)
            .groupBy(*KEY, "month").agg(F.max("apart").alias("sizes_apart")))


def drift_report(db: Database) -> DataFrame:
    """Per column and month of drops: rows, share of NULLs, and distance to the month before.

    The distance is 0 for values distributed alike and 1 for nothing in common; NULL if one of
    the two months has no values.  Of sizes it is the greatest difference between the shares of
    values up to any size, of other values half the summed differences of their shares.
    """
    by_month = Window.partitionBy(*KEY).orderBy("month")  # a row per month
    months = db.read(DROPS).groupBy(*KEY, utc_month("exported_at").alias("month")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_filled").alias("n_filled"), F.sum("n_sized").alias("n_sized"),
        F.kll_merge_agg_bigint(F.when(F.col("n_sized") > 0, F.col("sizes")), F.lit(SKETCH_SIZE)).alias("sizes"))
    months = months.withColumns({
        "before": F.lag("sizes").over(by_month), "sized_before": F.lag("n_sized").over(by_month),
        "filled_before": F.lag("n_filled").over(by_month), "next_month": F.lead("month").over(by_month)}).checkpoint()
    shares = (db.read(VALUES).groupBy(*KEY, utc_month("exported_at").alias("month"), "value").agg(F.sum("n").alias("n"))
              .join(months.select(*KEY, "month", "next_month", "n_filled"), [*KEY, "month"])
              .withColumn("share", F.col("n") / F.col("n_filled")))
    apart = (shares.select(*KEY, "month", "value", "share")
             .unionByName(shares.filter(F.col("next_month").isNotNull())
                          .select(*KEY, F.col("next_month").alias("month"), "value", (-F.col("share")).alias("share")))
             .groupBy(*KEY, "month", "value").agg(F.sum("share").alias("apart"))
             .groupBy(*KEY, "month").agg((F.sum(F.abs("apart")) / 2).alias("values_apart")))
    both = (F.col("n_filled") > 0) & (F.col("filled_before") > 0)
    drift = F.coalesce("sizes_apart", F.when(both, F.coalesce("values_apart", F.lit(0.0))))
    joined = months.join(apart, [*KEY, "month"], "left").join(_size_distances(months), [*KEY, "month"], "left")
    return joined.select(
        *KEY, "month", "n_rows", (1 - F.col("n_filled") / F.col("n_rows")).alias("null_share"), drift.alias("drift"))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every column of the four raw tables, all export rows counted."""
    db = scratch_database(spark, "drift")
    for entity in raw.ENTITIES:
        summarise_drops(db, raw.raw_rows(spark, data_dir, entity), RAW_TABLES[entity], f"{entity}-000001")
    return drift_report(db)
