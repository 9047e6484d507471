"""Profile every column of the raw tables: missing and distinct values, range, quartiles, outliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.columns import utc_date
from tierlake.plans import raw
from tierlake.plans.pipelines import RAW_TABLES

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _utc_text(ts: Column) -> Column:
    """ISO text of a timestamp in UTC with microseconds."""
    micros = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    seconds = F.floor(micros / 1_000_000)
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"), F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60, seconds % 60, micros % 1_000_000))


def _described(field: T.StructField) -> tuple[Column, Column, Column, Column]:
    """(identity, size, least, greatest) of a column; the last two are aggregates."""
    c, kind = F.col(f"`{field.name}`"), field.dataType
    none, no_size = F.lit(None).cast("string"), F.lit(None).cast("long")
    if isinstance(kind, T.ArrayType):
        return F.to_json(c), F.when(c.isNotNull(), F.size(c).cast("long")), none, none
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c).cast("string"), no_size, _utc_text(F.min(c)), _utc_text(F.max(c))
    size = no_size if isinstance(kind, T.BooleanType) else \
        F.length(c).cast("long") if isinstance(kind, T.StringType) else c.cast("long")
    return c.cast("string"), size, F.min(c).cast("string"), F.max(c).cast("string")


def profile(rows: DataFrame) -> DataFrame:
    """One row per column of ``rows``; an empty table gives zero counts and NULL figures.

    A value's size is the number itself, a text's length or an array's element count.
    Equal values are counted before they are shuffled, long ones as their SHA-256 digest,
    and quartiles are found among the counts of each size, so neither long texts nor
    frequent values weigh on a task.
    """
    described = {f.name: _described(f) for f in rows.schema.fields}
    cells = rows.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.when(F.length(identity) > 64, F.sha2(identity, 256)).otherwise(identity).alias("value"),
                 size.alias("size")) for name, (identity, size, _, _) in described.items()])).alias("c")).select("c.*")
    values = cells.groupBy("column_name", "value", "size").agg(F.count(F.lit(1)).alias("n"))
    sizes = values.groupBy("column_name", "size").agg(
        F.sum("n").alias("n"), F.count("value").alias("n_distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_nulls"))
    column = Window.partitionBy("column_name")
    sized = F.when(F.col("size").isNotNull(), F.col("n"))
    ranked = sizes.withColumn("_upto", F.sum(sized).over(column.orderBy("size"))) \
        .withColumn("_all", F.sum(sized).over(column))
    for name, share in QUARTILES.items():
        reached = F.when(F.col("size").isNotNull() & (F.col("_upto") >= F.col("_all") * share), F.col("size"))
        ranked = ranked.withColumn(name, F.min(reached).over(column))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    outside = (F.col("size") < F.col("q1") - reach) | (F.col("size") > F.col("q3") + reach)
    counted = ranked.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"), F.sum("n_distinct").alias("n_distinct"),
        *[F.first(q).alias(q) for q in QUARTILES],
        F.when(F.first("q1").isNotNull(), F.sum(F.when(outside, F.col("n")).otherwise(0))).alias("n_outliers"))
    ranges = rows.agg(*[F.struct(low.alias("min_value"), high.alias("max_value")).alias(name)
                        for name, (_, _, low, high) in described.items()])
    ranges = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`.min_value"), F.col(f"`{name}`.max_value"))
        for name in described])).alias("r")).select("r.*")
    return ranges.join(counted, "column_name", "left").fillna(0, ["n_rows", "n_nulls", "n_distinct"]).select(
        "column_name", "n_rows", "n_nulls", "n_distinct", "min_value", "max_value", *QUARTILES, "n_outliers")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flattened and typed export rows of all entities, before any gate."""
    return reduce(DataFrame.unionByName, [
        profile(raw.raw_rows(spark, data_dir, entity).drop("exported_at"))
        .select(F.lit(RAW_TABLES[entity]).alias("table_name"), "*") for entity in raw.ENTITIES])
