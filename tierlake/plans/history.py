"""Member version history: validity intervals and patron transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import UNDATED_VERSION, dollars, utc_month, utc_timestamp_literal, version_time
from tierlake.plans import raw

HISTORY_COLUMNS = ["country", "language", "patreon_status_is_patron",
                   "patreon_status_campaign_lifetime_support_cents",
                   "patreon_status_lifetime_support_cents"]


def version_history_of(raw_users: DataFrame) -> DataFrame:
    """One row per distinct member version with ``valid_from`` and ``valid_to``.

    ``valid_to`` is the next greater version time of the same id: the minimum over
    a range frame starting one microsecond later, so rows tied at one time share
    their interval and arrival order does not matter.
    """
    v = raw_users.drop("exported_at").distinct().withColumn("valid_from", version_time())
    w = (Window.partitionBy("id_oid").orderBy(F.unix_micros("valid_from"))
         .rangeBetween(1, Window.unboundedFollowing))
    v = v.withColumn("valid_to", F.min("valid_from").over(w))
    return v.select("id_oid", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *HISTORY_COLUMNS)


def transitions_of(history: DataFrame) -> DataFrame:
    """Per month of the changing version: members who became or stopped being patrons."""
    per_time = history.groupBy("id_oid", "valid_from").agg(
        F.bool_or(F.coalesce(F.col("patreon_status_is_patron"), F.lit(False))).alias("patron"))
    w = Window.partitionBy("id_oid").orderBy("valid_from")
    t = per_time.withColumn("_prev", F.lag("patron").over(w)).filter(
        F.col("_prev").isNotNull() & (F.col("patron") != F.col("_prev")))
    return (t.groupBy(utc_month("valid_from").alias("date"))
            .agg(F.count_if(F.col("patron")).alias("became_patron"),
                 F.count_if(~F.col("patron")).alias("stopped_patron"))
            .orderBy("date"))


SUPPORT = {"campaign_support": "patreon_status_campaign_lifetime_support_cents",
           "lifetime_support": "patreon_status_lifetime_support_cents"}


def monthly_support_of(history: DataFrame) -> DataFrame:
    """Members, patrons and support dollars per country label at the end of each month.

    A version counts from the month it starts in until the month of the next version, so
    it adds to its country in the one and is taken off in the other.  Only these changes
    are shuffled; running totals are made over one row per country and month.  Undated
    versions count from the first month on.
    """
    states = history.groupBy("id_oid", "valid_from", "valid_to",
                             F.coalesce("country", F.lit("None")).alias("country")).agg(
        F.lit(1).alias("n_users"), F.count_if("patreon_status_is_patron").alias("n_patrons"),
        *[F.coalesce(F.sum(cents), F.lit(0)).alias(name) for name, cents in SUPPORT.items()])
    measures = ["n_users", "n_patrons", *SUPPORT]
    begins = F.when(F.col("valid_from") > utc_timestamp_literal(UNDATED_VERSION), utc_month("valid_from"))
    moves = states.select("country", *measures, F.explode(F.array(
        F.struct(begins.alias("date"), F.lit(1).alias("sign")),
        F.struct(utc_month("valid_to").alias("date"), F.lit(-1).alias("sign")))).alias("m")) \
        .filter((F.col("m.sign") == 1) | F.col("m.date").isNotNull())
    changes = moves.groupBy("country", F.col("m.date").alias("date")).agg(
        *[F.sum(F.col(c) * F.col("m.sign")).alias(c) for c in measures])
    everything = Window.partitionBy()
    changes = changes.withColumn("_first", F.min("date").over(everything)) \
        .withColumn("_last", F.max("date").over(everything))
    months = changes.select("country", "_first", "_last").distinct().select("country", F.explode(
        F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("date"))
    so_far = Window.partitionBy("country").orderBy("date")
    per_month = changes.withColumn("date", F.coalesce("date", "_first")).groupBy("country", "date").agg(
        *[F.sum(c).alias(c) for c in measures])
    totals = months.join(per_month, ["country", "date"], "left").select(
        "date", "country", *[F.sum(c).over(so_far).alias(c) for c in measures])
    return totals.filter(F.col("n_users") > 0).select(
        "date", "country", "n_users", "n_patrons", *[dollars(c).alias(c) for c in SUPPORT])


def support_forecast_of(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Least-squares line of each country's monthly support, drawn ``horizon`` months ahead.

    Months in which a country has no members count as 0.
    """
    everything, country = Window.partitionBy(), Window.partitionBy("country")
    known = monthly.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "campaign_support"))).alias("known"),
        F.min("date").alias("first"), F.max("date").alias("last"))
    series = known.select("country", "known", F.min("first").over(everything).alias("first"),
                          F.max("last").over(everything).alias("last"))
    rows = series.select("country", "known", "last", F.posexplode(F.sequence(
        "first", F.add_months("last", horizon), F.expr("INTERVAL 1 MONTH"))).alias("x", "date"))
    value = F.when(F.col("date") <= F.col("last"), F.coalesce(F.try_element_at("known", "date"), F.lit(0.0)))
    points = rows.select("date", "country", F.col("x").cast("double").alias("x"), value.alias("campaign_support"))
    slope = F.coalesce(F.regr_slope("campaign_support", "x").over(country), F.lit(0.0))
    start = F.coalesce(F.regr_intercept("campaign_support", "x").over(country),
                       F.avg("campaign_support").over(country))
    return points.select("date", "country", "campaign_support", (slope * F.col("x") + start).alias("forecast"))


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every distinct member version."""
    return version_history_of(raw.raw_rows(spark, data_dir, "users"))


def patron_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who became or stopped being patrons, per month."""
    return transitions_of(user_version_history(spark, data_dir))


def monthly_support_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, patrons and support dollars per country as they stood at each month's end."""
    return monthly_support_of(user_version_history(spark, data_dir))


def support_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Campaign support per country: its past months, and a linear trend for those to come."""
    return support_forecast_of(monthly_support_history(spark, data_dir), horizon)
