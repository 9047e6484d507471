"""Country metrics and the top-countries report.

Activity is counted per member before members are joined; the ranking window then runs
over one row per country label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import closed_range
from tierlake.operators.ranking import check_column, rank_with_others
from tierlake.plans.bronze import BRONZE_SQL, Layers

CAMPAIGN = "patreon_status_campaign_lifetime_support_cents"
PATRON = "patreon_status_is_patron"


def country_metrics_of(users: DataFrame, comments: DataFrame, choices: DataFrame,
                       start=None, end=None) -> DataFrame:
    """Per label: member, patron and support totals with windowed comment and vote counts.

    Comments and choices are counted together per member first, so members are joined once
    and to one row each.  Activity of unknown members counts for 'None'.  Labels lacking
    members, comments or votes drop out.
    """
    window = closed_range("created_at_date", start, end)
    nothing = F.lit(None).cast("long")
    activity = (comments.filter(window).select("user_id_oid", F.lit(True).alias("comment"), nothing.alias("weight"))
                .unionAll(choices.filter(window).select("user_id_oid", F.lit(False), F.col("vote_weight").cast("long")))
                .groupBy("user_id_oid").agg(F.count_if("comment").alias("_comments"),
                                            F.count_if(~F.col("comment")).alias("_votes"),
                                            F.sum("weight").alias("_weight")))
    members = users.select("id_oid", "country", PATRON, CAMPAIGN, F.lit(1).alias("_member"))
    joined = members.join(activity, members.id_oid == activity.user_id_oid, "full")
    g = joined.groupBy(F.coalesce(F.col("country"), F.lit("None")).alias("country")).agg(
        F.sum(F.col(PATRON).cast("long")).alias("is_patron"),
        F.round(F.sum(CAMPAIGN).cast("double") / F.lit(100.0), 0).alias("lifetime_support"),
        F.count("_member").alias("n_users"),
        F.sum("_comments").alias("n_comments"),
        F.sum("_votes").alias("n_votes"),
        F.sum("_weight").alias("w_votes"))
    return g.filter("n_users > 0 and n_comments > 0 and n_votes > 0").select(
        "country", "is_patron", "lifetime_support", "n_users",
        F.try_divide(F.col("lifetime_support"), F.col("is_patron").cast("double")).alias("lifetime_support_per_patron"),
        "n_comments", "n_votes", "w_votes")


def top_countries_of(metrics: DataFrame, n_countries: int = 10,
                     sort: str = "lifetime_support") -> DataFrame:
    """The top ``n_countries`` labels by ``sort`` plus one 'others' row folding the rest."""
    check_column(metrics, sort)
    ranked = rank_with_others(metrics, "country", sort, n_countries)
    g = ranked.groupBy("country").agg(
        F.min("_rank").alias("_rank"),
        F.sum("is_patron").alias("is_patron"),
        F.round(F.sum("lifetime_support"), 0).alias("lifetime_support"),
        F.sum("n_users").alias("n_users"),
        F.sum("n_comments").alias("n_comments"),
        F.sum("n_votes").alias("n_votes"),
        F.sum("w_votes").alias("w_votes"),
    )
    return g.select(
        "country", "is_patron", "lifetime_support", "n_users",
        F.try_divide(F.col("lifetime_support"), F.col("n_users").cast("double"))
        .alias("lifetime_support_per_user"),
        "n_comments", "n_votes", "w_votes", "_rank",
    ).orderBy("_rank").drop("_rank")


def country_metrics(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Member and support totals per country label with windowed activity counts."""
    layers = Layers(spark, data_dir)
    return country_metrics_of(layers.users, layers.comments, layers.choices, start, end)


def top_countries(spark: SparkSession, data_dir: str, start=None, end=None,
                  n_countries: int = 10, sort: str = "lifetime_support") -> DataFrame:
    """Top countries by a metric plus an 'others' row; totals equal country_metrics."""
    return top_countries_of(country_metrics(spark, data_dir, start, end), n_countries, sort)


# --- Reference SQL (DuckDB), over the bronze WITH clause --------------------------

COUNTRY_METRICS_SQL = BRONZE_SQL + """
, u AS (SELECT coalesce(country, 'None') AS country,
               sum(patreon_status_is_patron::BIGINT)::BIGINT AS is_patron,
               round(sum(patreon_status_campaign_lifetime_support_cents) / 100.0, 0) AS lifetime_support,
               count(*) AS n_users
        FROM users_bronze GROUP BY 1),
c AS (SELECT coalesce(country, 'None') AS country, count(*) AS n_comments
      FROM comments_enriched WHERE created_at_date IS NOT NULL GROUP BY 1),
v AS (SELECT coalesce(country, 'None') AS country, count(*) AS n_votes,
             sum(vote_weight)::BIGINT AS w_votes
      FROM votes_enriched WHERE created_at_date IS NOT NULL GROUP BY 1),
country_metrics AS (
  SELECT u.country, is_patron, lifetime_support, n_users,
         lifetime_support / nullif(is_patron, 0) AS lifetime_support_per_patron,
         n_comments, n_votes, w_votes
  FROM u JOIN c USING (country) JOIN v USING (country))
SELECT * FROM country_metrics
"""

TOP_COUNTRIES_SQL = COUNTRY_METRICS_SQL.replace(
    "\nSELECT * FROM country_metrics\n", """
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY lifetime_support DESC NULLS LAST, country) AS rk
  FROM country_metrics)
SELECT CASE WHEN rk <= 10 THEN country ELSE 'others' END AS country,
       sum(is_patron)::BIGINT AS is_patron, round(sum(lifetime_support), 0) AS lifetime_support,
       sum(n_users)::BIGINT AS n_users,
       round(sum(lifetime_support), 0) / nullif(sum(n_users), 0) AS lifetime_support_per_user,
       sum(n_comments)::BIGINT AS n_comments, sum(n_votes)::BIGINT AS n_votes,
       sum(w_votes)::BIGINT AS w_votes
FROM ranked GROUP BY 1 ORDER BY min(rk)
""")
