"""Engagement over time: posts and comments per month, trends and the post catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import closed_range, display_text, utc_month
from tierlake.operators.trend import append_linear_trend, trend_coefficients
from tierlake.plans.bronze import BRONZE_SQL, Layers
from tierlake.plans.silver import with_members

PATRON = "patreon_status_is_patron"


def _patron_text():
    return F.coalesce(F.col(PATRON), F.lit(False)).cast("string")


# --- DataFrame -> DataFrame ------------------------------------------------------

def monthly_posts_of(posts: DataFrame) -> DataFrame:
    """Posts per UTC creation month and stored type."""
    return (posts.groupBy(utc_month("created_at_date").alias("date"), "type")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def monthly_comment_counts_of(comments: DataFrame) -> DataFrame:
    """Bronze comments per UTC creation month."""
    return (comments.groupBy(utc_month("created_at_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_comments")))


def monthly_comments_by_patron_of(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Comments per month and the author's patron flag as text."""
    return (with_members(comments, users).groupBy(utc_month("created_at_date").alias("date"),
                             _patron_text().alias("is_patron"))
            .agg(F.count(F.lit(1)).alias("n_comments")).orderBy("date", "is_patron"))


def comments_by_country_patron_of(comments: DataFrame, users: DataFrame, start=None, end=None) -> DataFrame:
    """Windowed comments per country (NULL as 'None') and patron flag, largest first.

    Comments are counted per author before the join, which reuses that partitioning.
    """
    written = (comments.filter(closed_range("created_at_date", start, end))
               .groupBy("user_id_oid").agg(F.count(F.lit(1)).alias("_n")))
    g = (with_members(written, users)
         .groupBy(F.coalesce(F.col("country"), F.lit("None")).alias("country"),
                  _patron_text().alias("is_patron"))
         .agg(F.sum("_n").alias("n_comments")))
    return g.orderBy(F.col("n_comments").desc(), "country", "is_patron")


def comment_shares_of(counts: DataFrame) -> DataFrame:
    """Shares of windowed comments within each country and of the total."""
    from tierlake.operators.ranking import share_of_total
    return counts.select(
        "country", "is_patron", "n_comments",
        share_of_total("n_comments", ["country"]).alias("share_in_country"),
        share_of_total("n_comments").alias("share_of_total"),
    ).orderBy(F.col("n_comments").desc(), "country", "is_patron")


def monthly_activity_of(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts per month and type stacked on comments per month (type 'comments')."""
    c = monthly_comment_counts_of(comments).select(
        "date", F.lit("comments").alias("type"), F.col("n_comments").alias("n_posts"))
    return monthly_posts_of(posts).unionByName(c).orderBy("date", "type")


def catalog_of(localized: DataFrame, start="2020-01-01", end=None) -> DataFrame:
    """Distinct posts with text in the window, newest first, with their display text."""
    rows = localized.filter(closed_range("created_at_date", start, end)).select(
        "id_oid", "created_at_date", display_text().alias("translation_en")).distinct()
    return rows.orderBy(F.col("created_at_date").desc(), F.col("id_oid").asc())


def latest_of(catalog: DataFrame) -> DataFrame:
    """The newest post of a catalog; ties to the smallest id."""
    return catalog.orderBy(F.col("created_at_date").desc(), F.col("id_oid").asc()).limit(1)


# --- Jobs over a data folder -----------------------------------------------------

def monthly_posts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per creation month and post type."""
    return monthly_posts_of(Layers(spark, data_dir).posts).orderBy("date", "type")


def monthly_comments_by_patron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per creation month and the author's current patron flag."""
    layers = Layers(spark, data_dir)
    return monthly_comments_by_patron_of(layers.comments, layers.users)


def comments_by_country_patron(spark: SparkSession, data_dir: str,
                               start=None, end=None) -> DataFrame:
    """Comments created in ``[start, end]`` per author country and patron flag."""
    layers = Layers(spark, data_dir)
    return comments_by_country_patron_of(layers.comments, layers.users, start, end)


def comments_share_by_country_patron(spark: SparkSession, data_dir: str,
                                     start=None, end=None) -> DataFrame:
    """Country shares of windowed comments and patron shares within each country."""
    return comment_shares_of(comments_by_country_patron(spark, data_dir, start, end))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly post counts per type stacked on monthly comment counts."""
    layers = Layers(spark, data_dir)
    return monthly_activity_of(layers.posts, layers.comments)


def monthly_activity_trend(spark: SparkSession, data_dir: str, prefix: str = "linear ") -> DataFrame:
    """Monthly activity plus a fitted least-squares line per series."""
    out = append_linear_trend(monthly_activity(spark, data_dir), "date", "n_posts", "type", prefix)
    return out.orderBy("date", "type")


def trend_coefficients_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and intercept of each monthly activity series."""
    return trend_coefficients(monthly_activity(spark, data_dir), "date", "n_posts", "type") \
        .orderBy("type")


def post_catalog(spark: SparkSession, data_dir: str, start="2020-01-01", end=None) -> DataFrame:
    """Posts with English text created in the window, newest first."""
    return catalog_of(Layers(spark, data_dir).localized_posts("en"), start, end)


def latest_post(spark: SparkSession, data_dir: str, start="2020-01-01", end=None) -> DataFrame:
    """The newest post of the catalog window."""
    return latest_of(post_catalog(spark, data_dir, start, end))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current member: comments, ballots, choices, vote weight and activity span.

    Both activity sources are aggregated per user before the joins, so each join
    sees one row per user and the three inputs share one partitioning key.
    """
    layers = Layers(spark, data_dir)
    users = layers.users.select("id_oid").distinct()
    c = layers.comments.groupBy(F.col("user_id_oid").alias("id_oid")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.min("created_at_date").alias("_c_first"), F.max("created_at_date").alias("_c_last"))
    choices = layers.choices.select(F.col("user_id_oid").alias("_user"),
                                    F.col("id_oid").alias("_ballot"),
                                    "vote_weight", "created_at_date")
    v = choices.groupBy(F.col("_user").alias("id_oid")).agg(
        F.countDistinct("_ballot").alias("n_ballots"),
        F.count(F.lit(1)).alias("n_choices"),
        F.sum("vote_weight").alias("vote_weight"),
        F.min("created_at_date").alias("_v_first"), F.max("created_at_date").alias("_v_last"))
    j = users.join(c, "id_oid", "left").join(v, "id_oid", "left")
    return j.select(
        "id_oid",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_ballots", F.lit(0)).cast("bigint").alias("n_ballots"),
        F.coalesce("n_choices", F.lit(0)).cast("bigint").alias("n_choices"),
        F.coalesce("vote_weight", F.lit(0)).cast("bigint").alias("vote_weight"),
        F.least("_c_first", "_v_first").alias("first_activity"),
        F.greatest("_c_last", "_v_last").alias("last_activity"),
    )


# --- Reference SQL (DuckDB), over the bronze WITH clause --------------------------

MONTHLY_POSTS_BY_TYPE_SQL = BRONZE_SQL + """
SELECT date_trunc('month', created_at_date)::DATE AS date, type, count(*) AS n_posts
FROM posts_bronze GROUP BY 1, 2
"""

MONTHLY_COMMENTS_BY_PATRON_SQL = BRONZE_SQL + """
SELECT date_trunc('month', created_at_date)::DATE AS date,
       CASE WHEN coalesce(patreon_status_is_patron, false) THEN 'true' ELSE 'false' END AS is_patron,
       count(*) AS n_comments
FROM comments_enriched GROUP BY 1, 2
"""

COMMENTS_BY_COUNTRY_PATRON_SQL = BRONZE_SQL + """
SELECT coalesce(country, 'None') AS country,
       CASE WHEN coalesce(patreon_status_is_patron, false) THEN 'true' ELSE 'false' END AS is_patron,
       count(*) AS n_comments
FROM comments_enriched WHERE created_at_date IS NOT NULL
GROUP BY 1, 2 ORDER BY n_comments DESC, country, is_patron
"""

COMMENTS_SHARE_BY_COUNTRY_PATRON_SQL = BRONZE_SQL + """
SELECT country, is_patron, n_comments,
       n_comments / sum(n_comments) OVER (PARTITION BY country) AS share_in_country,
       n_comments / sum(n_comments) OVER () AS share_of_total
FROM (SELECT coalesce(country, 'None') AS country,
             CASE WHEN coalesce(patreon_status_is_patron, false) THEN 'true' ELSE 'false' END AS is_patron,
             count(*) AS n_comments
      FROM comments_enriched WHERE created_at_date IS NOT NULL GROUP BY 1, 2)
"""

MONTHLY_ACTIVITY_SQL = BRONZE_SQL + """
SELECT date_trunc('month', created_at_date)::DATE AS date, type, count(*) AS n_posts
FROM posts_bronze GROUP BY 1, 2
UNION ALL
SELECT date_trunc('month', created_at_date)::DATE, 'comments', count(*)
FROM comments_bronze GROUP BY 1
"""

TREND_COEFFICIENTS_SQL = BRONZE_SQL + """
, a AS (
  SELECT date_trunc('month', created_at_date)::DATE AS date, type, count(*) AS n_posts
  FROM posts_bronze GROUP BY 1, 2
  UNION ALL
  SELECT date_trunc('month', created_at_date)::DATE, 'comments', count(*)
  FROM comments_bronze GROUP BY 1),
p AS (SELECT *, (row_number() OVER (PARTITION BY type ORDER BY date) - 1)::DOUBLE AS x FROM a)
SELECT type, count(*) AS n_points,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(n_posts, x) END AS slope,
       CASE WHEN count(*) = 1 THEN min(n_posts)::DOUBLE ELSE regr_intercept(n_posts, x) END AS intercept,
       min(date) AS first_date, max(date) AS last_date
FROM p GROUP BY type
"""

MONTHLY_ACTIVITY_TREND_SQL = BRONZE_SQL + """
, a AS (
  SELECT date_trunc('month', created_at_date)::DATE AS date, type, count(*) AS n_posts
  FROM posts_bronze GROUP BY 1, 2
  UNION ALL
  SELECT date_trunc('month', created_at_date)::DATE, 'comments', count(*)
  FROM comments_bronze GROUP BY 1),
p AS (SELECT *, (row_number() OVER (PARTITION BY type ORDER BY date) - 1)::DOUBLE AS x FROM a),
c AS (SELECT type,
             CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(n_posts, x) END AS slope,
             CASE WHEN count(*) = 1 THEN min(n_posts)::DOUBLE ELSE regr_intercept(n_posts, x) END AS icept
      FROM p GROUP BY type)
SELECT date, type, n_posts::DOUBLE AS n_posts FROM a
UNION ALL
SELECT p.date, 'linear ' || coalesce(p.type, 'null'), c.slope * p.x + c.icept
FROM p JOIN c ON c.type IS NOT DISTINCT FROM p.type
"""

POST_CATALOG_SQL = BRONZE_SQL + """
SELECT DISTINCT id_oid, created_at_date,
       CASE WHEN translations_description IS NULL OR translations_description = ''
            THEN translations_title ELSE translations_description END AS translation_en
FROM localized_posts WHERE created_at_date >= TIMESTAMP '2020-01-01'
ORDER BY created_at_date DESC, id_oid
"""

LATEST_POST_SQL = POST_CATALOG_SQL + " LIMIT 1"

USER_ACTIVITY_SUMMARY_SQL = BRONZE_SQL + """
, c AS (SELECT user_id_oid AS id_oid, count(*) AS n, min(created_at_date) AS f, max(created_at_date) AS l
        FROM comments_bronze GROUP BY 1),
v AS (SELECT user_id_oid AS id_oid, count(DISTINCT id_oid) AS nb, count(*) AS nc,
             sum(vote_weight) AS w, min(created_at_date) AS f, max(created_at_date) AS l
      FROM choices_bronze GROUP BY 1)
SELECT u.id_oid, coalesce(c.n, 0) AS n_comments, coalesce(v.nb, 0) AS n_ballots,
       coalesce(v.nc, 0) AS n_choices, coalesce(v.w, 0)::BIGINT AS vote_weight,
       least(c.f, v.f) AS first_activity, greatest(c.l, v.l) AS last_activity
FROM (SELECT DISTINCT id_oid FROM users_bronze) u
LEFT JOIN c ON c.id_oid = u.id_oid LEFT JOIN v ON v.id_oid = u.id_oid
"""
