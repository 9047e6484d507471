"""Support reports over current members (bronze users).

Money is stored as integer cents; sums are taken over cents and divided by 100
last, so dollar figures do not accumulate floating-point error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import dollars
from tierlake.operators.ranking import check_column, share_of_total
from tierlake.operators.sketches import approx_distinct_by
from tierlake.plans.bronze import BRONZE_SQL, Layers

CAMPAIGN = "patreon_status_campaign_lifetime_support_cents"
LIFETIME = "patreon_status_lifetime_support_cents"
PATRON = "patreon_status_is_patron"
FOLLOWER = "patreon_status_is_follower"
FREE_TRIAL = "patreon_status_is_free_trial"


def _flag_count(c: str):
    return F.count_if(F.col(c).eqNullSafe(F.lit(True)))


# --- DataFrame -> DataFrame ------------------------------------------------------

def support_of(users: DataFrame) -> DataFrame:
    """Per bronze row: both support amounts in dollars (NULL as 0) and the patron flag
    (NULL as false)."""
    return users.select(
        "id_oid",
        dollars(F.coalesce(F.col(CAMPAIGN), F.lit(0))).alias("campaign_support"),
        dollars(F.coalesce(F.col(LIFETIME), F.lit(0))).alias("lifetime_support"),
        F.coalesce(F.col(PATRON), F.lit(False)).alias("is_patron"),
    )


def totals_of(users: DataFrame) -> DataFrame:
    """One row: users, patrons, patron percent, support dollars, followers, free trials."""
    agg = users.agg(
        F.countDistinct("id_oid").alias("total_users"),
        _flag_count(PATRON).alias("is_patron"),
        F.sum(CAMPAIGN).alias("_campaign"),
        F.sum(LIFETIME).alias("_lifetime"),
        _flag_count(FOLLOWER).alias("is_follower"),
        _flag_count(FREE_TRIAL).alias("is_free_trial"),
    )
    ratio = F.try_divide(F.col("is_patron").cast("double"), F.col("total_users").cast("double"))
    return agg.select(
        "total_users", "is_patron",
        (F.lit(100.0) * F.round(ratio, 3)).alias("is_patron_percent"),
        dollars("_campaign").alias("campaign_support"),
        dollars("_lifetime").alias("lifetime_support"),
        "is_follower", "is_free_trial",
    )


def supporter_share_of(support: DataFrame) -> DataFrame:
    """Count and share of rows with and without campaign support above zero."""
    g = (support.groupBy((F.col("campaign_support") > 0).alias("supporter"))
         .agg(F.count(F.lit(1)).alias("n_users")))
    return g.withColumn("share", share_of_total("n_users")).orderBy("supporter")


def support_share_by_patron_of(users: DataFrame) -> DataFrame:
    """Campaign and lifetime dollars per patron flag, with each group's campaign share."""
    g = (users.groupBy(F.coalesce(F.col(PATRON), F.lit(False)).alias("is_patron"))
         .agg(F.sum(F.coalesce(F.col(CAMPAIGN), F.lit(0))).alias("_c"),
              F.sum(F.coalesce(F.col(LIFETIME), F.lit(0))).alias("_l")))
    g = g.select("is_patron", dollars("_c").alias("campaign_support"),
                 dollars("_l").alias("lifetime_support"))
    return g.withColumn("share", share_of_total("campaign_support")).orderBy("is_patron")


def histogram_of(support: DataFrame, n_bins: int = 50) -> DataFrame:
    """Equal-width histograms of both support measures over rows with campaign support > 0.

    Bin edges come from one aggregate per measure (two rows); every row is then
    binned and counted with a partial aggregate, and empty bins are filled from a
    grid of ``n_bins`` rows per measure.  The maximum falls in the last bin; when
    all values are equal there is only bin 0.
    """
    if n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    rows = support.filter(F.col("campaign_support") > 0)
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("campaign_support").alias("measure"), F.col("campaign_support").alias("x")),
        F.struct(F.lit("lifetime_support").alias("measure"), F.col("lifetime_support").alias("x")),
    )).alias("m")).select("m.measure", "m.x")
    stats = long.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                        F.count(F.lit(1)).alias("_n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(n_bins))
    raw_bin = F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(n_bins))
    binned = long.join(F.broadcast(stats), "measure").select(
        "measure",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(raw_bin, F.lit(n_bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n_users"))
    grid = stats.select(
        "measure", "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.lit(n_bins - 1)))).alias("bin"))
    start = F.col("lo") + F.col("bin") * width
    out = grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin",
        start.alias("bin_start"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(start + width).alias("bin_end"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"))
    return out.orderBy("measure", "bin")


def by_country_of(users: DataFrame, order: str = "n_users") -> DataFrame:
    """Per raw country label (NULL as 'null'): patrons, members, campaign dollars,
    followers and free trials, sorted by ``order`` descending."""
    g = users.groupBy(F.coalesce(F.col("country"), F.lit("null")).alias("country")).agg(
        F.count_if(F.coalesce(F.col(PATRON), F.lit(False))).alias("is_patron"),
        F.countDistinct("id_oid").alias("n_users"),
        F.sum(CAMPAIGN).alias("_campaign"),
        _flag_count(FOLLOWER).alias("is_follower"),
        _flag_count(FREE_TRIAL).alias("is_free_trial"),
    )
    g = g.select("country", "is_patron", "n_users", dollars("_campaign").alias("lifetime_support"),
                 "is_follower", "is_free_trial")
    check_column(g, order)
    return g.orderBy(F.col(order).desc_nulls_last(), F.col("country").asc())


def support_by_country_patron_of(users: DataFrame) -> DataFrame:
    """Campaign dollars per country label (NULL as 'None') and patron flag, largest first."""
    g = users.groupBy(
        F.coalesce(F.col("country"), F.lit("None")).alias("country"),
        F.coalesce(F.col(PATRON), F.lit(False)).alias("is_patron"),
    ).agg(F.sum(CAMPAIGN).alias("_c"))
    g = g.select("country", "is_patron", dollars("_c").alias("campaign_support"))
    return g.orderBy(F.col("campaign_support").desc_nulls_last(), "country", "is_patron")


def top_supporters_of(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the most campaign cents (NULLs last, ties by id, then lifetime)."""
    top = users.orderBy(F.col(CAMPAIGN).desc_nulls_last(), F.col("id_oid").asc_nulls_last(),
                        F.col(LIFETIME).desc_nulls_last()).limit(k)
    return top.select(
        "id_oid", "country", "language",
        dollars(F.coalesce(F.col(CAMPAIGN), F.lit(0))).alias("campaign_support"),
        dollars(F.coalesce(F.col(LIFETIME), F.lit(0))).alias("lifetime_support"))


def share_by_country_of(by_country: DataFrame) -> DataFrame:
    """Each country's share of members and of campaign support."""
    return by_country.select(
        "country", "n_users",
        share_of_total("n_users").alias("user_share"),
        F.col("lifetime_support").alias("support"),
        share_of_total("lifetime_support").alias("support_share"),
    ).orderBy(F.col("n_users").desc(), "country")


def percentiles_of(support: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of campaign dollars of supporters,
    per patron flag; the rank error is at most ``1 / accuracy`` of the group."""
    q = F.percentile_approx("campaign_support", [0.5, 0.9, 0.99], accuracy)
    g = (support.filter(F.col("campaign_support") > 0).groupBy("is_patron")
         .agg(F.count(F.lit(1)).alias("n_users"), q.alias("_q")))
    return g.select("is_patron", "n_users", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")).orderBy("is_patron")


# --- Jobs over a data folder -----------------------------------------------------

def user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current member: support dollars with missing as 0 and the patron flag."""
    return support_of(Layers(spark, data_dir).users)


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row over current members."""
    return totals_of(Layers(spark, data_dir).users)


def supporter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with and without campaign support, counted and as shares."""
    return supporter_share_of(user_support(spark, data_dir))


def support_share_by_patron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support dollars by patron flag and each group's share of campaign support."""
    return support_share_by_patron_of(Layers(spark, data_dir).users)


def support_histogram(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Histograms of campaign and lifetime dollars of members with campaign support."""
    return histogram_of(user_support(spark, data_dir), n_bins)


def users_by_country(spark: SparkSession, data_dir: str, order: str = "n_users") -> DataFrame:
    """Members, patrons and support per raw country label."""
    return by_country_of(Layers(spark, data_dir).users, order)


def support_by_country_patron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign support per country and patron flag, largest first."""
    return support_by_country_patron_of(Layers(spark, data_dir).users)


def top_supporters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The members with the most campaign support."""
    return top_supporters_of(Layers(spark, data_dir).users, k)


def users_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country shares of members and of campaign support."""
    return share_by_country_of(users_by_country(spark, data_dir))


def support_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate support percentiles of supporting members per patron flag."""
    return percentiles_of(user_support(spark, data_dir))


def approx_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per country label over every member export row."""
    from tierlake.sources.documents import read_documents
    docs = read_documents(spark, data_dir, "users").select(
        F.coalesce(F.col("country"), F.lit("null")).alias("country"),
        F.col("_id").getField("$oid").alias("id_oid"))
    return approx_distinct_by(docs, "country", "id_oid", "n_users_approx")


# --- Reference SQL (DuckDB), over the bronze WITH clause --------------------------

USER_SUPPORT_SQL = BRONZE_SQL + """
SELECT id_oid,
       coalesce(patreon_status_campaign_lifetime_support_cents, 0) / 100.0 AS campaign_support,
       coalesce(patreon_status_lifetime_support_cents, 0) / 100.0 AS lifetime_support,
       coalesce(patreon_status_is_patron, false) AS is_patron
FROM users_bronze
"""

USER_TOTALS_SQL = BRONZE_SQL + """
SELECT total_users, is_patron,
       100 * round(is_patron / nullif(total_users, 0)::DOUBLE, 3) AS is_patron_percent,
       campaign / 100.0 AS campaign_support, lifetime / 100.0 AS lifetime_support,
       is_follower, is_free_trial
FROM (SELECT count(DISTINCT id_oid) AS total_users,
             count(*) FILTER (WHERE patreon_status_is_patron) AS is_patron,
             sum(patreon_status_campaign_lifetime_support_cents) AS campaign,
             sum(patreon_status_lifetime_support_cents) AS lifetime,
             count(*) FILTER (WHERE patreon_status_is_follower) AS is_follower,
             count(*) FILTER (WHERE patreon_status_is_free_trial) AS is_free_trial
      FROM users_bronze)
"""

SUPPORTER_SHARE_SQL = BRONZE_SQL + """
SELECT supporter, n_users, n_users / sum(n_users) OVER () AS share
FROM (SELECT coalesce(patreon_status_campaign_lifetime_support_cents, 0) > 0 AS supporter,
             count(*) AS n_users
      FROM users_bronze GROUP BY 1)
"""

SUPPORT_SHARE_BY_PATRON_SQL = BRONZE_SQL + """
SELECT is_patron, c / 100.0 AS campaign_support, l / 100.0 AS lifetime_support,
       (c / 100.0) / nullif(sum(c / 100.0) OVER (), 0) AS share
FROM (SELECT coalesce(patreon_status_is_patron, false) AS is_patron,
             sum(coalesce(patreon_status_campaign_lifetime_support_cents, 0)) AS c,
             sum(coalesce(patreon_status_lifetime_support_cents, 0)) AS l
      FROM users_bronze GROUP BY 1)
"""

USERS_BY_COUNTRY_SQL = BRONZE_SQL + """
SELECT coalesce(country, 'null') AS country,
       count(*) FILTER (WHERE coalesce(patreon_status_is_patron, false)) AS is_patron,
       count(DISTINCT id_oid) AS n_users,
       sum(patreon_status_campaign_lifetime_support_cents) / 100.0 AS lifetime_support,
       count(*) FILTER (WHERE patreon_status_is_follower) AS is_follower,
       count(*) FILTER (WHERE patreon_status_is_free_trial) AS is_free_trial
FROM users_bronze GROUP BY 1 ORDER BY n_users DESC, country
"""

SUPPORT_BY_COUNTRY_PATRON_SQL = BRONZE_SQL + """
SELECT coalesce(country, 'None') AS country, coalesce(patreon_status_is_patron, false) AS is_patron,
       sum(patreon_status_campaign_lifetime_support_cents) / 100.0 AS campaign_support
FROM users_bronze GROUP BY 1, 2 ORDER BY campaign_support DESC NULLS LAST, country, is_patron
"""

TOP_SUPPORTERS_SQL = BRONZE_SQL + """
SELECT id_oid, country, language,
       coalesce(patreon_status_campaign_lifetime_support_cents, 0) / 100.0 AS campaign_support,
       coalesce(patreon_status_lifetime_support_cents, 0) / 100.0 AS lifetime_support
FROM users_bronze
ORDER BY patreon_status_campaign_lifetime_support_cents DESC NULLS LAST, id_oid ASC NULLS LAST,
         patreon_status_lifetime_support_cents DESC NULLS LAST
LIMIT 10
"""

USERS_SHARE_BY_COUNTRY_SQL = BRONZE_SQL + """
SELECT country, n_users, n_users / sum(n_users) OVER () AS user_share,
       support, support / nullif(sum(support) OVER (), 0) AS support_share
FROM (SELECT coalesce(country, 'null') AS country, count(DISTINCT id_oid) AS n_users,
             sum(patreon_status_campaign_lifetime_support_cents) / 100.0 AS support
      FROM users_bronze GROUP BY 1)
"""

SUPPORT_HISTOGRAM_SQL = BRONZE_SQL + """
, s AS (
  SELECT coalesce(patreon_status_campaign_lifetime_support_cents, 0) / 100.0 AS c,
         coalesce(patreon_status_lifetime_support_cents, 0) / 100.0 AS l
  FROM users_bronze WHERE coalesce(patreon_status_campaign_lifetime_support_cents, 0) > 0),
m AS (SELECT 'campaign_support' AS measure, c AS x FROM s
      UNION ALL SELECT 'lifetime_support', l FROM s),
st AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM m GROUP BY 1),
b AS (SELECT m.measure,
             CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / (hi - lo) * 50), 49) END::INTEGER AS bin
      FROM m JOIN st USING (measure)),
grid AS (SELECT measure, lo, hi, unnest(CASE WHEN hi = lo THEN [0] ELSE range(0, 50) END)::INTEGER AS bin
         FROM st)
SELECT g.measure, g.bin, lo + g.bin * (hi - lo) / 50.0 AS bin_start,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * (hi - lo) / 50.0 + (hi - lo) / 50.0 END AS bin_end,
       coalesce(n, 0) AS n_users
FROM grid g LEFT JOIN (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2) c
  ON c.measure = g.measure AND c.bin = g.bin
"""
