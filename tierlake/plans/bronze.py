"""Bronze layer: the latest state of each document, built from gated raw rows.

``Layers`` wires them to a data folder so that
reports and silver views can be composed lazily; the write side lives in
``tierlake.plans.pipelines``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tierlake.operators.children import (explode_ballots, explode_translations, split_choices,
                                         split_translations)
from tierlake.operators.quality import QualityError, assert_no_nulls, assert_unique
from tierlake.operators.versions import latest_versions, with_content
from tierlake.plans import raw

USER_KEY = ["id_oid"]
POST_KEY = ["id_oid"]
TRANSLATION_KEY = ["id_oid", "translations_language"]
COMMENT_KEY = ["id_oid"]
CHOICE_KEY = ["id_oid", "vote_index"]


def post_parents(versions: DataFrame) -> DataFrame:
    """Parent rows of post versions: every column but ``translations``."""
    return versions.drop("translations")


def post_translations(versions: DataFrame) -> DataFrame:
    """Child rows of post versions: one per translation with a language and a readable date."""
    return split_translations(explode_translations(versions))[0]


def check_posts(parents: DataFrame) -> None:
    """Key and date gates of a post refine run; raise before anything is written."""
    assert_no_nulls(parents, ["id_oid", "created_at_date", "updated_at_date"])
    assert_unique(parents, POST_KEY)


def check_refused(refused: DataFrame, table: str) -> None:
    """Raise if any child row was refused."""
    sample = refused.select("id_oid", "reason").limit(5).collect()
    if sample:
        raise QualityError(f"rows refused for {table}: {[tuple(r) for r in sample]}")


def check_comments(rows: DataFrame) -> None:
    assert_no_nulls(rows, ["id_oid", "updated_at_date"])
    assert_unique(rows, COMMENT_KEY)


def check_users(rows: DataFrame) -> None:
    assert_no_nulls(rows, ["id_oid"])


class Layers:
    """Lazy raw, bronze and silver DataFrames over one folder of export tables.

    Bronze here is what one refine run over all rows produces, with an unbounded
    window.  Nothing is computed until an action runs on a returned DataFrame.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def latest(self, entity: str, measures: dict[str, Column] | None = None) -> DataFrame:
        """Latest versions of the documents that pass the load gate.

        All versions of a document are brought together once; the gate, the choice of the
        latest version and joins by id then work within these partitions.  ``measures`` are
        columns computed before that: who needs only the length of a text does not move it.
        """
        rows = with_content(raw.raw_rows(self.spark, self.data_dir, entity)).withColumns(measures or {})
        if entity != "users":     # members have no gate, so only their latest rows need to move
            rows = rows.repartition("id_oid")
        return latest_versions(raw.gate(rows, entity)[0])

    @cached_property
    def users(self) -> DataFrame:
        return self.latest("users")

    @cached_property
    def post_versions(self) -> DataFrame:
        return self.latest("posts")

    @cached_property
    def posts(self) -> DataFrame:
        return post_parents(self.post_versions)

    @cached_property
    def translations(self) -> DataFrame:
        return post_translations(self.post_versions)

    @cached_property
    def comments(self) -> DataFrame:
        return self.latest("comments")

    @cached_property
    def ballots(self) -> DataFrame:
        """Latest ballot versions, one row per ballot id, votes still nested."""
        return self.latest("ballots")

    @cached_property
    def choices(self) -> DataFrame:
        return split_choices(explode_ballots(self.ballots))[0]

    def localized_posts(self, language: str = "en") -> DataFrame:
        from tierlake.plans.silver import localized_posts
        return localized_posts(self.posts, self.translations, language)

    @cached_property
    def comments_enriched(self) -> DataFrame:
        from tierlake.plans.silver import comments_enriched
        return comments_enriched(self.comments, self.posts, self.users)

    @cached_property
    def votes_enriched(self) -> DataFrame:
        from tierlake.plans.silver import votes_enriched
        return votes_enriched(self.choices, self.localized_posts("en"), self.users)


def _sql_ts(text: str) -> str:
    """DuckDB expression parsing export date text the way ``parse_utc_timestamp`` does."""
    return (f"CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:"
            f"\\d{{2}}(\\.\\d{{1,6}})?Z') THEN try_strptime(replace(replace({text}, 'T', ' '), 'Z', ''),"
            f" ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END")


_VERSION_SQL = "coalesce(updated_at_date, created_at_date, TIMESTAMP '1901-01-01 00:00:00')"

# Reference SQL (DuckDB) of the bronze tables and silver views built from the four
# document tables; report SQL appends its final SELECT to this WITH clause.
BRONZE_SQL = f"""
WITH
users_flat AS (
  SELECT _id."$oid" AS id_oid,
         {_sql_ts('created_at."$date"')} AS created_at_date,
         {_sql_ts('updated_at."$date"')} AS updated_at_date,
         country, language,
         patreon_status.is_patron AS patreon_status_is_patron,
         patreon_status.is_follower AS patreon_status_is_follower,
         patreon_status.is_free_trial AS patreon_status_is_free_trial,
         patreon_status.campaign_lifetime_support_cents AS patreon_status_campaign_lifetime_support_cents,
         patreon_status.lifetime_support_cents AS patreon_status_lifetime_support_cents,
         patreon_status.last_charge.status AS patreon_status_last_charge_status,
         {_sql_ts('patreon_status.last_charge.date."$date"')} AS patreon_status_last_charge_date_date,
         exported_at
  FROM user_docs),
users_bronze AS (
  SELECT DISTINCT * EXCLUDE (rk, exported_at) FROM (
    SELECT *, rank() OVER (PARTITION BY id_oid ORDER BY {_VERSION_SQL} DESC) AS rk FROM users_flat)
  WHERE rk = 1),
posts_flat AS (
  SELECT _id."$oid" AS id_oid,
         {_sql_ts('created_at."$date"')} AS created_at_date,
         {_sql_ts('updated_at."$date"')} AS updated_at_date,
         type, multiple_votes, translations, exported_at
  FROM post_docs),
posts_ok AS (
  SELECT * FROM posts_flat
  WHERE id_oid IS NOT NULL AND created_at_date IS NOT NULL AND updated_at_date IS NOT NULL),
posts_gated AS (
  SELECT p.* FROM posts_ok p SEMI JOIN (
    SELECT exported_at, id_oid FROM posts_ok GROUP BY exported_at, id_oid
    HAVING count(DISTINCT {{'c': created_at_date, 'u': updated_at_date, 't': type,
                            'm': multiple_votes, 'tr': translations}}) = 1) k
  ON p.exported_at = k.exported_at AND p.id_oid = k.id_oid),
post_versions AS (
  SELECT DISTINCT * EXCLUDE (rk, exported_at) FROM (
    SELECT *, rank() OVER (PARTITION BY id_oid ORDER BY {_VERSION_SQL} DESC) AS rk FROM posts_gated)
  WHERE rk = 1),
posts_bronze AS (SELECT * EXCLUDE (translations) FROM post_versions),
translations_bronze AS (
  SELECT id_oid, t.language AS translations_language, t.title AS translations_title,
         t.description AS translations_description, t.options AS translations_options,
         {_sql_ts('t.created_at."$date"')} AS translations_created_at_date
  FROM (SELECT id_oid, unnest(translations) AS t FROM post_versions)
  WHERE t.language IS NOT NULL AND translations_created_at_date IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY id_oid, t.language) = 1),
comments_flat AS (
  SELECT _id."$oid" AS id_oid,
         {_sql_ts('created_at."$date"')} AS created_at_date,
         {_sql_ts('updated_at."$date"')} AS updated_at_date,
         post_id."$oid" AS post_id_oid, user_id."$oid" AS user_id_oid, body, exported_at
  FROM comment_docs),
comments_ok AS (
  SELECT * FROM comments_flat
  WHERE id_oid IS NOT NULL AND created_at_date IS NOT NULL AND updated_at_date IS NOT NULL),
comments_gated AS (
  SELECT c.* FROM comments_ok c SEMI JOIN (
    SELECT exported_at, id_oid FROM comments_ok GROUP BY exported_at, id_oid
    HAVING count(DISTINCT {{'c': created_at_date, 'u': updated_at_date, 'p': post_id_oid,
                            'us': user_id_oid, 'b': body}}) = 1) k
  ON c.exported_at = k.exported_at AND c.id_oid = k.id_oid),
comments_bronze AS (
  SELECT DISTINCT * EXCLUDE (rk, exported_at) FROM (
    SELECT *, rank() OVER (PARTITION BY id_oid ORDER BY {_VERSION_SQL} DESC) AS rk FROM comments_gated)
  WHERE rk = 1),
ballots_flat AS (
  SELECT _id."$oid" AS id_oid,
         {_sql_ts('created_at."$date"')} AS created_at_date,
         {_sql_ts('updated_at."$date"')} AS updated_at_date,
         post_id."$oid" AS post_id_oid, user_id."$oid" AS user_id_oid, votes, exported_at
  FROM ballot_docs),
ballots_top AS (
  SELECT * EXCLUDE (top) FROM (
    SELECT *, max(updated_at_date) OVER (PARTITION BY exported_at, id_oid) AS top
    FROM ballots_flat WHERE id_oid IS NOT NULL AND updated_at_date IS NOT NULL)
  WHERE updated_at_date = top),
ballots_gated AS (
  SELECT DISTINCT b.* FROM ballots_top b SEMI JOIN (
    SELECT exported_at, id_oid FROM ballots_top GROUP BY exported_at, id_oid
    HAVING count(DISTINCT {{'c': created_at_date, 'u': updated_at_date, 'p': post_id_oid,
                            'us': user_id_oid, 'v': votes}}) = 1) k
  ON b.exported_at = k.exported_at AND b.id_oid = k.id_oid),
ballots_latest AS (
  SELECT DISTINCT * EXCLUDE (rk, exported_at) FROM (
    SELECT *, rank() OVER (PARTITION BY id_oid ORDER BY {_VERSION_SQL} DESC) AS rk FROM ballots_gated)
  WHERE rk = 1),
choices_bronze AS (
  SELECT id_oid, created_at_date, updated_at_date, post_id_oid, user_id_oid,
         v.index AS vote_index, v.weight AS vote_weight
  FROM (SELECT *, unnest(votes) AS v FROM ballots_latest)
  WHERE v.index IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY id_oid, v.index) = 1),
localized_posts AS (
  SELECT p.id_oid, p.created_at_date, p.updated_at_date, p.type, p.multiple_votes,
         t.translations_title, t.translations_description,
         CAST(o.i - 1 AS INTEGER) AS index, o.opt AS option
  FROM posts_bronze p
  JOIN translations_bronze t ON t.id_oid = p.id_oid AND t.translations_language = 'en',
  LATERAL (SELECT unnest(CASE WHEN len(t.translations_options) = 0 THEN [''] ELSE t.translations_options END) AS opt,
                  generate_subscripts(CASE WHEN len(t.translations_options) = 0 THEN [''] ELSE t.translations_options END, 1) AS i) o),
comments_enriched AS (
  SELECT c.id_oid AS post_comments_id_oid, c.created_at_date, c.updated_at_date, c.post_id_oid,
         c.user_id_oid, c.body, p.type, p.multiple_votes, u.country, u.language,
         u.patreon_status_is_patron, u.patreon_status_is_follower, u.patreon_status_is_free_trial,
         u.patreon_status_campaign_lifetime_support_cents, u.patreon_status_lifetime_support_cents,
         u.patreon_status_last_charge_status, u.patreon_status_last_charge_date_date
  FROM comments_bronze c
  LEFT JOIN posts_bronze p ON p.id_oid = c.post_id_oid
  LEFT JOIN users_bronze u ON u.id_oid = c.user_id_oid),
votes_enriched AS (
  SELECT v.id_oid AS vote_id_oid, v.created_at_date, v.updated_at_date, v.post_id_oid,
         v.user_id_oid, v.vote_index, v.vote_weight, l.type, l.multiple_votes,
         l.translations_title, l.translations_description, l.option, u.country, u.language,
         u.patreon_status_is_patron, u.patreon_status_is_follower, u.patreon_status_is_free_trial,
         u.patreon_status_campaign_lifetime_support_cents, u.patreon_status_lifetime_support_cents,
         u.patreon_status_last_charge_status, u.patreon_status_last_charge_date_date
  FROM choices_bronze v
  LEFT JOIN localized_posts l ON l.id_oid = v.post_id_oid AND l.index = v.vote_index
  LEFT JOIN users_bronze u ON u.id_oid = v.user_id_oid)
"""
