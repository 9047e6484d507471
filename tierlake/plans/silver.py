"""Silver views: bronze tables joined for reporting, kept lazy.

Joins are plain equi-joins and the physical strategy is left to Spark: with
adaptive execution a side that turns out small at runtime is broadcast, and a
hot key (one poll or post drawing a large share of rows) is split by the skew
join rule.  ``publish_view`` names a view so that SQL readers see current bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.children import explode_options

USER_ATTRIBUTES = [
    "country", "language",
    "patreon_status_is_patron", "patreon_status_is_follower", "patreon_status_is_free_trial",
    "patreon_status_campaign_lifetime_support_cents", "patreon_status_lifetime_support_cents",
    "patreon_status_last_charge_status", "patreon_status_last_charge_date_date",
]
POST_ATTRIBUTES = ["type", "multiple_votes"]


def localized_posts(posts: DataFrame, translations: DataFrame, language: str = "en") -> DataFrame:
    """Each post joined to its translation in ``language``, one row per option.

    Posts without that translation are absent; empty options give one row
    ``(0, '')`` and NULL options none.
    """
    t = (translations.filter(F.col("translations_language") == F.lit(language))
         .select("id_oid", "translations_title", "translations_description",
                 "translations_options"))
    joined = posts.select("id_oid", "created_at_date", "updated_at_date", *POST_ATTRIBUTES) \
        .join(t, "id_oid", "inner")
    return explode_options(joined, "translations_options")


def _users_side(users: DataFrame) -> DataFrame:
    return users.select(F.col("id_oid").alias("_user_id"), *USER_ATTRIBUTES)


def with_members(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Rows with a ``user_id_oid`` and the current attributes of that member.

    Unknown members give NULL attributes; a member tied at the latest version repeats a row.
    """
    u = _users_side(users)
    return activity.join(u, activity.user_id_oid == u._user_id, "left").drop("_user_id")


def comments_enriched(comments: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Every comment with its post's and author's current attributes.

    Unmatched sides are NULL; a user tied at its latest version repeats the comment.
    """
    p = posts.select(F.col("id_oid").alias("_post_id"), *POST_ATTRIBUTES)
    c = comments.select(F.col("id_oid").alias("post_comments_id_oid"), "created_at_date",
                        "updated_at_date", "post_id_oid", "user_id_oid", "body")
    return with_members(c.join(p, c.post_id_oid == p._post_id, "left").drop("_post_id"), users)


def votes_enriched(choices: DataFrame, localized: DataFrame, users: DataFrame) -> DataFrame:
    """Every choice with its poll option text and the voter's current attributes.

    A choice matches the localized post row of the same post and option index;
    orphans (unknown post, no English text, index out of range) keep NULL post
    columns.  Members come first, so that the long texts of polls do not travel to them.
    """
    lp = localized.select(F.col("id_oid").alias("_post_id"),
                          F.col("index").cast("bigint").alias("_index"),
                          *POST_ATTRIBUTES, "translations_title", "translations_description",
                          "option")
    c = choices.select(F.col("id_oid").alias("vote_id_oid"), "created_at_date",
                       "updated_at_date", "post_id_oid", "user_id_oid", "vote_index",
                       "vote_weight")
    voters = with_members(c, users)
    same_option = (F.col("post_id_oid") == F.col("_post_id")) & (F.col("vote_index") == F.col("_index"))
    return voters.join(lp, same_option, "left").select(
        *c.columns, *[x for x in lp.columns if x not in ("_post_id", "_index")], *USER_ATTRIBUTES)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view named ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


_USER_COLUMNS = ", ".join(f"u.{c}" for c in USER_ATTRIBUTES)

# The same three views as SQL over the stored bronze tables of the database {db}.
SILVER_VIEWS = {
    "localized_posts": """
SELECT p.id_oid, p.created_at_date, p.updated_at_date, p.type, p.multiple_votes,
       t.translations_title, t.translations_description, o.index, o.option
FROM {db}.posts_bronze p
JOIN {db}.posts_translations_bronze t ON t.id_oid = p.id_oid AND t.translations_language = 'en'
LATERAL VIEW posexplode(if(size(t.translations_options) = 0, array(''), t.translations_options)) o AS index, option""",
    "comments_enriched": f"""
SELECT c.id_oid AS post_comments_id_oid, c.created_at_date, c.updated_at_date, c.post_id_oid, c.user_id_oid,
       c.body, p.type, p.multiple_votes, {_USER_COLUMNS}
FROM {{db}}.posts_comments_bronze c
LEFT JOIN {{db}}.posts_bronze p ON p.id_oid = c.post_id_oid
LEFT JOIN {{db}}.users_bronze u ON u.id_oid = c.user_id_oid""",
    "votes_enriched": f"""
SELECT v.id_oid AS vote_id_oid, v.created_at_date, v.updated_at_date, v.post_id_oid, v.user_id_oid,
       v.vote_index, v.vote_weight, l.type, l.multiple_votes, l.translations_title,
       l.translations_description, l.option, {_USER_COLUMNS}
FROM {{db}}.votes_bronze v
LEFT JOIN {{db}}.users_bronze u ON u.id_oid = v.user_id_oid
LEFT JOIN {{db}}.localized_posts l ON l.id_oid = v.post_id_oid AND l.index = v.vote_index""",
}
