"""Unnest array columns into child rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.columns import parse_utc_timestamp


def explode_translations(posts: DataFrame, key=("id_oid",)) -> DataFrame:
    """One row per element of ``translations``, fields as ``translations_<field>``.

    Empty or NULL arrays give no rows.  The element's ``created_at.$date`` text is
    parsed to ``translations_created_at_date``.
    """
    t = posts.select(*key, F.explode("translations").alias("t"))
    return t.select(
        *key,
        F.col("t.language").alias("translations_language"),
        F.col("t.title").alias("translations_title"),
        F.col("t.description").alias("translations_description"),
        F.col("t.options").alias("translations_options"),
        parse_utc_timestamp(F.col("t.created_at").getField("$date"))
        .alias("translations_created_at_date"),
    )


def explode_ballots(ballots: DataFrame, array_col: str = "votes") -> DataFrame:
    """One row per chosen option: the parent columns plus ``vote_index`` and ``vote_weight``.

    Empty or NULL ballots give no rows; a NULL weight is kept.
    """
    parent = [c for c in ballots.columns if c != array_col]
    e = ballots.select(*parent, F.explode(array_col).alias("_v"))
    return e.select(*parent, F.col("_v.index").alias("vote_index"),
                    F.col("_v.weight").alias("vote_weight"))


def split_choices(choices: DataFrame, within=()) -> tuple[DataFrame, DataFrame]:
    """Split exploded ballots into (choices to load, refused choices with a ``reason``).

    A ballot that lists an option twice does not say which weight holds, so all its
    entries for that option are refused, as are entries without an option; its other
    choices load.  ``within`` names columns that tell apart several versions of a ballot.
    The window reuses a partitioning by ballot id.
    """
    w = Window.partitionBy("id_oid", *within, "vote_index")
    reason = (F.when(F.col("vote_index").isNull(), F.lit("missing_option"))
              .when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated_option")))
    tagged = choices.withColumn("reason", reason)
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def split_translations(translations: DataFrame, within=()) -> tuple[DataFrame, DataFrame]:
    """Split exploded translations into (rows to load, refused rows with a ``reason``).

    A translation needs a language and a readable date, and a post that has two of one
    language does not say which one holds.  The post's other translations load.  ``within``
    names columns that tell apart several versions of a post.
    """
    w = Window.partitionBy("id_oid", *within, "translations_language")
    reason = (F.when(F.col("translations_language").isNull(), F.lit("missing_language"))
              .when(F.col("translations_created_at_date").isNull(), F.lit("bad_created_at"))
              .when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated_language")))
    tagged = translations.withColumn("reason", reason)
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def explode_options(df: DataFrame, options_col: str = "translations_options") -> DataFrame:
    """One row per option with its 0-based ``index``.

    An empty list gives one row ``(0, '')``; a NULL list gives no rows.
    """
    opts = F.col(options_col)
    padded = F.when(F.size(opts) == 0, F.array(F.lit(""))).otherwise(opts)
    keep = [c for c in df.columns if c != options_col]
    return df.select(*keep, F.posexplode(padded).alias("index", "option"))
