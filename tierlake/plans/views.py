"""Silver views over a data folder, published under their names.

Each job registers its view as a temporary view, so SQL readers in the same
session query current bronze through it, and returns the DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.bronze import BRONZE_SQL, Layers
from tierlake.plans.silver import publish_view


def localized_posts(spark: SparkSession, data_dir: str, language: str = "en") -> DataFrame:
    """Each post with its translation in ``language``, one row per poll option."""
    return publish_view(Layers(spark, data_dir).localized_posts(language), "localized_posts")


def comments_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze comment with its post's and author's current attributes."""
    return publish_view(Layers(spark, data_dir).comments_enriched, "comments_enriched")


def votes_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze choice with its option text and the voter's current attributes."""
    return publish_view(Layers(spark, data_dir).votes_enriched, "votes_enriched")


# Reference SQL (DuckDB) of the three views.
LOCALIZED_POSTS_SQL = BRONZE_SQL + " SELECT * FROM localized_posts"
COMMENTS_ENRICHED_SQL = BRONZE_SQL + " SELECT * FROM comments_enriched"
VOTES_ENRICHED_SQL = BRONZE_SQL + " SELECT * FROM votes_enriched"
