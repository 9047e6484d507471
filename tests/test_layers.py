"""Bronze tables and silver views agree with their reference SQL."""

import pytest

from tests.oracle import assert_matches
from tierlake.plans.bronze import BRONZE_SQL, Layers

LAYERS = ["users", "posts", "translations", "comments", "choices", "comments_enriched",
          "votes_enriched"]
SQL_NAMES = {"users": "users_bronze", "posts": "posts_bronze",
             "translations": "translations_bronze", "comments": "comments_bronze",
             "choices": "choices_bronze"}


@pytest.mark.parametrize("layer", LAYERS)
def test_layer_matches_reference_sql(spark, sf_medium, layer):
    df = getattr(Layers(spark, sf_medium), layer)
    table = SQL_NAMES.get(layer, layer)
    assert_matches(df, sf_medium, BRONZE_SQL + f" SELECT * FROM {table}")


def test_localized_posts_matches_reference_sql(spark, odd_dir):
    df = Layers(spark, odd_dir).localized_posts("en")
    assert_matches(df, odd_dir, BRONZE_SQL + " SELECT * FROM localized_posts")


@pytest.mark.parametrize("layer", ["users", "comments", "choices", "votes_enriched"])
def test_odd_rows_match_reference_sql(spark, odd_dir, layer):
    df = getattr(Layers(spark, odd_dir), layer)
    table = SQL_NAMES.get(layer, layer)
    assert_matches(df, odd_dir, BRONZE_SQL + f" SELECT * FROM {table}")
