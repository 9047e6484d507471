"""Dashboard reports computed from stored bronze tables and stored as tables of their own.

The documents are loaded once; every report then reads the typed bronze tables, where
its filters and columns reach the Parquet scan.  Comments and choices are brought to their
members once, for all reports that join these.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.trend import append_linear_trend
from tierlake.plans import activity_reports as act
from tierlake.plans import country_reports as cty
from tierlake.plans import member_reports as mem
from tierlake.plans import pipelines as P
from tierlake.plans import poll_reports as pol
from tierlake.plans.silver import localized_posts
from tierlake.plans.warehouse import Database

COUNTS = ("n_users", "n_posts", "n_comments", "n_votes")
MEMBER = "user_id_oid"


def activity_by_member(db: Database) -> tuple[DataFrame, DataFrame]:
    """What reports use of the stored comments and choices, kept with all rows of a member together."""
    comments = db.read("posts_comments_bronze").select(MEMBER, "created_at_date")
    choices = db.read("votes_bronze").select(MEMBER, "post_id_oid", "created_at_date", "vote_index", "vote_weight")
    return P.kept_together(comments, MEMBER), P.kept_together(choices, MEMBER)


def reports_of(db: Database, comments: DataFrame, choices: DataFrame, start="2020-01-01",
               end=None) -> dict[str, DataFrame]:
    """Every dashboard report over the bronze tables of ``db``, by name.

    ``comments`` and ``choices`` are those of ``activity_by_member``.  ``start`` and ``end``
    bound the reports that look at a time window.
    """
    users, posts = db.read("users_bronze"), db.read("posts_bronze")
    localized = localized_posts(posts, db.read("posts_translations_bronze"))
    support = mem.support_of(users)
    activity = act.monthly_activity_of(posts, comments)
    return {
        "user_totals": mem.totals_of(users),
        "supporter_share": mem.supporter_share_of(support),
        "support_share_by_patron": mem.support_share_by_patron_of(users),
        "support_histogram": mem.histogram_of(support),
        "top_supporters": mem.top_supporters_of(users),
        "users_by_country": mem.by_country_of(users),
        "support_by_country_patron": mem.support_by_country_patron_of(users),
        "monthly_activity_trend": append_linear_trend(activity, "date", "n_posts", "type"),
        "monthly_comments_by_patron": act.monthly_comments_by_patron_of(comments, users),
        "comments_by_country_patron": act.comments_by_country_patron_of(comments, users, start, end),
        "monthly_votes": pol.monthly_votes_of(choices, users, start, end),
        "post_catalog": act.catalog_of(localized, start, end),
        "poll_results_all": pol.poll_results_all_of(choices, localized, users),
        "votes_per_post": pol.votes_per_post_of(choices, users),
        "top_countries": cty.top_countries_of(cty.country_metrics_of(users, comments, choices, start, end)),
    }


def publish_reports(db: Database, start="2020-01-01", end=None) -> DataFrame:
    """Store each report as a table, replacing an earlier one, and say what it holds.

    One row per report: ``n_rows``, and ``n_counted``, the sum of its count of users,
    posts, comments or votes (the first of them that it has; NULL without one).
    """
    summaries, activity = [], activity_by_member(db)
    try:
        for name, report in reports_of(db, *activity, start, end).items():
            db.replace({name: (report, None)})
            counted = next((c for c in COUNTS if c in report.columns), None)
            total = F.sum(counted).cast("double") if counted else F.lit(None).cast("double")
            summaries.append(db.read(name).agg(F.count(F.lit(1)).alias("n_rows"), total.alias("n_counted"))
                             .select(F.lit(name).alias("report"), "n_rows", "n_counted"))
    finally:
        for rows in activity:
            rows.unpersist()
    return reduce(DataFrame.unionByName, summaries)


def publish_report_tables(spark: SparkSession, data_dir: str, start="2020-01-01", end=None) -> DataFrame:
    """Load all documents into bronze tables once, then store every dashboard report."""
    return publish_reports(P.load_all(spark, data_dir, "reports"), start, end)
