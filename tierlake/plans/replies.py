"""Stored chat-model replies: parse their content, price their usage, pick the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.columns import utc_month
from tierlake.functions.replies import parse_reply_content
from tierlake.plans.warehouse import Database, scratch_database
from tierlake.sources.documents import read_replies

# Dollars per 1,000 tokens for prompt (input) and completion (output) tokens.
INPUT_RATE = 0.001
OUTPUT_RATE = 0.002


def parse_replies_of(replies: DataFrame) -> DataFrame:
    """One row per reply choice with ``valid``, ``summary`` and ``keywords``.

    Identical stored rows count once; a NULL response or an empty choice list gives
    no rows.
    """
    choices = replies.distinct().select(
        "request_id", "post_id", "requested_at",
        F.explode(F.col("response").getField("choices")).alias("c"))
    parsed = choices.select(
        "request_id", "post_id", "requested_at",
        F.col("c").getField("index").alias("choice_index"),
        F.col("c").getField("finish_reason").alias("finish_reason"),
        parse_reply_content(F.col("c").getField("message").getField("content")).alias("p"))
    return parsed.select("request_id", "post_id", "requested_at", "choice_index",
                         "finish_reason", "p.valid", "p.summary", "p.keywords")


def invalid_replies_of(parsed: DataFrame) -> DataFrame:
    """The side table of choices whose content is not a valid summary object."""
    return parsed.filter(~F.col("valid"))


def store_choices(db: Database, replies: DataFrame) -> DataFrame:
    """Parse replies once and store their choices, with the invalid ones in a side table."""
    db.replace({"reply_choices": (parse_replies_of(replies), None)})
    choices = db.read("reply_choices")
    db.replace({"invalid_replies": (invalid_replies_of(choices), None)})
    return choices


def usage_cost_of(replies: DataFrame, input_rate: float = INPUT_RATE,
                  output_rate: float = OUTPUT_RATE, keep=()) -> DataFrame:
    """Dollar cost of each request from its token usage; NULL usage gives NULL cost."""
    usage = F.col("response").getField("usage")
    r = replies.distinct().select(
        "request_id", "post_id", "requested_at", *keep,
        usage.getField("prompt_tokens").alias("prompt_tokens"),
        usage.getField("completion_tokens").alias("completion_tokens"))
    cost = (F.col("prompt_tokens") * F.lit(input_rate)
            + F.col("completion_tokens") * F.lit(output_rate)) / F.lit(1000.0)
    return r.withColumn("cost_usd", cost)


def cost_by_month_of(replies: DataFrame, input_rate: float = INPUT_RATE,
                     output_rate: float = OUTPUT_RATE) -> DataFrame:
    """Requests, tokens, cost and failures per UTC month of the request and model."""
    r = replies.distinct().withColumn("_model", F.col("response").getField("model")) \
        .withColumn("_failed", F.col("response").isNull())
    j = usage_cost_of(r, input_rate, output_rate, keep=["_model", "_failed"]) \
        .withColumnsRenamed({"_model": "model", "_failed": "failed"})
    return (j.groupBy(utc_month("requested_at").alias("date"), "model")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum("prompt_tokens").alias("prompt_tokens"),
                 F.sum("completion_tokens").alias("completion_tokens"),
                 F.sum("cost_usd").alias("cost_usd"),
                 F.count_if("failed").alias("n_failed"))
            .orderBy("date", "model"))


def latest_summary_of(replies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Most recent valid summary per post, with the post's number of requests.

    The pick is a ``max`` over a struct ordered by (requested_at, request_id,
    -choice_index): one partial aggregate, no window over a post's requests.
    """
    best = (parsed.filter(F.col("valid")).groupBy("post_id").agg(F.max(F.struct(
        F.col("requested_at"), F.col("request_id"), (-F.col("choice_index")).alias("_neg"),
        F.col("summary"), F.col("keywords"))).alias("b")))
    counts = replies.groupBy("post_id").agg(F.countDistinct("request_id").alias("n_requests"))
    return best.join(counts, "post_id", "left").select(
        "post_id", F.col("b.request_id").alias("request_id"),
        F.col("b.requested_at").alias("requested_at"), F.col("b.summary").alias("summary"),
        F.col("b.keywords").alias("keywords"), "n_requests")


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reply choice with its JSON content split into summary and keywords.

    The choices are stored as ``reply_choices`` and the invalid ones also as ``invalid_replies``.
    """
    return store_choices(scratch_database(spark, "replies"), read_replies(spark, data_dir))


def model_usage_cost(spark: SparkSession, data_dir: str, input_rate: float = INPUT_RATE,
                     output_rate: float = OUTPUT_RATE) -> DataFrame:
    """Dollar cost of each stored request."""
    return usage_cost_of(read_replies(spark, data_dir), input_rate, output_rate)


def model_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, tokens and cost per month and model."""
    return cost_by_month_of(read_replies(spark, data_dir))


def latest_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent valid summary and keywords per post."""
    replies = read_replies(spark, data_dir)
    return latest_summary_of(replies, parse_replies_of(replies))


# --- Reference SQL (DuckDB) --------------------------------------------------------

MODEL_USAGE_COST_SQL = """
SELECT request_id, post_id, requested_at AT TIME ZONE 'UTC' AS requested_at,
       response.usage.prompt_tokens AS prompt_tokens,
       response.usage.completion_tokens AS completion_tokens,
       (response.usage.prompt_tokens * 0.001 + response.usage.completion_tokens * 0.002) / 1000.0
         AS cost_usd
FROM (SELECT DISTINCT * FROM summary_replies)
"""

MODEL_COST_BY_MONTH_SQL = """
SELECT date_trunc('month', requested_at AT TIME ZONE 'UTC')::DATE AS date,
       response.model AS model, count(*) AS n_requests,
       sum(response.usage.prompt_tokens)::BIGINT AS prompt_tokens,
       sum(response.usage.completion_tokens)::BIGINT AS completion_tokens,
       sum((response.usage.prompt_tokens * 0.001 + response.usage.completion_tokens * 0.002) / 1000.0)
         AS cost_usd,
       count(*) FILTER (WHERE response IS NULL) AS n_failed
FROM (SELECT DISTINCT * FROM summary_replies) GROUP BY 1, 2
"""
