"""Readers for the document exports and the stored model replies.

Each entity is one table of export rows: ids are ``struct<$oid>``, dates are
``struct<$date>`` holding text, and ``exported_at`` names the export drop that
carried the row.  A table name maps to ``<data_dir>/<table>.parquet``, a folder
or a file, on any file system Spark can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Entity name -> table name of its export rows.
DOCUMENT_TABLES = {
    "users": "user_docs",
    "posts": "post_docs",
    "comments": "comment_docs",
    "ballots": "ballot_docs",
}
REPLY_TABLE = "summary_replies"

_OID = T.StructType([T.StructField("$oid", T.StringType())])
_DATE = T.StructType([T.StructField("$date", T.StringType())])

_COMMON = [
    T.StructField("_id", _OID),
    T.StructField("created_at", _DATE),
    T.StructField("updated_at", _DATE),
]

# Declared document schemas: used for JSON exports and streams, where inference
# would drift between drops.
USER_SCHEMA = T.StructType(_COMMON + [
    T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("patreon_status", T.StructType([
        T.StructField("is_patron", T.BooleanType()),
        T.StructField("is_follower", T.BooleanType()),
        T.StructField("is_free_trial", T.BooleanType()),
        T.StructField("campaign_lifetime_support_cents", T.LongType()),
        T.StructField("lifetime_support_cents", T.LongType()),
        T.StructField("last_charge", T.StructType([
            T.StructField("status", T.StringType()),
            T.StructField("date", _DATE),
        ])),
    ])),
])

TRANSLATION_SCHEMA = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("options", T.ArrayType(T.StringType())),
    T.StructField("created_at", _DATE),
])

POST_SCHEMA = T.StructType(_COMMON + [
    T.StructField("type", T.StringType()),
    T.StructField("multiple_votes", T.BooleanType()),
    T.StructField("translations", T.ArrayType(TRANSLATION_SCHEMA)),
])

COMMENT_SCHEMA = T.StructType(_COMMON + [
    T.StructField("post_id", _OID),
    T.StructField("user_id", _OID),
    T.StructField("body", T.StringType()),
])

BALLOT_SCHEMA = T.StructType(_COMMON + [
    T.StructField("post_id", _OID),
    T.StructField("user_id", _OID),
    T.StructField("votes", T.ArrayType(T.StructType([
        T.StructField("index", T.LongType()),
        T.StructField("weight", T.LongType()),
    ]))),
])

DOCUMENT_SCHEMAS = {
    "users": USER_SCHEMA,
    "posts": POST_SCHEMA,
    "comments": COMMENT_SCHEMA,
    "ballots": BALLOT_SCHEMA,
}


def with_exported_at(schema: T.StructType) -> T.StructType:
    """A document schema plus the ``exported_at`` drop time."""
    return T.StructType(schema.fields + [T.StructField("exported_at", T.TimestampType())])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Export rows of one entity ('users', 'posts', 'comments', 'ballots')."""
    return read_table(spark, data_dir, DOCUMENT_TABLES[entity])


def read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chat-model replies to thread summary requests."""
    return read_table(spark, data_dir, REPLY_TABLE)
