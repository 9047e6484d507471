"""Pick the latest version of each document and describe version histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tierlake.functions.columns import closed_range, version_time

VERSION = "_version"
CONTENT = "_content"


def with_content(df: DataFrame, ignore=("id_oid", "exported_at")) -> DataFrame:
    """Add ``_content``, which is equal for two versions of a document when their rows are.

    Simple columns count through one 64-bit hash of their values and of where they are
    NULL, which only ever tells apart the few versions of one document.  Lists and structs
    are compared themselves.  Texts that a report does not use then stay out of shuffles.
    """
    fields = [f for f in df.schema if f.name not in ignore]
    nested = [F.col(f"`{f.name}`") for f in fields if isinstance(f.dataType, (ArrayType, StructType))]
    simple = [F.col(f"`{f.name}`") for f in fields if not isinstance(f.dataType, (ArrayType, StructType))]
    values = [part for c in simple for part in (c, c.isNull())]
    return df.withColumn(CONTENT, F.struct(F.xxhash64(F.lit(0), *values).alias("hash"), *nested))


def with_version(df: DataFrame) -> DataFrame:
    """Add ``_version`` = coalesce(updated_at_date, created_at_date, 1901-01-01)."""
    return df.withColumn(VERSION, version_time())


def latest_versions(df: DataFrame, key=("id_oid",), start=None, end=None,
                    ignore=("exported_at",)) -> DataFrame:
    """Rows carrying the greatest version time of their key within ``[start, end]``.

    The window filter runs before ranking, so a newer version outside the window
    does not hide an older one inside it.  Columns in ``ignore`` are dropped and
    identical rows then count once.  Different rows tied at the latest time all
    survive; callers that need a unique key gate it afterwards.  ``rank() == 1``
    plans as a group limit on the map side, so only candidate rows are shuffled,
    and the following ``distinct`` reuses the key partitioning.  Rows that bring their
    ``_content`` are told apart by it alone.
    """
    v = with_version(df)
    v = v.filter(closed_range(F.col(VERSION), start, end))
    w = Window.partitionBy(*key).orderBy(F.col(VERSION).desc())
    top = v.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1)
    drop = [c for c in ignore if c in df.columns]
    if CONTENT in df.columns:
        same = Window.partitionBy(*key, CONTENT).orderBy(CONTENT)
        return top.withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") == 1) \
            .drop("_rank", "_copy", CONTENT, VERSION, *drop)
    return top.drop("_rank", VERSION, *drop).distinct()
