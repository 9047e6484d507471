"""Approximate distinct counts that are exact for small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str, bits: int = 14) -> DataFrame:
    """Distinct non-NULL ``value`` per ``group``, estimated in one pass.

    A sketch lists the values of a small group and turns into ``2 ** bits`` counters as the
    group grows, so small groups are counted exactly and the shuffle carries no more than a
    sketch for each group and task.  A NULL group is a group of its own.
    """
    sketch = F.hll_sketch_agg(F.col(value), F.lit(bits))
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out))
