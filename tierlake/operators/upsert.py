"""Upsert as DataFrame algebra: replace matching rows, insert the rest, never delete.

Keys match with ``=``, so a NULL key never matches and always inserts, and the
incoming row wins even when it is older.  The plan is one anti join of the
target against the batch keys plus a union, so it shuffles once on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.quality import QualityError, duplicate_keys


def reject_repeated_keys(batch: DataFrame, key) -> None:
    """Raise ``QualityError`` when a non-NULL key occurs twice in the batch."""
    complete = batch
    for k in key:
        complete = complete.filter(F.col(k).isNotNull())
    dup = duplicate_keys(complete, key)
    sample = dup.limit(5).collect()
    if sample:
        raise QualityError(f"batch repeats keys {list(key)}: {[tuple(r) for r in sample]}")


def upsert_rows(target: DataFrame, batch: DataFrame, key, keep_target_columns: bool = True,
                match_null_safe=()) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch``, plus every ``batch`` row.

    Columns are united by name: target order first, then columns only the batch
    has.  When ``keep_target_columns`` is true, a matched key keeps the target's
    values of columns the batch lacks; target rows without a match get NULL in
    the new columns.  ``match_null_safe`` names key columns compared with
    ``<=>`` instead of ``=`` (a partition column, for example).
    """
    key = list(key)

    def cond(left: DataFrame, right: DataFrame):
        parts = []
        for k in key:
            if k in match_null_safe:
                parts.append(left[k].eqNullSafe(right[k]))
            else:
                parts.append(left[k] == right[k])
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out

    keys = batch.select(*key).distinct()
    kept = target.join(keys, cond(target, keys), "left_anti")
    missing = [c for c in target.columns if c not in batch.columns]
    incoming = batch
    if missing and keep_target_columns:
        carry = target.groupBy(*key).agg(*[F.max(c).alias(c) for c in missing])
        incoming = batch.join(carry, cond(batch, carry), "left").select(
            batch["*"], *[carry[c] for c in missing])
    order = target.columns + [c for c in batch.columns if c not in target.columns]
    return kept.unionByName(incoming, allowMissingColumns=True).select(*order)
