"""Groups of rows inside tasks, with large groups dealt over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal each group into blocks so that every pair of members meets in exactly one task.

    Adds ``task`` and ``side``.  A group of up to ``block_rows`` members is one task, with side
    0.  A larger one is cut into blocks by a hash of the member, and each two blocks meet in a
    task of their own as sides 0 and 1; pairs inside a block belong to the task of that block.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_rows).cast("int")
    dealt = rows.join(sizes, group).withColumn("_blocks", blocks) \
        .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))) \
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int")) \
        .withColumn("alone", F.col("_own") == F.col("_other")) \
        .drop("_size", "_blocks", "_own", "_other")


def by_task(rows: DataFrame, column: str = "task") -> DataFrame:
    return rows.repartition(column).sortWithinPartitions(column)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the bounds of the groups, from rows sorted by ``column``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))
        if last or (rest and rest[-1].column(column)[-1].as_py() != values[0]):
            ended = [*rest, batch.slice(0, last)] if last else rest
            yield _bounded(pa.Table.from_batches(ended), column)
            rest = [batch.slice(last)]
        else:
            rest.append(batch)
    if rest:
        yield _bounded(pa.Table.from_batches(rest), column)


def _bounded(table: pa.Table, column: str) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    values = table.column(column).to_numpy()
    return table, np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]


def lowest_linked(links: np.ndarray) -> np.ndarray:
    """Index of the least member of each row's component, from a square boolean matrix."""
    links = links | np.eye(len(links), dtype=bool)
    label = np.arange(len(links))
    while True:
        new = np.where(links, label, len(label)).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new
