"""A database of ordinary Spark tables that loads keep current.

Any Spark reader can open the tables by name.  Two kinds of table take new rows:

* a *history* is partitioned by load.  Loading again what a stopped run has left unfinished
  replaces that load's partition, so no row is stored twice;
* a *keyed* table is partitioned by a hash of its key.  An upsert rewrites only the parts
  that hold a key of the batch (dynamic partition overwrite); the files of all others stay.
  Repeating an upsert changes nothing, which is how a stopped run recovers.

Tables of documents, those with a column ``id_oid``, are bucketed by it in both kinds.  What
works on all versions of a document, or joins documents by id, then reads them in place: of a
load, only the new documents are shuffled, once.

What has been finished is written to the table ``load_progress`` after the data it speaks of.
There is one writer at a time; readers may see a load before it has finished.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators.upsert import upsert_rows

PART = "key_part"
LOAD = "load_name"
PROGRESS = "load_progress"
PARTS_PROPERTY = "tierlake.key_parts"
BUCKETS_PROPERTY = "tierlake.id_buckets"
DOCUMENT_ID = "id_oid"
MOST_BUCKETS = 64  # each is a file per partition of a table, so small loads should not have too many
FEW_PARTS = 8  # up to so many, a task writes a file for each part instead of sending its rows on


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``.

    When it is unset on a local master, a fresh temporary folder is set as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to the executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="tierlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared scratch folder."""
    return f"{shared_dir(spark)}/tierlake/{purpose}-{uuid.uuid4().hex[:12]}"


def id_buckets(spark: SparkSession) -> int:
    """Buckets of new tables of documents: as many as shuffles have partitions, within bounds."""
    return max(8, min(MOST_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))))


@contextmanager
def _rewriting(spark: SparkSession) -> Iterator[None]:
    """As long as this lasts, overwrites replace only the partitions they write.

    Joins by id and something else then leave rows where they are if both sides lie by id.
    """
    wanted = {"spark.sql.sources.partitionOverwriteMode": "dynamic",
              "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {setting: spark.conf.get(setting) for setting in wanted}
    for setting, value in wanted.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


class Database:
    """Tables of the database ``name``, which is created if it does not exist.

    ``parts`` is the number of key parts of tables created from now on; a table keeps the
    number it was created with.  Choose it so that a part fits a task's memory.
    """

    def __init__(self, spark: SparkSession, name: str, parts: int = 8, location: str | None = None):
        self.spark, self.name, self.parts = spark, name, parts
        place = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{place}")
        self.progress: dict[str, int | None] = {}
        self._marks = 0
        if self.exists(PROGRESS):
            latest = spark.table(self.full(PROGRESS)).groupBy("job").agg(
                F.max_by("value", "number").alias("value"), F.max("number").alias("number"))
            for r in latest.collect():
                self.progress[r.job] = r.value
                self._marks = max(self._marks, r.number)
        for job in [j for j, value in self.progress.items() if j.startswith("replace:") and value]:
            self._finish_replacing(job.removeprefix("replace:"))

    def full(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full(table))

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``, without the columns that only place them."""
        return self.spark.table(self.full(table)).drop(PART, LOAD)

    def read_or_empty(self, table: str, schema: T.StructType | str) -> DataFrame:
        return self.read(table) if self.exists(table) else self.spark.createDataFrame([], schema)

    # -- writing -------------------------------------------------------------------------

    def mark(self, progress: dict[str, int | None]) -> None:
        """Record how far jobs have come, for example their last finished export drop."""
        if not progress:
            return
        self._marks += 1
        rows = [(job, value, self._marks) for job, value in progress.items()]
        self.spark.createDataFrame(rows, "job string, value bigint, number bigint").coalesce(1) \
            .write.mode("append").saveAsTable(self.full(PROGRESS))
        self.progress.update(progress)

    def write_parts(self, table: str, rows: DataFrame) -> int:
        """Replace the parts of a table that ``rows`` names in its column ``key_part``."""
        return self._write(table, rows, PART)

    def _write(self, table: str, rows: DataFrame, by: str, parts: int | None = None, sort_by=(),
               gather: bool | None = None, buckets: int | None = None) -> int:
        """Write ``rows`` over the partitions of ``by`` that they belong to; returns their number.

        ``gather`` brings the rows of a partition together first, which costs a shuffle of all
        rows; by default only where tasks would write many small files otherwise.  ``parts`` and
        ``buckets`` are those of a new table.  Rows of a bucketed table move only if they are not
        yet together by bucket.
        """
        written = Observation(f"rows_{uuid.uuid4().hex}")
        exists = self.exists(table)
        if exists:
            rows = rows.select(*[f"`{c}`" for c in self.spark.table(self.full(table)).columns])
            buckets = self._number(table, BUCKETS_PROPERTY)
        if buckets:
            placed = rows.repartition(buckets, DOCUMENT_ID)
        elif sort_by:
            placed = rows.repartition(by).sortWithinPartitions(by, *sort_by)
        else:
            gather = self.parts > FEW_PARTS if gather is None else gather
            placed = rows.hint("rebalance", by) if gather else rows
        placed = placed.observe(written, F.count(F.lit(1)).alias("n"))
        if not exists:
            writer = placed.write.option("compression", "zstd").partitionBy(by)
            (writer.bucketBy(buckets, DOCUMENT_ID) if buckets else writer).saveAsTable(self.full(table))
            numbers = {PARTS_PROPERTY: parts, BUCKETS_PROPERTY: buckets}
            properties = ", ".join(f"'{name}' = '{n}'" for name, n in numbers.items() if n)
            if properties:
                self.spark.sql(f"ALTER TABLE {self.full(table)} SET TBLPROPERTIES ({properties})")
        else:
            with _rewriting(self.spark):
                placed.write.insertInto(self.full(table), overwrite=True)
        self.spark.catalog.refreshTable(self.full(table))
        return int(written.get["n"])

    def load(self, table: str, rows: DataFrame, load: str) -> int:
        """Add the rows of one load to a history; what an earlier try of it has left is replaced."""
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.full(table)} DROP IF EXISTS PARTITION ({LOAD} = '{load}')")
            self.widen(table, rows.schema)
        return self._write(table, self._filled(table, rows).withColumn(LOAD, F.lit(load)), LOAD, gather=False,
                           buckets=self._new_buckets(rows))

    def _number(self, table: str, name: str) -> int | None:
        found = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.full(table)}").collect()}
        return int(found[name]) if name in found else None

    def _new_buckets(self, rows: DataFrame) -> int | None:
        return id_buckets(self.spark) if DOCUMENT_ID in rows.columns else None

    def _placed(self, rows: DataFrame, key: list[str], parts: int, buckets: int | None) -> DataFrame:
        """``rows`` with their key part; a bucket lies in one part, so that it is one file."""
        place = F.pmod(F.hash(DOCUMENT_ID), F.lit(buckets)) if buckets else F.xxhash64(*key)
        return rows.withColumn(PART, F.pmod(place, F.lit(parts)).cast("int"))

    def merge(self, table: str, batch: DataFrame, key,
              merged: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Rewrite the parts of ``table`` that ``batch`` touches as ``merged(stored rows, batch)``.

        ``merged`` gets and returns rows with the column ``key_part``.  Only the numbers of the
        touched parts come to the driver.
        """
        key = list(key)
        if not self.exists(table):
            buckets = self._new_buckets(batch)
            placed = self._placed(batch, key, self.parts, buckets)
            none = self.spark.createDataFrame([], placed.schema)
            return self._write(table, merged(none, placed), PART, self.parts, buckets=buckets)
        self.widen(table, batch.schema)
        placed = self._placed(batch, key, self._number(table, PARTS_PROPERTY), self._number(table, BUCKETS_PROPERTY))
        touched = [r[0] for r in placed.select(PART).distinct().collect()]
        if not touched:
            return 0
        stored = self.spark.table(self.full(table)).filter(F.col(PART).isin(touched))
        return self._write(table, merged(stored, placed), PART)

    def upsert(self, table: str, batch: DataFrame, key) -> int:
        """Replace rows whose key is in ``batch`` and insert the rest; returns the rows written.

        New columns of the batch are added to the table, and matched rows keep what the table
        has in columns that the batch lacks.
        """
        key = list(key)
        if not self.exists(table):
            buckets = self._new_buckets(batch)
            return self._write(table, self._placed(batch, key, self.parts, buckets), PART, self.parts, buckets=buckets)
        return self.merge(table, batch, key, lambda stored, new: upsert_rows(stored, new, key))

    def delete(self, table: str, chosen: Callable[[DataFrame], DataFrame],
               others: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
        """Remove rows by rewriting the partitions that hold any; returns rows (removed, left).

        ``chosen`` picks the rows to remove from the stored ones, ``others`` all but these.
        Only the names of the touched partitions come to the driver.
        """
        rows = self.spark.table(self.full(table))
        by, total = PART if PART in rows.columns else LOAD, rows.count()
        with _rewriting(self.spark):
            touched = {r[0]: r[1] for r in chosen(rows).groupBy(by).count().collect()}
        if touched:
            stored = dict(map(tuple, rows.groupBy(by).count().collect()))
            filled = {value for value, n in touched.items() if n < stored[value]}
            left = others(rows.filter(F.col(by).isin(list(touched))))
            if filled:
                self._write(table, left, by, gather=len(filled) > FEW_PARTS)
            for value in touched.keys() - filled:  # an overwrite does not reach what becomes empty
                self.spark.sql(f"ALTER TABLE {self.full(table)} DROP PARTITION ({by} = '{value}')")
        removed = sum(touched.values())
        return removed, total - removed

    def replace(self, tables: dict[str, tuple[DataFrame, list[str] | None]], sort_by=()) -> dict[str, int]:
        """Replace whole tables, given as name: (rows, key or none); returns their row counts.

        All new rows are stored beside the old tables before the first of these goes, and a run
        that stops after that is finished when the database is opened again.  With ``sort_by``,
        a keyed table gets one file per key part, sorted by these columns.
        """
        counts = {}
        for table, (rows, key) in tables.items():
            coming = f"{table}__next"
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full(coming)}")
            buckets = self._new_buckets(rows) if key and not sort_by else None
            placed = self._placed(rows, list(key), self.parts, buckets) if key else rows
            counts[table] = self._create(coming, placed, buckets=buckets)
        self.mark({f"replace:{table}": 1 for table in tables})
        for table in tables:
            self._finish_replacing(table, sort_by)
        return counts

    def _create(self, table: str, rows: DataFrame, sort_by=(), buckets: int | None = None) -> int:
        if PART in rows.columns:
            return self._write(table, rows, PART, self.parts, sort_by, buckets=buckets)
        if LOAD in rows.columns:
            return self._write(table, rows, LOAD, buckets=buckets)
        written = Observation(f"rows_{uuid.uuid4().hex}")
        rows.observe(written, F.count(F.lit(1)).alias("n")).write.saveAsTable(self.full(table))
        return int(written.get["n"])

    def _finish_replacing(self, table: str, sort_by=()) -> None:
        coming = f"{table}__next"
        if self.exists(coming):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full(table)}")
            self._create(table, self.spark.table(self.full(coming)), sort_by, self._number(coming, BUCKETS_PROPERTY))
            self.spark.sql(f"DROP TABLE {self.full(coming)}")
        self.mark({f"replace:{table}": None})

    # -- columns that come later ---------------------------------------------------------

    def widen(self, table: str, schema: T.StructType) -> None:
        """Add the columns of ``schema`` that ``table`` lacks; stored rows are NULL there."""
        known = {c.lower() for c in self.spark.table(self.full(table)).columns}
        new = [f for f in schema.fields if f.name.lower() not in known]
        if new:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.full(table)} ADD COLUMNS ({columns})")

    def _filled(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with NULL in the columns that only the stored table has."""
        if not self.exists(table):
            return rows
        known = {c.lower() for c in rows.columns} | {LOAD, PART}
        missing = [f for f in self.spark.table(self.full(table)).schema.fields if f.name.lower() not in known]
        return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else rows


def scratch_database(spark: SparkSession, purpose: str, parts: int = 8) -> Database:
    """A new database for one run, stored under the shared scratch folder."""
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    return Database(spark, name, parts, f"{shared_dir(spark)}/tierlake/{name}")
