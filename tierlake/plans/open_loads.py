"""Load export files whose fields nobody declared.

Documents are stored as variants beside a typed column for every field found in any of them.
A field that first appears in a later drop adds a column, NULL in older rows.  Where a later
drop shows that a field is of another type than it seemed, the column is computed anew from
the stored documents, so the table is the same whether drops come one by one or all at once.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.columns import parse_utc_timestamp
from tierlake.operators.normalize import clean_name
from tierlake.plans.json_loads import DROP_IN_PATH, FILE_LOADS, UNREADABLE, new_files
from tierlake.plans.pipelines import load_name
from tierlake.plans.warehouse import LOAD, Database, new_run_dir
from tierlake.sources.json_exports import DOCUMENT_START, document_texts

Fields = dict[tuple[str, ...], str]


def column_name(path: tuple[str, ...]) -> str:
    """Column of a field: ``{"_id": {"$oid": ...}}`` becomes ``id_oid``."""
    return clean_name("_".join(path))


def _leaves(kind: T.DataType, path: tuple[str, ...] = ()) -> Fields:
    if isinstance(kind, T.StructType):
        found: Fields = {}
        for f in kind.fields:
            found |= _leaves(f.dataType, (*path, f.name))
        return found
    if isinstance(kind, T.NullType):
        return {}
    if isinstance(kind, T.BooleanType):
        return {path: "boolean"}
    if isinstance(kind, T.LongType):
        return {path: "bigint"}
    if isinstance(kind, (T.DecimalType, T.DoubleType, T.FloatType)):
        return {path: "double"}
    is_date = isinstance(kind, T.StringType) and "_date" in column_name(path)
    return {path: "timestamp" if is_date else "string"}


def fields_in(documents: DataFrame) -> Fields:
    """Path and type of every field that some row of the variant column ``document`` holds."""
    found = documents.agg(F.schema_of_variant_agg("document")).first()[0]
    if found is None or not found.startswith("OBJECT<"):
        return {}
    return _leaves(T.StructType.fromDDL(f"document {found.replace('OBJECT<', 'STRUCT<')}").fields[0].dataType)


def merged_fields(a: Fields, b: Fields) -> Fields:
    """Fields of the documents of both: numbers widen, other mixed types are text."""
    both = dict(a)
    for path, kind in b.items():
        old = both.get(path, kind)
        both[path] = old if old == kind else "double" if {old, kind} == {"bigint", "double"} else "string"
    inner = {path[:i] for path in both for i in range(1, len(path))}
    for path in inner & both.keys():  # a value in some documents, an object in others
        both = {p: k for p, k in both.items() if p[:len(path)] != path} | {path: "string"}
    names: dict[str, tuple] = {}
    for path in both:
        other = names.setdefault(column_name(path).lower(), path)
        if other != path:
            raise ValueError(f"fields {other} and {path} would share a column")
    return both


def _value(path: tuple[str, ...], kind: str) -> Column:
    steps = "".join(f'["{name}"]' if "'" in name else f"['{name}']" for name in path)
    value = F.try_variant_get("document", f"${steps}", "string" if kind == "timestamp" else kind)
    return parse_utc_timestamp(value) if kind == "timestamp" else value


def typed(documents: DataFrame, fields: Fields) -> DataFrame:
    """The columns that only describe a document, and one for each field."""
    kept = [c for c in ("exported_at", "document", LOAD) if c in documents.columns]
    return documents.select(*kept, *[_value(p, k).alias(column_name(p)) for p, k in sorted(fields.items())])


def known_fields(db: Database, table: str) -> Fields:
    fields: Fields = {}
    if db.exists(f"{table}_fields"):
        for r in db.read(f"{table}_fields").distinct().collect():  # a row per field and load
            fields = merged_fields(fields, {tuple(json.loads(r.path)): r.kind})
    return fields


def add_documents(db: Database, table: str, documents: DataFrame, load: str) -> None:
    """Add ``documents`` (``exported_at`` and the variant ``document``) to ``table``, widening it."""
    known = known_fields(db, table)
    fields = merged_fields(known, fields_in(documents))
    if db.exists(table) and any(fields.get(path) != kind for path, kind in known.items()):
        db.replace({table: (typed(db.spark.table(db.full(table)), fields), None)})
    db.load(table, typed(documents, fields), load)
    rows = [(json.dumps(path), kind) for path, kind in fields.items()]
    db.load(f"{table}_fields", db.spark.createDataFrame(rows, "path string, kind string"), load)


def load_open_exports(db: Database, folder: str, entity: str, document_start: str = DOCUMENT_START) -> str:
    """Load an entity's new export files into ``<entity>_open`` and return that name."""
    spark, table, mark = db.spark, f"{entity}_open", f"loads:{entity}"
    files = new_files(db, folder, entity)
    if files:
        load = load_name(entity, (db.progress.get(mark) or 0) + 1)
        landed = f"{new_run_dir(spark, 'open-documents')}/{entity}"
        (document_texts(spark, files, document_start)
         .withColumn("exported_at", F.timestamp_micros(F.regexp_extract("file", DROP_IN_PATH, 1).cast("long")))
         .withColumn("document", F.try_parse_json("text")).write.parquet(landed))
        pieces = spark.read.parquet(landed)
        add_documents(db, table, pieces.filter(F.col("document").isNotNull()).select("exported_at", "document"), load)
        broken = pieces.filter(F.col("document").isNull() & F.col("text").isNotNull())
        db.load(UNREADABLE, broken.select(F.lit(entity).alias("entity"), "file", "exported_at", "text"), load)
        unreadable = F.count_if(F.col("document").isNull() & F.col("text").isNotNull())
        db.load(FILE_LOADS, pieces.groupBy(F.lit(entity).alias("entity"), "file", "exported_at").agg(
            F.count_if(F.col("document").isNotNull()).alias("n_documents"), unreadable.alias("n_unreadable")), load)
        db.mark({mark: int(load.rsplit("-", 1)[1])})
    return table


def field_report(db: Database, table: str) -> DataFrame:
    """What each column found holds: type, values, different values and the first drop with one."""
    rows = db.read(table).drop("document")
    fields = [f for f in rows.schema.fields if f.name != "exported_at"]
    cells = rows.select("exported_at", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"`{f.name}`").cast("string").alias("value")) for f in fields])).alias("c"))
    values = cells.select("exported_at", "c.*").filter(F.col("value").isNotNull()) \
        .groupBy("column_name", "data_type", "value").agg(F.count(F.lit(1)).alias("n"), F.min("exported_at").alias("first"))
    return values.groupBy("column_name", "data_type").agg(
        F.sum("n").alias("n_filled"), F.count(F.lit(1)).alias("n_distinct"), F.min("first").alias("first_exported_at"))
