"""Normalize nested export documents into flat, typed columns.

``flatten_structs`` expands struct columns in place (``a.b`` becomes ``a_b``),
``normalize_names`` removes the export's ``$`` markers and outer underscores
(``_id_$oid`` becomes ``id_oid``), and ``parse_date_columns`` types the date text.
Everything is one ``select`` per step, so Catalyst prunes unused fields down to
the Parquet scan.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.columns import parse_utc_timestamp


def _expand(name: str, column, dtype, depth_left):
    if isinstance(dtype, T.StructType) and (depth_left is None or depth_left > 0):
        out = []
        nxt = None if depth_left is None else depth_left - 1
        for field in dtype.fields:
            out.extend(_expand(f"{name}_{field.name}", column.getField(field.name),
                               field.dataType, nxt))
        return out
    return [(name, column)]


def flatten_structs(df: DataFrame, depth: int | None = None) -> DataFrame:
    """Replace struct columns by one column per field, in place.

    ``depth`` limits how many struct levels are expanded (``None``: until none
    remain).  Arrays are left untouched.  A NULL struct gives NULL fields.
    Raises ``ValueError`` when two flattened paths produce the same name.
    """
    pairs = []
    for field in df.schema.fields:
        pairs.extend(_expand(field.name, F.col(f"`{field.name}`"), field.dataType, depth))
    clashes = [n for n, c in Counter(n for n, _ in pairs).items() if c > 1]
    if clashes:
        raise ValueError(f"flattening produces duplicate column names: {sorted(clashes)}")
    return df.select(*[c.alias(n) for n, c in pairs])


def clean_name(name: str) -> str:
    """Remove every '$' and trim outer underscores: '_id_$oid' -> 'id_oid'."""
    return name.replace("$", "").strip("_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Apply ``clean_name`` to every top-level column; raises on duplicates."""
    names = [clean_name(n) for n in df.columns]
    clashes = [n for n, c in Counter(names).items() if c > 1]
    if clashes:
        raise ValueError(f"normalized column names clash: {sorted(clashes)}")
    return df.toDF(*names)


def date_columns(df: DataFrame) -> list[str]:
    """String columns whose name contains '_date'."""
    return [f.name for f in df.schema.fields
            if "_date" in f.name and isinstance(f.dataType, T.StringType)]


def parse_date_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parse date text columns to UTC timestamps; bad text becomes NULL."""
    cols = date_columns(df) if columns is None else list(columns)
    if not cols:
        return df
    return df.withColumns({c: parse_utc_timestamp(F.col(f"`{c}`")) for c in cols})


def flatten_documents(df: DataFrame, depth: int | None = None) -> DataFrame:
    """Flatten, normalize names and type date text: the raw-table shape of a document."""
    return parse_date_columns(normalize_names(flatten_structs(df, depth)))


def parse_nested_date(struct_col: str, field: str = "$date"):
    """Timestamp from a ``struct<$date: string>`` column."""
    return parse_utc_timestamp(F.col(struct_col).getField(field))
