"""Strict decoding of a chat-model reply's JSON content.

Spark's JSON functions are lenient (a number read into a string field becomes
text, trailing text is ignored), so validity is decided with Python's strict
decoder in an Arrow-batched pandas UDF: one small helper per value, run on the
executors.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_CONTENT = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("summary", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def decode_content(text):
    """(valid, summary, keywords) of one reply text.

    Valid means the whole text, white space aside, is one JSON object whose
    ``summary`` is a string.  ``keywords`` is kept only when it is a list of strings.
    NaN and infinities are not JSON, and half of an escaped emoji is not text.
    """
    if text is None:
        return False, None, None
    try:
        obj = json.loads(text, parse_constant=_not_json)
        json.dumps(obj, ensure_ascii=False).encode()  # fails on half of an escaped pair
    except (ValueError, TypeError, RecursionError):
        return False, None, None
    if not isinstance(obj, dict):
        return False, None, None
    kw = obj.get("keywords")
    keywords = kw if isinstance(kw, list) and all(isinstance(k, str) for k in kw) else None
    summary = obj.get("summary")
    if not isinstance(summary, str):
        return False, None, keywords
    return True, summary, keywords


def _decode_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([decode_content(t) for t in texts], columns=["valid", "summary", "keywords"])


def parse_reply_content(text: Column) -> Column:
    """Struct of ``valid``, ``summary`` and ``keywords`` of a reply text.

    The UDF is made here and not kept in the module: once used it holds a session, and then
    the module could no longer be shipped to Python workers.
    """
    return F.pandas_udf(_decode_all, REPLY_CONTENT)(text)
