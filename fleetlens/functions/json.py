"""Strict inspection of JSON reply bodies.

Spark's JSON readers are lenient on purpose: they accept single-quoted names and
stop at the end of the first value, so ``{"a":1} trailing text`` reads as an
object. A service reply must be exactly one JSON document to count as readable,
which needs a real parser; this module runs Python's strict one as an
Arrow-batched pandas UDF. It is applied once per HTTP reply, so its volume is
bounded by the calls that were made.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

JSON_SHAPE_TYPE = StructType([
    StructField("kind", StringType()),
    StructField("keys", ArrayType(StringType())),
    StructField("items", ArrayType(StringType())),
])


def _reject_constant(token: str):
    raise ValueError(f"non-standard JSON constant {token}")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)
_JSON_WS = " \t\n\r"


def _array_items(text: str) -> list[str]:
    """The text of each element of a JSON array already known to be valid,
    exactly as written in ``text``."""
    end = len(text)

    def skip(i: int) -> int:
        while i < end and text[i] in _JSON_WS:
            i += 1
        return i

    i = skip(skip(0) + 1)
    items: list[str] = []
    if text[i] == "]":
        return items
    while True:
        _, stop = _DECODER.raw_decode(text, i)
        items.append(text[i:stop])
        i = skip(stop)
        if text[i] == "]":
            return items
        i = skip(i + 1)


def _shape(text):
    """(kind, top-level keys, array items as written) of one body."""
    if text is None:
        return None, None, None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "invalid", None, None
    if isinstance(value, dict):
        return "object", list(value.keys()), None
    if isinstance(value, list):
        return "array", None, _array_items(text)
    return "scalar", None, None


@F.pandas_udf(JSON_SHAPE_TYPE)
def json_shape(bodies: pd.Series) -> pd.DataFrame:
    shapes = [_shape(text) for text in bodies]
    return pd.DataFrame(shapes, columns=["kind", "keys", "items"], dtype=object)


def inspect_json(col: Column) -> Column:
    """Struct ``kind`` (object, array, scalar, invalid or null), ``keys``, ``items``.

    ``kind`` is ``object`` or ``array`` only when the whole text, surrounding JSON
    white space aside, is one standard JSON document of that kind.
    """
    return json_shape(col)
