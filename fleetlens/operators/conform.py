"""Fit an untyped table to a typed record, reporting the cells that do not convert.

Each target field is bound to the source column whose name matches ignoring case
and converted by one generated expression, so a whole table is conformed in one
narrow projection with no shuffle. Rows are never dropped: a cell that fails
gets the type's failure default and, separately, one row in
:func:`conversion_errors`.

Defaults by case:

=================  ========  ================  ===========
cell               text      int, decimal      timestamp
=================  ========  ================  ===========
column missing     null      0                 0001-01-01
null or ``''``     ``''``    0                 ``as_of``
fails to convert   (never)   0                 0001-01-01
=================  ========  ================  ===========
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from fleetlens.functions.time import as_datetime

INT, DECIMAL, TIMESTAMP, TEXT = "int", "decimal(38,10)", "timestamp", "string"

# White space a number may be padded with: space, tab, line feed, vertical tab,
# form feed, carriage return.
_PAD = r"[ \t\n\x0B\f\r]*"
_INT_SHAPE = rf"^{_PAD}([+-]?[0-9]+){_PAD}\z"
_DECIMAL_SHAPE = rf"^{_PAD}([+-]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)){_PAD}\z"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?\z"
_FAILED_TIME = "0001-01-01 00:00:00"


@dataclass(frozen=True)
class Field:
    """One target field: output ``name``, ``source`` column name, target ``type``."""
    name: str
    source: str
    type: str


def resolve_source(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case, if any."""
    exact = [c for c in df.columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in df.columns if c.lower() == name.lower()]
    return folded[0] if folded else None


def _time_literal(value: str | datetime) -> Column:
    text = value if isinstance(value, str) else as_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def _converted(df: DataFrame, column: str, target: str) -> tuple[Column, Column]:
    """(converted value or null, cell-is-empty flag) for one bound column."""
    raw = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        empty = raw.isNull() | (raw == "")
        # The captured number is never empty, so an empty capture means no match.
        if target == INT:
            digits = F.regexp_extract(raw, _INT_SHAPE, 1)
            value = F.when(digits != "", digits.try_cast("int"))
        elif target == DECIMAL:
            digits = F.regexp_extract(raw, _DECIMAL_SHAPE, 1)
            value = F.when(digits != "", F.regexp_replace(digits, ",", "").try_cast(DECIMAL))
        elif target == TIMESTAMP:
            value = F.when(raw.rlike(_TIMESTAMP_SHAPE), raw.try_cast("timestamp_ntz"))
        else:
            value = raw
        return value, empty
    empty = raw.isNull()
    if target == INT and isinstance(dtype, NumericType):
        return F.bround(raw, 0).try_cast("int"), empty
    if target == TIMESTAMP and isinstance(dtype, (TimestampType, TimestampNTZType)):
        return raw.cast("timestamp_ntz"), empty
    return raw.try_cast(target if target != TIMESTAMP else "timestamp_ntz"), empty


def _type_name(target: str) -> str:
    return "timestamp_ntz" if target == TIMESTAMP else target


def conform_schema(df: DataFrame, fields: Sequence[Field], as_of: datetime | str,
                   keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns as they are, then one typed column per field."""
    as_of_lit = _time_literal(as_of)
    out = [F.col(c) for c in keep]
    for field in fields:
        column = resolve_source(df, field.source)
        target_type = _type_name(field.type)
        if column is None:
            missing = {TEXT: F.lit(None).cast("string"), INT: F.lit(0).cast("int"),
                       DECIMAL: F.lit(0).cast(DECIMAL),
                       TIMESTAMP: _time_literal(_FAILED_TIME)}[field.type]
            out.append(missing.cast(target_type).alias(field.name))
            continue
        value, empty = _converted(df, column, field.type)
        if field.type == TEXT:
            expr = F.when(empty, F.lit("")).otherwise(value.cast("string"))
        else:
            on_empty = as_of_lit if field.type == TIMESTAMP else F.lit(0).cast(target_type)
            on_fail = _time_literal(_FAILED_TIME) if field.type == TIMESTAMP \
                else F.lit(0).cast(target_type)
            expr = F.when(empty, on_empty).otherwise(F.coalesce(value, on_fail))
        out.append(expr.cast(target_type).alias(field.name))
    return df.select(*out)


def conversion_errors(df: DataFrame, fields: Sequence[Field], key: str) -> DataFrame:
    """One row per cell that is neither null nor ``''`` and does not convert:
    ``key``, ``field``, ``raw_value`` (the stored text) and ``target_type``."""
    if resolve_source(df, key) is None:
        raise ValueError(f"key column {key!r} is missing; errors could not be attributed")
    checks = []
    for field in fields:
        column = resolve_source(df, field.source)
        if column is None or field.type == TEXT:
            continue
        value, empty = _converted(df, column, field.type)
        checks.append(F.struct(
            ((~empty) & value.isNull()).alias("failed"),
            F.lit(field.name).alias("field"),
            F.col(column).cast("string").alias("raw_value"),
            F.lit(field.type).alias("target_type")))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], f"`{key}` {df.schema[key].dataType.simpleString()}, field string, "
                "raw_value string, target_type string")
    failed = F.filter(F.array(*checks), lambda c: c["failed"])
    return (df.select(F.col(resolve_source(df, key)).alias(key), F.explode(failed).alias("_e"))
              .select(key, "_e.field", "_e.raw_value", "_e.target_type"))
