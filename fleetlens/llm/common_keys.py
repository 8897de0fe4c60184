"""Joins rows to what is known of their key when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it holds more than this part of all rows, so there are at most as many.
COMMON = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with the other columns of ``per_key``, null where it lacks the key.

    ``per_key`` has one row per key, with the number of its rows in ``count``, and is read
    several times, so it should be stored. The values of common keys are broadcast, at most
    1000 of them; their rows are then spread evenly over the tasks of the join that finds
    the other values. No key may be null.
    """
    values = [c for c in per_key.columns if c not in (*keys, count)]
    total = per_key.agg(F.sum(count)).first()[0] or 0
    value = F.struct(*values)
    hashed = [name for name, kind in rows.dtypes if "map<" not in kind]
    common = per_key.where(F.col(count) * COMMON > total).select(*keys, value.alias("_common"))
    spread = F.pmod(F.xxhash64(*hashed), F.lit(1 << 20)) + 1
    marked = rows.join(F.broadcast(common), keys, "left").withColumn(
        "_apart", F.when(F.col("_common").isNotNull(), spread).otherwise(0))
    others = per_key.select(*keys, F.lit(0).cast("long").alias("_apart"), value.alias("_other"))
    found = marked.join(others, [*keys, "_apart"], "left").withColumn("_value", F.coalesce("_common", "_other"))
    return found.select(*rows.columns, *[F.col("_value")[c].alias(c) for c in values])
