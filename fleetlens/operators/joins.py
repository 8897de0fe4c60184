"""The two equi-joins of the workloads.

Both are plain equality joins, so null keys never match. Spark picks the
algorithm: adaptive execution turns a side that proves small at run time into a
broadcast and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_order_items(orders: DataFrame, items: DataFrame, key: str = "order_number") -> DataFrame:
    """Inner join: an order repeats once per item and vanishes if it has none;
    ``key`` appears once."""
    return orders.join(items, on=key, how="inner")


def join_device_errors(stats: DataFrame, errors: DataFrame, key: str = "device_id",
                       count: str = "error_count", messages: str = "error_messages",
                       no_errors: str = "No Errors") -> DataFrame:
    """Left join of per-device statistics with the error roll-up.

    A device without errors gets ``count`` 0 and ``messages`` = ``no_errors``; so
    does a device whose errors all had null text. A null device id is kept from
    the left side but never matches.
    """
    right = errors.select(F.col(key).alias("_err_key"), F.col(count).alias("_count"),
                          F.col(messages).alias("_messages"))
    joined = stats.join(right, stats[key] == right["_err_key"], "left")
    return joined.select(
        *[stats[c] for c in stats.columns],
        F.coalesce(F.col("_count"), F.lit(0).cast("bigint")).alias(count),
        F.coalesce(F.col("_messages"), F.lit(no_errors)).alias(messages),
    )
