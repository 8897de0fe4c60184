"""The inbox table: an append-only store of routed messages.

Appending never de-duplicates: writing the same batch twice stores every message
twice, as a database insert would. Streams write through Spark's file sink,
whose commit log makes each micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.locations import INBOX_COLUMNS

INBOX_SCHEMA = ", ".join(f"{c} string" for c in INBOX_COLUMNS)


def append_inbox(messages: DataFrame, target: str) -> None:
    """Append ``messages`` to the inbox table at ``target`` (created if absent).

    The recency filter usually keeps a small slice of a large scan; rebalancing
    lets adaptive execution merge what is left into files of a useful size
    instead of writing one small file per scan task.
    """
    messages.select(*INBOX_COLUMNS).hint("rebalance").write.mode("append").parquet(target)


def append_inbox_jdbc(messages: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None) -> None:
    """Append ``messages`` to a database inbox table over JDBC, one insert per
    message row, from all partitions in parallel."""
    messages.select(*INBOX_COLUMNS).write.mode("append").jdbc(
        url, table, properties=dict(properties or {}))


def read_inbox(spark: SparkSession, target: str) -> DataFrame:
    """Every message stored at ``target``."""
    return spark.read.schema(INBOX_SCHEMA).parquet(target)
