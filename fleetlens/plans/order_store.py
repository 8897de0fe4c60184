"""Orders and bikes stored by order number, so that extracts join them without a shuffle.

Both tables are cut into the same buckets, and a bucket is read by one task. Bikes of fleet
orders, which can be very many, would make one bucket too large: they are stored apart, as
they come, and meet the few headers of these orders by broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.operators.filters import status_filter
from fleetlens.operators.joins import join_order_items
from fleetlens.plans.orders import ITEM_COLUMNS, extract_lines
from fleetlens.session import cut_lineage, fresh_work_dir
from fleetlens.sources.tables import read_table

KEY = "order_number"
#: A fleet order has more than this part of all bikes, so there are fewer such orders than this.
FLEET = 1000


def store_orders(orders: DataFrame, items: DataFrame, name: str, path: str, buckets: int = 256) -> None:
    """Store both tables below ``path`` as catalogue tables whose names begin with ``name``.

    Choose ``buckets`` so that a bucket of bikes fits one task; it is fixed once stored.
    """
    total = items.count()
    fleet = cut_lineage(items.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count("*").alias("bikes"))
                        .where(F.col("bikes") * FLEET > total).select(KEY, F.lit(True).alias("_fleet")))

    def store(rows: DataFrame, table: str) -> None:
        marked = rows.join(F.broadcast(fleet), KEY, "left")
        apart = F.col("_fleet").isNotNull() | F.col(KEY).isNull()
        (marked.where(~apart).select(*rows.columns).repartition(buckets, KEY)
         .write.bucketBy(buckets, KEY).sortBy(KEY).option("path", f"{path}/{table}").saveAsTable(f"{name}_{table}"))
        marked.where(apart).select(*rows.columns).write.option("path", f"{path}/fleet_{table}").saveAsTable(f"{name}_fleet_{table}")

    store(orders, "orders")
    store(items, "bikes")


def stored_order_extract(spark: SparkSession, name: str, as_of: datetime | None,
                         statuses: Iterable[str | None] | None = ("OPEN", "COMPLETE")) -> DataFrame:
    """The order extract from the tables that ``store_orders`` made under ``name``."""
    def joined(kind: str) -> DataFrame:
        headers = status_filter(spark.table(f"{name}_{kind}orders"), "status", statuses)
        return join_order_items(F.broadcast(headers) if kind else headers, spark.table(f"{name}_{kind}bikes").select(*ITEM_COLUMNS))

    return extract_lines(joined("").unionByName(joined("fleet_")), as_of)


def stored_order_extract_job(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The order extract from orders and bikes first stored by order number."""
    name = f"orders_{uuid.uuid4().hex}"
    store_orders(read_table(spark, tables_dir, "bike_orders"), read_table(spark, tables_dir, "bikes"),
                 name, fresh_work_dir(spark, "order-store"), buckets=16)
    return stored_order_extract(spark, name, settings.orders_as_of)
