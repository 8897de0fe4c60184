"""Order extract: typed, de-duplicated order lines, and typing of raw extracts.

Plan shape of :func:`order_extract`::

    bike_orders -> status IN list (pushed to scan) --+
                                                     +-> inner join on order_number
    bikes (4 columns pruned at scan) ----------------+   -> defaults -> DISTINCT
                                                         -> sort by order number desc

Defaults are applied before DISTINCT, so rows differing only by a null against
its default collapse. The join is one-to-many; adaptive execution splits the
partitions of fleet orders with many bikes. DISTINCT removes repeats map-side,
where identical bikes of one order collapse, then shuffles on all ten columns, so
even an order holding a large share of all bikes is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.functions.time import ts_literal
from fleetlens.operators.aggregates import distinct_rows
from fleetlens.operators.columns import AS_OF, null_defaults, order_summary_lines
from fleetlens.operators.conform import DECIMAL, INT, TEXT, TIMESTAMP, Field, conform_schema, conversion_errors
from fleetlens.operators.filters import status_filter
from fleetlens.operators.joins import join_order_items
from fleetlens.sources.tables import read_table

NO_DATE = datetime(1900, 1, 1)
ZERO = Decimal(0)

#: Header defaults: (stored column, record name, value that replaces null).
ORDER_DEFAULTS = (
    ("order_number", "order_number", None),
    ("created_date", "created_date", AS_OF),
    ("earliest_delivery_date", "earliest_delivery_date", NO_DATE),
    ("latest_delivery_date", "latest_delivery_date", NO_DATE),
    ("employee_taking_order", "entered_by", ""),
    ("status", "order_status", None),
    ("pieces", "quantity", ZERO),
)

#: Defaults of the joined extract, in output order.
EXTRACT_DEFAULTS = (
    ("order_number", "order_number", None),
    ("created_date", "created_date", AS_OF),
    ("earliest_delivery_date", "earliest_delivery_date", NO_DATE),
    ("latest_delivery_date", "latest_delivery_date", NO_DATE),
    ("employee_taking_order", "entered_by", ""),
    ("status", "order_status", None),
    ("weight", "weight", ZERO),
    ("pieces", "quantity", ZERO),
    ("comment", "comment", ""),
    ("bike_type", "bike_type", ""),
)

EXTRACT_COLUMNS = tuple(output for _, output, _ in EXTRACT_DEFAULTS)

#: The typed order record and the raw extract column each field binds to.
ORDER_RECORD = (
    Field("order_number", "OrderNumber", INT),
    Field("created_date", "CreatedDate", TIMESTAMP),
    Field("earliest_deliver_date", "EarliestDeliverDate", TIMESTAMP),
    Field("latest_delivery_date", "LatestDeliveryDate", TIMESTAMP),
    Field("entered_by", "EnteredBy", TEXT),
    Field("order_status", "OrderStatus", TEXT),
    Field("weight", "Weight", DECIMAL),
    Field("quantity", "Quantity", DECIMAL),
    Field("comment", "Comment", TEXT),
    Field("bike_type", "BikeType", TEXT),
)

ITEM_COLUMNS = ("order_number", "weight", "bike_type", "comment")


def order_extract(orders: DataFrame, items: DataFrame, as_of: datetime | None,
                  statuses: Iterable[str | None] | None = ("OPEN", "COMPLETE"),
                  ignore_case: bool = False) -> DataFrame:
    """Typed, distinct order lines for the status list, highest order first.

    ``statuses=None`` selects the default statuses; an explicit list that is
    empty once blank entries are dropped raises ``ValueError``.
    """
    headers = status_filter(orders, "status", statuses, ignore_case)
    return extract_lines(join_order_items(headers, items.select(*ITEM_COLUMNS)), as_of)


def extract_lines(joined: DataFrame, as_of: datetime | None) -> DataFrame:
    """The extract's lines from orders already joined to their bikes."""
    typed = null_defaults(joined, EXTRACT_DEFAULTS, as_of) \
        .withColumn("order_number", F.col("order_number").cast("int"))
    # DISTINCT shuffles on all ten columns rather than reusing the join's
    # clustering by order number: that keeps adaptive execution free to split a
    # hot order across join tasks, and spreads its lines by their other columns.
    distinct = distinct_rows(typed)
    # A hash of the other columns keeps the order deterministic and lets the range
    # partitioner split one order with very many lines; the keys that it samples stay small.
    return distinct.orderBy(F.col("order_number").desc(), F.xxhash64(*EXTRACT_COLUMNS[1:]))


def order_extract_audit(orders: DataFrame, items: DataFrame, as_of: datetime,
                        statuses: Iterable[str] = ("OPEN", "COMPLETE")) -> DataFrame:
    """Per order number its bikes, its lines in the order extract, and why there are fewer.

    Bikes without an order number share one row. ``loss`` is null where nothing is missing.
    """
    bikes = items.groupBy("order_number").agg(F.count("*").alias("bikes"))
    lines = order_extract(orders, items, as_of, statuses).groupBy(
        F.col("order_number").cast("long").alias("order_number")).agg(F.count("*").alias("lines"))
    headers = orders.select("order_number", F.col("status").alias("order_status"), F.lit(True).alias("known"))
    counted = headers.join(bikes, "order_number", "full").join(lines, "order_number", "left")
    bike_count, line_count = F.coalesce("bikes", F.lit(0)), F.coalesce("lines", F.lit(0))
    loss = (F.when(F.col("known").isNull(), "no order")
            .when(~F.coalesce(F.col("order_status").isin(*statuses), F.lit(False)), "other status")
            .when(bike_count == 0, "no bikes").when(line_count < bike_count, "merged bikes"))
    return counted.select("order_number", "order_status", bike_count.cast("long").alias("bike_count"),
                          line_count.cast("long").alias("line_count"), loss.alias("loss"))


def overdue_orders(orders: DataFrame, items: DataFrame, as_of: datetime,
                   statuses: Iterable[str] = ("OPEN", "STARTED")) -> DataFrame:
    """Unfinished orders whose latest delivery date has passed, with what is to deliver."""
    bikes = items.groupBy("order_number").agg(F.count("*").alias("bikes"), F.sum("weight").alias("weights"))
    now = ts_literal(as_of, orders, "latest_delivery_date")
    late = status_filter(orders, "status", statuses).where(F.col("latest_delivery_date") < now)
    return late.join(bikes, "order_number", "left").select(
        "order_number", F.col("status").alias("order_status"), "latest_delivery_date",
        F.extract(F.lit("DAY"), now - F.col("latest_delivery_date")).cast("int").alias("days_late"),
        F.coalesce("bikes", F.lit(0)).cast("long").alias("bike_count"),
        F.coalesce("weights", F.lit(ZERO)).cast("decimal(38,10)").alias("total_weight"))


def order_records(raw: DataFrame, as_of: datetime, key: str = "row_id") -> DataFrame:
    """The raw extract typed as order records, one row per input row."""
    return conform_schema(raw, ORDER_RECORD, as_of, keep=(key,))


def order_conversion_errors(raw: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per raw cell that fails its conversion to the order record."""
    return conversion_errors(raw, ORDER_RECORD, key)


# Table-level jobs: (spark, tables_dir) -> DataFrame, with the run settings.

def orders_by_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers with one of the default statuses, compared exactly."""
    return status_filter(read_table(spark, tables_dir, "bike_orders"), "status", None)


def order_defaults_job(spark: SparkSession, tables_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order headers with the extract's defaults and record column names."""
    return null_defaults(read_table(spark, tables_dir, "bike_orders"), ORDER_DEFAULTS,
                         settings.orders_as_of)


def order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers joined to their bikes, one row per bike with an order."""
    return join_order_items(read_table(spark, tables_dir, "bike_orders"),
                            read_table(spark, tables_dir, "bikes"))


def _extract(spark, tables_dir, settings, statuses, ignore_case=False):
    return order_extract(read_table(spark, tables_dir, "bike_orders"),
                         read_table(spark, tables_dir, "bikes"),
                         settings.orders_as_of, statuses, ignore_case)


def order_extract_job(spark: SparkSession, tables_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The order extract for OPEN and COMPLETE, statuses compared exactly."""
    return _extract(spark, tables_dir, settings, ["OPEN", "COMPLETE"])


def order_extract_default_statuses_job(spark: SparkSession, tables_dir: str,
                                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The order extract with no status list: the default statuses."""
    return _extract(spark, tables_dir, settings, None)


def order_extract_ignore_case_job(spark: SparkSession, tables_dir: str,
                                  settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The order extract for OPEN and COMPLETE ignoring case and trailing spaces."""
    return _extract(spark, tables_dir, settings, ["OPEN", "COMPLETE"], ignore_case=True)


def order_summary_lines_job(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One printable line per extract row, highest order number first."""
    extract = _extract(spark, tables_dir, settings, ["OPEN", "COMPLETE"])
    return order_summary_lines(extract).select("order_number", "line")


def order_extract_audit_job(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What the order extract for OPEN and COMPLETE leaves out or merges."""
    return order_extract_audit(read_table(spark, tables_dir, "bike_orders"),
                               read_table(spark, tables_dir, "bikes"), settings.orders_as_of)


def overdue_orders_job(spark: SparkSession, tables_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unfinished orders past their latest delivery date."""
    return overdue_orders(read_table(spark, tables_dir, "bike_orders"),
                          read_table(spark, tables_dir, "bikes"), settings.orders_as_of)


def order_records_job(spark: SparkSession, tables_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The untyped order extract converted to typed order records."""
    return order_records(read_table(spark, tables_dir, "raw_orders"), settings.orders_as_of)


def order_conversion_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the untyped order extract that fails conversion."""
    return order_conversion_errors(read_table(spark, tables_dir, "raw_orders"))
