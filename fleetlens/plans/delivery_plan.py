"""A delivery day for every unfinished order, with the weight spread over the days.

Orders with the same first and last day form a class. There are no more classes than pairs of
days, so their weights are planned as a whole: every day takes as much as the busiest range of
days needs at least, the most urgent classes first. Each order then gets the day on which
its place in its class falls. A day exceeds the planned weight by less than one order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.operators.filters import status_filter
from fleetlens.session import cut_lineage
from fleetlens.sources.tables import read_table

#: Weights have ten decimals; the plan counts in their smallest unit.
DECIMALS = 10
#: Parts in which the orders of one class are put in line.
SLICES = 256
CLASS = ["first_day", "last_day"]


def daily_load(classes: Iterable[tuple[date, date, int]]) -> int:
    """The least weight a day must be able to take, from (first day, last day, weight).

    It is the highest mean of any range of days over what must be delivered within it.
    """
    by_last, most = defaultdict(int), 0
    for first, same in groupby(sorted(classes, reverse=True), itemgetter(0)):
        for _, last, weight in same:
            by_last[last] += weight
        inside = 0
        for last in sorted(by_last):
            inside += by_last[last]
            most = max(most, -(-inside // ((last - first).days + 1)))
    return most


def planned_days(classes: Iterable[tuple[date, date, int]]) -> list[tuple[date, date, int, date]]:
    """From which weight on each class is delivered on which day: (first, last, weight, day)."""
    classes = sorted(classes)
    load, plan, open_classes, at = daily_load(classes), [], [], 0
    while at < len(classes) or open_classes:
        day = day + timedelta(1) if open_classes else classes[at][0]
        while at < len(classes) and classes[at][0] <= day:
            first, last, weight = classes[at]
            heapq.heappush(open_classes, (last, first, 0, weight))
            at += 1
        room = load
        while open_classes:
            last, first, done, weight = heapq.heappop(open_classes)
            taken = min(room, weight - done)
            if taken or not weight:
                plan.append((first, last, done, day))
            room -= taken
            if done + taken < weight:
                heapq.heappush(open_classes, (last, first, done + taken, weight))
                break
    return plan


def delivery_plan(orders: DataFrame, items: DataFrame, as_of: datetime,
                  statuses: Iterable[str] = ("OPEN", "STARTED")) -> DataFrame:
    """One row per unfinished order with bikes that can still be delivered in time.

    ``delivery_date`` lies within the order's delivery dates and not before ``as_of``.
    """
    bikes = items.groupBy("order_number").agg(F.count("*").alias("bike_count"), F.sum("weight").alias("weights"))
    first = F.greatest(F.to_date("earliest_delivery_date"), F.lit(as_of.date()))
    line = F.pmod(F.xxhash64("order_number"), F.lit(SLICES)).alias("slice")
    due = cut_lineage(
        status_filter(orders, "status", statuses).where("earliest_delivery_date is not null").join(bikes, "order_number")
        .select("order_number", first.alias("first_day"), F.to_date("latest_delivery_date").alias("last_day"), "bike_count",
                F.coalesce("weights", F.lit(0)).cast(f"decimal(38,{DECIMALS})").alias("total_weight"), line)
        .where("first_day <= last_day"))

    load = F.greatest("total_weight", F.lit(0))
    slices = due.groupBy(*CLASS, "slice").agg(F.sum(load).alias("weight"))
    classes = slices.groupBy(*CLASS).agg(F.sum("weight").alias("weight")).collect()
    plan = planned_days((first, last, int(weight.scaleb(DECIMALS))) for first, last, weight in classes)
    days = due.sparkSession.createDataFrame(
        [(first, last, Decimal(weight).scaleb(-DECIMALS), day) for first, last, weight, day in plan],
        f"first_day date, last_day date, since decimal(38,{DECIMALS}), day date")
    days = days.groupBy(*CLASS).agg(F.sort_array(F.collect_list(F.struct("since", "day"))).alias("days"))

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    offsets = slices.select(*CLASS, "slice", F.coalesce(
        F.sum("weight").over(before(*CLASS).orderBy("slice")), F.lit(0)).alias("offset"))
    in_slice = F.coalesce(F.sum(load).over(before(*CLASS, "slice").orderBy("order_number")), F.lit(0))
    placed = (due.withColumn("place", in_slice).join(offsets, [*CLASS, "slice"]).join(F.broadcast(days), CLASS)
              .withColumn("place", F.col("place") + F.col("offset")))
    begun = F.filter("days", lambda d: d["since"] <= F.col("place"))
    return placed.select("order_number", F.element_at(begun, -1)["day"].alias("delivery_date"), "bike_count", "total_weight")


def delivery_plan_job(spark: SparkSession, tables_dir: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A delivery day for every unfinished order within its delivery dates."""
    return delivery_plan(read_table(spark, tables_dir, "bike_orders"), read_table(spark, tables_dir, "bikes"),
                         settings.orders_as_of)
