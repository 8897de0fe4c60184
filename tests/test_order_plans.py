"""Delivery plans, stored orders, and what the extract loses."""

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fleetlens.plans import delivery_plan, expected_sql, order_store, orders
from tests.compare import duckdb_rows

DAY = date(2025, 5, 12)


def test_stored_orders_join_without_a_shuffle(no_broadcast, sf001, tmp_path):
    spark = no_broadcast
    read = [spark.read.parquet(f"{sf001}/{table}.parquet") for table in ("bike_orders", "bikes")]
    order_store.store_orders(*read, "kept", str(tmp_path), buckets=4)
    assert all(spark.table(f"kept_{kind}bikes").count() > 1000 for kind in ("", "fleet_"))
    extract = order_store.stored_order_extract(spark, "kept", datetime(2025, 5, 12))
    plan = extract.distinct()._jdf.queryExecution().executedPlan().toString()
    below_join = plan[plan.index("SortMergeJoin"):plan.index("BroadcastHashJoin")]
    assert "Exchange" not in below_join and len(re.findall("Bucketed: true", below_join)) == 2


def least_load(windows):
    """The highest mean weight of any range of days over the orders that lie within it."""
    days = sorted({d for first, last, _ in windows for d in (first, last)})
    return max(Decimal(sum(w for f, l, w in windows if a <= f and l <= b)) / ((b - a).days + 1)
               for a in days for b in days if a <= b)


def assert_sound(planned, windows):
    """``planned``: (first, last, weight, day) of each order."""
    loads = defaultdict(int)
    for first, last, weight, day in planned:
        assert first <= day <= last
        loads[day] += weight
    assert max(loads.values()) <= least_load(windows) + max(w for _, _, w in windows)


def test_no_day_carries_much_more_than_it_must(spark):
    choose = random.Random(3)
    heads, bikes, windows = [], [], {}
    for number in range(300):
        first = DAY + timedelta(choose.randrange(-5, 12))
        last = first + timedelta(choose.choice([0, 0, 1, 4, 30]))
        weight = choose.choice([0, 1, 7, 40, 300])
        heads.append((number, datetime(first.year, first.month, first.day, 15), datetime(last.year, last.month, last.day, 1), "OPEN"))
        bikes += [(number, Decimal(weight)), (number, None)]
        if last >= DAY:
            windows[number] = max(first, DAY), last, weight
    # Orders that can't be planned: no date, no bikes, another status.
    heads += [(900, None, datetime(2025, 6, 1), "OPEN"), (901, datetime(2025, 5, 20), None, "OPEN"),
              (902, datetime(2025, 5, 20), datetime(2025, 6, 1), "OPEN"), (903, datetime(2025, 5, 20), datetime(2025, 6, 1), "open ")]
    bikes += [(900, Decimal(1)), (901, Decimal(1)), (903, Decimal(1)), (None, Decimal(1))]
    rows = delivery_plan.delivery_plan(
        spark.createDataFrame(heads, "order_number bigint, earliest_delivery_date timestamp_ntz, latest_delivery_date timestamp_ntz, status string"),
        spark.createDataFrame(bikes, "order_number bigint, weight decimal(38,10)"), datetime(2025, 5, 12)).collect()
    assert sorted(r.order_number for r in rows) == sorted(windows)
    assert all(r.bike_count == 2 and r.total_weight == windows[r.order_number][2] for r in rows)
    assert_sound([(*windows[r.order_number], r.delivery_date) for r in rows], list(windows.values()))


def test_plan_of_the_stored_orders_keeps_its_bound(spark, data_root):
    tables = f"{data_root}/sf0.1"
    planned = {r.order_number: r for r in delivery_plan.delivery_plan_job(spark, tables).collect()}
    _, due = duckdb_rows(tables, """
        SELECT order_number, greatest(earliest_delivery_date::DATE, DATE '2025-05-12') AS first_day,
               latest_delivery_date::DATE AS last_day, coalesce(sum(weight), 0) AS weight
        FROM bike_orders JOIN bikes USING (order_number)
        WHERE status IN ('OPEN', 'STARTED') AND earliest_delivery_date IS NOT NULL GROUP BY ALL HAVING first_day <= last_day""")
    assert sorted(planned) == sorted(d[0] for d in due)
    assert_sound([(*d[1:], planned[d[0]].delivery_date) for d in due], [d[1:] for d in due])
