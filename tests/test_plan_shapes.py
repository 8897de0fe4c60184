import re

from fleetlens.plans import device_health, orders


def _executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_extract_spreads_hot_orders(no_broadcast, sf001):
    plan = _executed(orders.order_extract_job(no_broadcast, sf001))
    assert "SortMergeJoin" in plan
    hashed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    ranged = re.findall(r"Exchange rangepartitioning", plan)
    # Two join sides by order number, DISTINCT by all ten columns (so one order's
    # lines land on many tasks), then the range-partitioned sort.
    assert len(hashed) == 3 and len(ranged) == 1
    assert sum("quantity" in keys and "bike_type" in keys for keys in hashed) == 1


def test_report_orders_only_bounded_rows_in_one_task(spark, sf001):
    plan = _executed(device_health.device_health_report_job(spark, sf001))
    # The per-slice offsets table (at most slices + 1 rows) is the only input that
    # is gathered into a single partition.
    assert plan.count("Exchange SinglePartition") == 1
    assert "Window [sum(_total" in plan
