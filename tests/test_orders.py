from datetime import datetime
from decimal import Decimal

import pytest

from fleetlens.operators.filters import status_filter
from fleetlens.plans import orders as o
from fleetlens.plans import expected_sql

ORDER_JOBS = [
    ("orders_by_status", o.orders_by_status_job),
    ("order_defaults", o.order_defaults_job),
    ("order_items", o.order_items_job),
    ("order_extract", o.order_extract_job),
    ("order_extract_default_statuses", o.order_extract_default_statuses_job),
    ("order_extract_ignore_case", o.order_extract_ignore_case_job),
    ("order_summary_lines", o.order_summary_lines_job),
    ("order_records", o.order_records_job),
    ("order_conversion_errors", o.order_conversion_errors_job),
]


@pytest.mark.parametrize("job", [o.order_extract_job, o.order_summary_lines_job])
def test_highest_order_first(spark, sf001, job):
    numbers = [r.order_number for r in job(spark, sf001).collect()]
    assert numbers and numbers == sorted(numbers, reverse=True)


def _headers(spark):
    rows = [(1, "OPEN"), (2, "open "), (3, " OPEN"), (4, "COMPLETE "), (5, None),
            (6, "DELIVERED"), (7, "STARTED"), (8, "Complete"), (9, "CANCELLED"), (10, "")]
    return spark.createDataFrame(rows, "order_number bigint, status string")


def test_status_list_rules(spark):
    df = _headers(spark)
    ids = lambda d: sorted(r.order_number for r in d.collect())
    assert ids(status_filter(df, "status")) == [1, 6, 7]
    assert ids(status_filter(df, "status", ["OPEN", " ", None])) == [1]
    assert ids(status_filter(df, "status", ["OPEN", "COMPLETE"], ignore_case=True)) == [1, 2, 8]
    for bad in ([], [" "], [None, ""]):
        with pytest.raises(ValueError):
            status_filter(df, "status", bad)


def test_extract_defaults_collapse_before_distinct(spark):
    orders = spark.createDataFrame(
        [(1, None, None, None, None, "OPEN", None), (2, None, None, None, "e", "OPEN", Decimal("2.5")),
         (3, None, None, None, "e", "open", Decimal(1))],
        "order_number bigint, created_date timestamp_ntz, earliest_delivery_date timestamp_ntz, "
        "latest_delivery_date timestamp_ntz, employee_taking_order string, status string, "
        "pieces decimal(38,10)")
    bikes = spark.createDataFrame(
        [(10, 1, None, None, None), (11, 1, Decimal(0), "", ""),   # same line once defaulted
         (12, 2, Decimal(3), "ROAD", None), (13, None, Decimal(1), "X", None),
         (14, 99, Decimal(1), "X", None)],
        "bike_id bigint, order_number bigint, weight decimal(38,10), bike_type string, comment string")
    as_of = datetime(2025, 5, 12)
    rows = o.order_extract(orders, bikes, as_of).collect()
    assert [r.order_number for r in rows] == [2, 1]
    one = rows[1]
    assert one.created_date == as_of and one.earliest_delivery_date == datetime(1900, 1, 1)
    assert (one.entered_by, one.weight, one.quantity, one.bike_type, one.comment) == ("", 0, 0, "", "")
    lines = [r.line for r in o.order_summary_lines(o.order_extract(orders, bikes, as_of)).collect()]
    assert lines == ["Order #2: OPEN - ROAD (Qty: 2.5)", "Order #1: OPEN -  (Qty: 0)"]


def test_conformance_cases(spark):
    # Made-up extract cells covering each conversion rule.
    rows = [
        (1, " 7 ", "2025-04-01", "1,000.5", None),
        (2, "2.5", "bad", " ", ""),
        (3, "x", "", "1e3", "2025-04-01T06:07:08.123456"),
        (4, "3000000000", None, "-2", "2025-04-01 06:07:08"),
        (5, "-2", "04/03/2025 21:54", "12,345", "2025-02-30"),
        (6, "", "2025-04-01 06:07", None, "2025-04-01 06:07:08.5"),
    ]
    raw = spark.createDataFrame(rows, "row_id bigint, ORDERNUMBER string, createddate string, "
                                      "Weight string, LatestDeliveryDate string")
    as_of = datetime(2025, 5, 12)
    out = {r.row_id: r for r in o.order_records(raw, as_of).collect()}
    fail_ts = datetime(1, 1, 1)
    assert [out[i].order_number for i in range(1, 7)] == [7, 0, 0, 0, -2, 0]
    assert [out[i].created_date for i in range(1, 7)] == [
        datetime(2025, 4, 1), fail_ts, as_of, as_of, fail_ts, fail_ts]
    assert [out[i].weight for i in range(1, 7)] == [
        Decimal("1000.5"), 0, 0, Decimal(-2), Decimal(12345), 0]
    assert [out[i].latest_delivery_date for i in range(1, 7)] == [
        as_of, as_of, datetime(2025, 4, 1, 6, 7, 8, 123456), datetime(2025, 4, 1, 6, 7, 8),
        fail_ts, datetime(2025, 4, 1, 6, 7, 8, 500000)]
    # Columns absent from the extract: text null, numbers 0, times 0001-01-01.
    assert out[1].comment is None and out[1].quantity == 0 and out[1].earliest_deliver_date == fail_ts
    errors = sorted((r.row_id, r.field, r.raw_value, r.target_type)
                    for r in o.order_conversion_errors(raw).collect())
    assert errors == [
        (2, "created_date", "bad", "timestamp"), (2, "order_number", "2.5", "int"),
        (2, "weight", " ", "decimal(38,10)"),
        (3, "order_number", "x", "int"), (3, "weight", "1e3", "decimal(38,10)"),
        (4, "order_number", "3000000000", "int"),
        (5, "created_date", "04/03/2025 21:54", "timestamp"),
        (5, "latest_delivery_date", "2025-02-30", "timestamp"),
        (6, "created_date", "2025-04-01 06:07", "timestamp"),
    ]


def test_conversion_errors_need_key(spark):
    raw = spark.createDataFrame([("1",)], "OrderNumber string")
    with pytest.raises(ValueError):
        o.order_conversion_errors(raw)


def test_status_in_list_reaches_scan(spark, sf001):
    plan = o.order_extract_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(status, [COMPLETE,OPEN])" in plan


def test_conformance_of_typed_sources(spark):
    from fleetlens.operators.conform import Field, conform_schema, conversion_errors
    raw = spark.createDataFrame(
        [(1, Decimal("2.5"), datetime(2025, 1, 2), 7), (2, Decimal("3.5"), None, None),
         (3, Decimal("-2.5"), datetime(2025, 1, 3), 2 ** 40)],
        "id bigint, amount decimal(10,2), seen timestamp_ntz, big bigint")
    fields = (Field("n", "AMOUNT", "int"), Field("t", "Seen", "timestamp"),
              Field("b", "big", "int"))
    out = {r.id: r for r in conform_schema(raw, fields, datetime(2025, 5, 12), keep=("id",)).collect()}
    assert [out[i].n for i in (1, 2, 3)] == [2, 4, -2]
    assert out[2].t == datetime(2025, 5, 12) and out[1].t == datetime(2025, 1, 2)
    assert [out[i].b for i in (1, 2, 3)] == [7, 0, 0]
    errors = [(r.id, r.field) for r in conversion_errors(raw, fields, "id").collect()]
    assert errors == [(3, "b")]
