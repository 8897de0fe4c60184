from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.text import default_if_blank, is_blank, plain_decimal_text, trim_unicode
from fleetlens.functions.time import epoch_millis, python_epoch_millis
from fleetlens.operators.filters import recent_filter
from fleetlens.plans import charges, device_health, locations, orders, repairs

TEXTS = ["  a b ", "\ta ", " x\u3000", "", "   ", "\t\n", None, "a\u200bb"]


def test_trim_and_blank(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = df.select("i", trim_unicode(F.col("t")).alias("trim"), is_blank(F.col("t")).alias("blank"),
                     default_if_blank(F.col("t"), "D").alias("d")).orderBy("i").collect()
    assert [r.trim for r in rows] == ["a b", "a", "x", "", "", "", None, "a\u200bb"]
    assert [r.blank for r in rows] == [False, False, False, True, True, True, True, False]
    assert [r.d for r in rows] == ["  a b ", "\ta ", " x\u3000", "D", "D", "D", "D", "a\u200bb"]


@pytest.mark.parametrize("value,text", [
    ("3.0000000000", "3"), ("2.5000000000", "2.5"), ("0E-10", "0"), ("-2.5000000000", "-2.5"),
    ("1000.0000000000", "1000"), ("0.0000000001", "0.0000000001"),
])
def test_plain_decimal_text(spark, value, text):
    df = spark.createDataFrame([(Decimal(value),)], "q decimal(38,10)")
    before = spark.conf.get("spark.sql.ansi.enabled")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert df.select(plain_decimal_text(F.col("q")).alias("t")).first().t == text
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_epoch_millis_with_source_zone(spark):
    # 2025-01-15 12:00:00.0005 in New York is 17:00:00.0005 UTC.
    wall = datetime(2025, 1, 15, 12, 0, 0, 500)
    df = spark.createDataFrame([(wall,)], "ts timestamp_ntz")
    got = df.select(epoch_millis(F.col("ts"), "America/New_York").alias("m")).first().m
    assert got == python_epoch_millis(wall, "America/New_York") == 1736960400000


def test_recency_in_another_zone(spark):
    df = spark.createDataFrame([(1, datetime(2025, 1, 15, 11, 55)), (2, datetime(2025, 1, 15, 11, 50))],
                               "id int, location_ts timestamp_ntz")
    kept = recent_filter(df, "location_ts", datetime(2025, 1, 15, 12, 0), 0.125, "America/New_York")
    assert [r.id for r in kept.collect()] == [1]


JVM_ONLY = [
    device_health.device_health_report_job, orders.order_extract_job, orders.order_records_job,
    orders.order_conversion_errors_job, locations.location_ingest_relative_job,
    repairs.repair_order_payload_job, charges.charges_requests_job,
]


@pytest.mark.parametrize("job", JVM_ONLY)
def test_no_python_in_column_jobs(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_wall_clock_text_ignores_session_zone(spark):
    from fleetlens.functions.time import hours_since_epoch, iso_text
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime(2025, 3, 9, 2, 30, 0, 123456),),
                                    (datetime(2025, 3, 9, 3, 0),), (None,)], "t timestamp_ntz")
        rows = df.select(iso_text(F.col("t")).alias("iso"), iso_text(F.col("t"), zulu=True).alias("z"),
                         hours_since_epoch(F.col("t")).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.iso for r in rows] == ["2025-03-09T02:30:00.123456", "2025-03-09T03:00:00.000000", None]
    assert rows[1].z == "2025-03-09T03:00:00.000000Z"
    assert rows[1].h - rows[0].h == 1 and rows[2].h is None


@pytest.mark.parametrize("job", [repairs.post_outcomes_job, charges.charges_parse_job,
                                 charges.charges_typed_job])
def test_reply_check_runs_once_per_reply(spark, sf001, job):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
