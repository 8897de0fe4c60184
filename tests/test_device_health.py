from datetime import datetime

import pytest

from fleetlens.plans import device_health as dh
from fleetlens.plans import expected_sql
from tests.compare import assert_same_rows, duckdb_rows

READINGS_SCHEMA = "device_id bigint, ts timestamp_ntz, temperature double, pressure double"
ERRORS_SCHEMA = "error_id bigint, device_id bigint, ts timestamp_ntz, error_message string"
D = datetime


def _golden(spark):
    readings = spark.createDataFrame([
        (1, D(2025, 4, 2), 100.0, 1.0), (1, D(2025, 4, 3), 110.0, 2.0), (1, D(2025, 4, 4), 120.0, 3.0),
        (2, D(2025, 4, 2), -20.0, None), (2, D(2025, 4, 3), -10.0, None), (2, D(2025, 4, 4), 0.0, None),
        (3, D(2025, 4, 1), 100.0, 5.0), (3, D(2025, 4, 1), 100.0, 5.0),       # exact repeat counts twice
        (4, D(2025, 4, 28), 0.0, 1.0), (4, D(2025, 4, 28, 0, 0, 1), 999.0, 1.0),  # second one is out
        (5, D(2025, 4, 5), None, None),
        (None, D(2025, 4, 5), 50.0, 1.0), (None, D(2025, 4, 6), 70.0, 1.0),    # null device is a group
        (6, D(2025, 3, 31, 23, 59, 59), 10.0, 1.0),                             # before range: absent
    ], READINGS_SCHEMA)
    errors = spark.createDataFrame([
        (1, 1, D(2025, 4, 3), "B"), (2, 1, D(2025, 4, 2), None), (3, 1, D(2025, 4, 3), "A"),
        (4, 1, D(2025, 4, 1), ""),                                # empty text is kept
        (5, 2, D(2025, 4, 2), None),
        (6, 9, D(2025, 4, 2), "only errors"),                     # no readings: absent
        (7, None, D(2025, 4, 2), "null device"),                  # never joins
        (8, 3, D(2025, 4, 29), "after range"),
    ], ERRORS_SCHEMA)
    return readings, errors


def test_golden_report(spark):
    readings, errors = _golden(spark)
    rows = dh.device_health_report(readings, errors, "2025-04-01", "2025-04-28").collect()
    got = {r.device_id: r for r in rows}
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert (got[1].avg_temperature, got[1].temp_std_dev) == (110.0, 10.0)
    assert got[1].error_messages == "; A; B" and got[1].error_count == 4
    assert got[1].temperature_status == "High Temperature Warning"
    assert got[2].error_count == 1 and got[2].error_messages == "No Errors"
    assert got[2].temperature_status == "Low Temperature Warning"
    assert got[2].avg_pressure is None
    assert got[3].temp_std_dev == 0.0 and got[3].temperature_status == "Normal"
    assert got[4].avg_temperature == 0.0 and got[4].temp_std_dev is None
    assert got[5].avg_temperature is None and got[5].temperature_status == "Normal"
    assert got[None].error_count == 0
    # std: None group 14.14 > 1 and 2 (10) > 3 (0) > 4, 5 (null)
    ranks = {k: r.temp_variance_rank for k, r in got.items()}
    assert ranks == {None: 1, 1: 2, 2: 2, 3: 4, 4: 5, 5: 5}
    order = [(r.temp_variance_rank, r.device_id) for r in rows]
    assert order == sorted(order, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_rank_matches_window_on_many_ties(spark):
    from pyspark.sql import Window, functions as F
    from fleetlens.operators.ranking import rank_descending
    values = [(i, float(i % 7) if i % 11 else None) for i in range(500)]
    df = spark.createDataFrame(values, "id int, v double")
    ours = {r.id: r.rank for r in rank_descending(df, "v", slices=5).collect()}
    ref = {r.id: r.rank for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert ours == ref


@pytest.mark.parametrize("name,job", [
    ("device_health_report", dh.device_health_report_job),
    ("device_stats", dh.device_stats_job),
    ("device_variance_rank", dh.device_variance_rank_job),
    ("device_error_rollup", dh.device_error_rollup_job),
    ("device_temperature_status", lambda s, d: dh.device_temperature_status_job(s, d)),
    ("readings_in_range", dh.readings_in_range_job),
    ("readings_scan", dh.readings_scan_job),
])
def test_matches_expected_sql(spark, sf001, name, job):
    df = job(spark, sf001)
    names, expected = duckdb_rows(sf001, expected_sql(name))
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_report_order(spark, sf001):
    rows = dh.device_health_report_job(spark, sf001).collect()
    keys = [(r.temp_variance_rank, r.device_id is not None, r.device_id or 0) for r in rows]
    assert keys == sorted(keys)


def test_range_filter_reaches_scan(spark, sf001):
    plan = dh.readings_in_range_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


@pytest.mark.parametrize("values", [[None, None, None], [], [3.0], [1.0, 1.0, None, 2.0]])
def test_rank_edge_inputs(spark, values):
    from pyspark.sql import Window, functions as F
    from fleetlens.operators.ranking import rank_descending
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    ours = {r.id: r.rank for r in rank_descending(df, "v").collect()}
    ref = {r.id: r.rank for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert ours == ref


def test_error_rollup_matches_brute_force_on_a_hot_device(spark):
    import random
    from datetime import timedelta
    from fleetlens.operators.aggregates import error_rollup
    rng = random.Random(7)
    # Made-up error log: device 1 is hot and spans many hours; ties on ts are common.
    words = ["E1 valve", "E2 ", "", " e2", "Ärger", "E10", None]
    rows, start = [], datetime(2025, 4, 1)
    for i in range(3000):
        device = 1 if i % 3 else rng.choice([2, 3, None])
        ts = start + timedelta(minutes=rng.randrange(0, 60 * 72, 7))
        rows.append((i, device, ts, rng.choice(words)))
    df = spark.createDataFrame(rows, ERRORS_SCHEMA).repartition(7)
    got = {r.device_id: (r.error_count, r.error_messages) for r in error_rollup(df).collect()}
    expected = {}
    for device in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == device]
        texts = [m for _, _, _, m in sorted(mine, key=lambda r: (r[2], (r[3] or "").encode()))
                 if m is not None]
        expected[device] = (len(mine), "; ".join(texts) if texts else None)
    assert got == expected


def test_zone_aware_timestamps_give_the_same_report(spark, sf001):
    from pyspark.sql import functions as F
    from fleetlens.sources.tables import read_table
    readings = read_table(spark, sf001, "plc_readings")
    errors = read_table(spark, sf001, "error_log")
    as_ltz = lambda df: df.withColumn("ts", F.col("ts").cast("timestamp"))
    wall = dh.device_health_report(readings, errors, "2025-04-01", "2025-04-28").collect()
    aware = dh.device_health_report(as_ltz(readings), as_ltz(errors), "2025-04-01",
                                    "2025-04-28").collect()
    assert [tuple(r) for r in wall] == [tuple(r) for r in aware]


def test_deviations_shown_as_equal_share_a_rank(spark):
    # Each device's two readings differ by 0.01; the deviations differ in the last digits only.
    rows = [(device, datetime(2025, 4, 2), base + step, 1.0)
            for device, base in ((1, 10.01), (2, 20.01), (3, 95.37)) for step in (0.0, 0.01)]
    readings = spark.createDataFrame(
        rows, "device_id bigint, ts timestamp_ntz, temperature double, pressure double")
    ranked = dh.ranked_device_stats(readings, "2025-04-01", "2025-04-28").collect()
    assert [r.temp_variance_rank for r in ranked] == [1, 1, 1]
