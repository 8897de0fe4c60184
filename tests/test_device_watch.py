"""Shifts, silences and error bursts of devices."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from fleetlens.plans import device_watch, expected_sql
from fleetlens.streaming import errors
from fleetlens.streaming import expected_sql as stream_sql
from tests.compare import assert_same_rows, duckdb_rows

READINGS = "device_id bigint, ts timestamp_ntz, temperature double, pressure double"
DAY = datetime(2025, 4, 1)


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


@pytest.mark.parametrize("name, job, sql", [
    ("temperature_shifts", device_watch.temperature_shifts_job, expected_sql),
    ("device_silences", device_watch.device_silences_job, expected_sql),
    ("error_bursts", errors.error_bursts_job, stream_sql)])
def test_job_matches_its_sql(spark, data_root, name, job, sql):
    tables = f"{data_root}/sf0.01"
    result = job(spark, tables)
    names, expected = duckdb_rows(tables, sql(name))
    assert result.columns == names
    assert_same_rows([tuple(r) for r in result.collect()], expected)


def test_a_drift_is_found_where_it_began(spark):
    # Level 20 for 30 hours, then 2 degrees more: each such hour adds 1.95 to a limit of 0.8.
    values = [(1, at(h), 20.0 if h < 30 else 22.0, None) for h in range(60)]
    noise = [(1, at(31), -999.0, None), (1, at(31), None, None), (None, at(31), 90.0, None), (1, at(2), 20.0, None)]
    rows = device_watch.temperature_shifts(spark.createDataFrame(values + noise, READINGS)).collect()
    assert [tuple(r) for r in rows] == [(1, at(30), "up", at(30), 20.0, 22.0)]


def test_slow_drifts_start_where_the_sum_last_rose():
    # 0.15 below the level: 0.1 an hour is added, with one hour in between that resets the sum.
    means = [(h, 10.0) for h in range(24)] + [(24, 9.85), (25, 10.2)] + [(h, 9.85) for h in range(26, 60)]
    first = next(device_watch.level_shifts(means))
    assert first[1:3] == ("down", 26) and first[0] in (33, 34)
    assert first[4] == pytest.approx(9.85)
    assert list(device_watch.level_shifts(means[:23])) == []


def test_silences_count_only_errors_within(spark):
    readings = spark.createDataFrame([(1, at(h), None, None) for h in (0, 0.5, 6.5, 13, 13.2)] + [(2, at(20), 1.0, 1.0)], READINGS)
    logged = spark.createDataFrame(
        [(n, device, at(h), None) for n, (device, h) in enumerate(
            [(1, 3), (1, 6.5), (1, 6.6), (1, 9), (1, 12.9), (1, 13), (1, 13.1), (1, 13.9), (1, 23), (1, 24), (3, 5)])],
        errors.ERROR_SCHEMA)
    rows = device_watch.device_silences(readings, logged, at(24)).collect()
    # Exactly six hours, as from 0.5 to 6.5, are no silence.
    assert Counter(map(tuple, rows)) == Counter([(1, at(6.5), at(13), 3), (1, at(13.2), None, 2)])


def test_late_errors_join_bursts(spark, tmp_path):
    landed, target, checkpoint = (str(tmp_path / n) for n in ("landed", "runs", "checkpoint"))
    for minutes, expected in (([0, 5, 11, 16], []), ([40, 41, 41], [(40, 41, 3)]), ([10], [(0, 16, 5), (40, 41, 3)])):
        batch = [(n, 1, at(m / 60), None) for n, m in enumerate(minutes)] + [(9, None, at(0), "no device")]
        spark.createDataFrame(batch, errors.ERROR_SCHEMA).write.mode("append").parquet(landed)
        errors.error_bursts_stream(spark, landed, target, checkpoint).awaitTermination()
        rows = errors.read_error_bursts(spark, target).orderBy("start_ts").collect()
        assert [tuple(r)[1:] for r in rows] == [(at(a / 60), at(b / 60), n) for a, b, n in expected]


def test_runs_do_not_depend_on_how_errors_are_grouped(spark):
    choose = random.Random(5)
    rows = [(n, choose.randrange(3), DAY + timedelta(seconds=choose.randrange(40_000)), None) for n in range(400)]
    logged = spark.createDataFrame(rows, errors.ERROR_SCHEMA)
    whole = errors.error_runs(logged)
    parts = errors.error_runs(logged.where("error_id % 3 = 0")).union(errors.error_runs(logged.where("error_id % 3 > 0")))
    assert Counter(whole.collect()) == Counter(errors.joined_runs(parts).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_as_good_as_the_last_weeks_mean(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    expected = dict(map(tuple, device_watch.device_error_forecast_job(spark, tables).collect()))
    _, devices = duckdb_rows(tables, """
        WITH known AS (SELECT device_id FROM plc_readings WHERE ts < '2025-05-05' UNION SELECT device_id FROM error_log WHERE ts < '2025-05-05')
        SELECT k.device_id, count(*) FILTER (ts >= '2025-04-07' AND ts < '2025-05-05') / 4, count(*) FILTER (ts >= '2025-05-05' AND ts < '2025-05-12')
        FROM known k LEFT JOIN error_log e ON e.device_id = k.device_id WHERE k.device_id IS NOT NULL GROUP BY k.device_id""")
    assert set(expected) == {device for device, _, _ in devices}
    off = sum((expected[device] - actual) ** 2 for device, _, actual in devices)
    assert off <= sum((mean - actual) ** 2 for _, mean, actual in devices)


def test_forecast_learns_only_from_earlier_rows(spark):
    readings = [(1, at(h), 1.0, 1.0) for h in range(10)] + [(2, at(h), 1.0, 1.0) for h in range(10)] + [(None, at(1), 1.0, 1.0)]
    logged = [(n, 1, at(n), None) for n in range(8)] + [(8, 3, at(1), None), (9, None, at(1), None)]
    later = [(4, at(30), 1.0, 1.0)], [(n, 2, at(30), None) for n in range(10, 90)]

    def forecast(readings, logged):
        return dict(map(tuple, device_watch.device_error_forecast(
            spark.createDataFrame(readings, READINGS), spark.createDataFrame(logged, errors.ERROR_SCHEMA), at(24), 2).collect()))

    known = forecast(readings, logged)
    assert known == forecast(readings + later[0], logged + later[1])
    assert set(known) == {1, 2, 3} and known[1] > known[2] >= 0 and known[3] == 0.5
    assert forecast([], []) == {} and forecast([(1, at(1), 1.0, 1.0)], []) == {1: 0.0}
