"""Jobs that look back over readings, charges, orders and deliveries."""

import re
from datetime import date, datetime, timedelta

import pytest

from fleetlens.plans import charges, device_health, device_history, expected_sql, locations, orders, repairs
from fleetlens.streaming import devices
from tests.compare import assert_same_rows

READINGS = "device_id bigint, ts timestamp_ntz, temperature double, pressure double"
DAY = datetime(2025, 4, 1)
JOBS = {
    "device_error_rollup_hourly": device_health, "device_top_errors": device_health, "error_last_reading": device_history,
    "temperature_excursions": device_history, "readings_archive": device_history,
    "overdue_orders": orders, "location_missed": locations, "inspection_delivery_status": repairs,
    "charges_dedup": charges, "account_monthly_charges": charges, "charges_gaps": charges,
    "device_live_status": devices, "device_daily_stats": devices,
}

#: Sums over parts, taken in another order than a plain sum, differ in their last digits.
APPROXIMATE = {"device_daily_stats"}


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


def _plain(row) -> tuple:
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_excursions_cross_hours_but_not_other_readings(spark):
    values = [(0.2, 101.0), (0.9, 120.0), (1.1, 110.0), (2.5, 105.0), (2.6, 100.0), (2.7, 101.0),
              (2.8, -1.0), (3.1, -5.0), (3.1, -7.0), (9.0, -999.0), (30.0, -2.0), (31.0, 0.0)]
    readings = spark.createDataFrame([(1, at(h), t, None) for h, t in values] + [(None, at(1), 200.0, None)], READINGS)
    rows = device_history.temperature_excursions(readings).orderBy("start_ts").collect()
    assert [(r.start_ts, r.end_ts, r.reading_count, r.extreme_temperature) for r in rows] == [
        (at(0.2), at(2.5), 4, 120.0), (at(2.7), at(2.7), 1, 101.0), (at(2.8), at(30.0), 3, -5.0)]


def test_errors_take_the_last_reading_however_old(spark):
    readings = spark.createDataFrame([(1, at(0), 5.0, 1.0), (1, at(0), -999.0, 2.0), (1, at(50), 9.0, None),
                                      (2, at(1), 7.0, 7.0)], READINGS)
    errors = spark.createDataFrame([(1, 1, at(49), "a"), (2, 1, at(50), None), (3, 2, at(0.5), "early"),
                                    (4, None, at(3), "no device")],
                                   "error_id bigint, device_id bigint, ts timestamp_ntz, error_message string")
    rows = device_history.error_last_reading(errors, readings).collect()
    assert {r.error_id: (r.reading_ts, r.temperature, r.pressure) for r in rows} == {
        1: (at(0), 5.0, 2.0), 2: (at(50), 9.0, None), 3: (None,) * 3, 4: (None,) * 3}


def test_archive_takes_each_reading_once_and_prunes_by_date(spark, tmp_path):
    target = str(tmp_path / "archive")
    first = spark.createDataFrame([(1, at(0), 5.0, None), (1, at(0), 5.0, None), (None, at(23), None, 1.0)], READINGS)
    more = first.union(spark.createDataFrame([(1, at(24), 5.0, None)], READINGS))
    assert device_history.archive_readings(first, target).count() == 2
    assert device_history.archive_readings(first, target).count() == 2
    archive = device_history.archive_readings(more, target)
    assert archive.count() == 3
    one_day = archive.where(archive.reading_date == date(2025, 4, 2))
    assert one_day.count() == 1
    assert "PartitionFilters: [isnotnull(reading_date" in one_day._jdf.queryExecution().toString()
    # Storing readings of one day opens only that day's folder.
    missing = device_history.missing_readings(more.where("ts >= '2025-04-02'"), archive)
    assert missing.count() == 0
    opened = re.findall(r"PartitionFilters: \[(.+?)\]", missing._jdf.queryExecution().toString())
    assert any("2025-04-02" in filters and "2025-04-01" not in filters for filters in opened)


def test_gaps_are_what_no_complete_reply_covers(spark):
    windows = spark.createDataFrame(
        [(1, at(0), at(4), 5), (2, at(2), at(8), 5), (3, at(8), at(9), 5), (4, at(20), at(60), 1), (5, at(9), at(9), 5),
         (6, at(70), at(71), 5)],
        "request_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, max_rows int")
    # Made-up replies; the fourth is full, so more charges may exist.
    replies = spark.createDataFrame([(1, 200, " [{}] "), (2, 500, "[]"), (4, 200, "[1]"), (6, 200, "[]")],
                                    "request_id bigint, status_code int, body string")
    rows = charges.charges_gaps(windows, replies).orderBy("gap_start").collect()
    assert [tuple(r) for r in rows] == [(at(4), at(9)), (at(20), at(60))]


def test_status_follows_readings_as_they_land(spark, tmp_path):
    landed, target, checkpoint = (str(tmp_path / n) for n in ("landed", "status", "checkpoint"))
    for values, expected in (([(1, at(5), 120.0, 1.0)], (at(5), 120.0, 1.0, "High Temperature Warning")),
                             ([(1, at(2), 3.0, 3.0)], (at(5), 120.0, 1.0, "High Temperature Warning")),
                             ([(1, at(6), -999.0, None)], (at(6), None, None, "Normal"))):
        spark.createDataFrame(values, READINGS).write.mode("append").parquet(landed)
        devices.device_live_status_stream(spark, landed, target, checkpoint).awaitTermination()
        assert [tuple(r)[1:] for r in devices.read_device_status(spark, target).collect()] == [expected]


def test_daily_statistics_add_up_to_the_report(spark, tmp_path, sf0001):
    landed, target, checkpoint = (str(tmp_path / n) for n in ("landed", "daily", "checkpoint"))
    readings = spark.read.parquet(f"{sf0001}/plc_readings.parquet")
    for part in range(3):  # days arrive spread over all batches
        readings.where(f"pmod(hash(*), 3) = {part}").coalesce(1).write.mode("append").parquet(landed)
        devices.device_daily_stats_stream(spark, landed, target, checkpoint).awaitTermination()
    daily = devices.read_daily_stats(spark, target)
    days = date(2025, 4, 1), date(2025, 4, 27)
    added_up = devices.device_stats_of_days(daily, *days)
    full = device_health.device_stats(readings.where("ts >= '2025-04-01' and ts < '2025-04-28'"))
    assert added_up.columns == full.columns
    assert_same_rows([tuple(r) for r in added_up.collect()], [tuple(r) for r in full.collect()])
    # Only the folders of the asked days are opened.
    assert "PartitionFilters: [isnotnull(reading_date" in added_up._jdf.queryExecution().toString()


def test_kinds_of_errors_ignore_numbers_and_spacing(spark):
    from fleetlens.operators.aggregates import error_kind
    # Made-up messages.
    messages = ["E1042 Overtemperature zone 3", " e1043\tovertemperature  zone 4\r\nat line 7", "\u00c9TAT 12", "  ", "\nlater", None]
    rows = spark.createDataFrame([(m,) for m in messages], "m string").select(error_kind("m").alias("kind")).collect()
    assert [r.kind for r in rows] == ["e# overtemperature zone #"] * 2 + ["\u00c9tat #", "", "", None]
