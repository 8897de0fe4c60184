"""What to look after on devices: shifts of their temperature, silences, errors to expect.

All jobs first reduce readings and errors to a row or two per device and hour or less, spread over
all tasks however many readings one device has. Only these rows are followed in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import groupby, islice
from operator import itemgetter
from statistics import fmean, stdev

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.functions.time import hours_since_epoch, ts_literal
from fleetlens.plans.device_history import NO_TEMPERATURE
from fleetlens.session import cut_lineage
from fleetlens.sources.tables import read_table

BASELINE_HOURS = 24
#: A level that hardly varies still has this deviation, in degrees.
LEAST_DEVIATION = 0.1
#: In deviations: how far a mean may lie off the level, and what the excess may add up to.
SLACK, LIMIT = 0.5, 8
SHIFT_COLUMNS = ["device_id", "detected", "direction", "started", "old_level", "new_level"]


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Each device's mean temperature per clock hour; a reading sent again counts once."""
    measured = readings.where(F.col("device_id").isNotNull() & (F.col("temperature") != NO_TEMPERATURE))
    return (measured.select("device_id", "ts", "temperature").distinct()
            .groupBy("device_id", hours_since_epoch(F.col("ts")).alias("hour"))
            .agg(F.avg("temperature").alias("temperature")))


def level_shifts(means: Iterable[tuple[int, float]]) -> Iterator[tuple]:
    """Shifts in one series of (hour, mean), in order of time, by cumulative sums.

    Gives (detected, direction, started, old level, new level). Holds 24 values at most,
    however long the series is.
    """
    means = iter(means)
    while len(baseline := [mean for _, mean in islice(means, BASELINE_HOURS)]) == BASELINE_HOURS:
        level, deviation = fmean(baseline), max(stdev(baseline), LEAST_DEVIATION)
        excess = {"up": 0.0, "down": 0.0}
        since = {}  # direction -> its first hour, and the sum and number of the means since
        shift = None
        for hour, mean in means:
            for direction, beyond in (("up", mean - level), ("down", level - mean)):
                before = excess[direction]
                excess[direction] = max(0.0, before + beyond - SLACK * deviation)
                started, total, count = since[direction] if before else (hour, 0.0, 0)
                since[direction] = started, total + mean, count + 1
                if excess[direction] > LIMIT * deviation:
                    shift = hour, direction, started, level, (total + mean) / (count + 1)
            if shift:
                yield shift
                break


def temperature_shifts(readings: DataFrame) -> DataFrame:
    """Lasting shifts in the level of each device's temperature.

    The first 24 hours with readings are the baseline. What later hours lie above or below
    it, less half a deviation each, is added up; a sum over eight deviations is a shift, and
    the next hour begins a new baseline.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch)))
        found = ((device, *shift) for device, series in groupby(rows, itemgetter(0))
                 for shift in level_shifts((hour, mean) for _, hour, mean in series))
        while some := list(islice(found, 10_000)):
            yield pd.DataFrame(some, columns=SHIFT_COLUMNS)

    shifts = (hourly_temperatures(readings).repartition("device_id").sortWithinPartitions("device_id", "hour")
              .mapInPandas(follow, "device_id bigint, detected int, direction string, started int, "
                                   "old_level double, new_level double"))

    def start_of(hour: str) -> Column:
        return ts_literal(datetime(1970, 1, 1)) + F.make_dt_interval(hours=F.col(hour))

    return shifts.select("device_id", start_of("detected").alias("detected_at"), "direction",
                         start_of("started").alias("started_at"), "old_level", "new_level")


def device_silences(readings: DataFrame, errors: DataFrame, as_of: datetime, hours: int = 6) -> DataFrame:
    """Periods of more than ``hours`` (one at least) without a reading, and the errors logged meanwhile.

    The last one of a device lasts until ``as_of`` and has no ``next_ts``.
    """
    hour = hours_since_epoch(F.col("ts")).alias("hour")
    now = ts_literal(as_of)
    by_hour = Window.partitionBy("device_id").orderBy("hour")
    # Read twice below, so the readings themselves are read once.
    heard = cut_lineage(readings.where("device_id is not null").groupBy("device_id", hour)
                        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    # Errors between two readings of one hour lie in no silence. Others come before the hour's
    # readings or after them.
    after = F.coalesce(F.col("ts") > F.col("last_ts"), F.lit(False))
    outside = (errors.where("device_id is not null").select("device_id", hour, "ts")
               .join(heard, ["device_id", "hour"], "left")
               .where(after | F.col("first_ts").isNull() | (F.col("ts") < F.col("first_ts")))
               .groupBy("device_id", "hour", F.when(after, 2).otherwise(0).alias("place"))
               .agg(F.count("*").alias("errors"), F.count_if(F.col("ts") < now).alias("errors_by_now")))
    readings_and_errors = heard.select(
        "device_id", "hour", F.lit(1).alias("place"), "last_ts", F.lead("first_ts").over(by_hour).alias("next_ts")
    ).unionByName(outside, allowMissingColumns=True)
    so_far = Window.partitionBy("device_id").orderBy("hour", "place")
    between = (readings_and_errors.withColumn("last_ts", F.last("last_ts", ignorenulls=True).over(so_far))
               .where("last_ts is not null").groupBy("device_id", "last_ts")
               .agg(F.max("next_ts").alias("next_ts"), F.sum("errors").alias("errors"),
                    F.sum("errors_by_now").alias("errors_by_now")))
    silent = F.coalesce("next_ts", now) - F.col("last_ts") > F.make_dt_interval(hours=F.lit(hours))
    logged = F.when(F.col("next_ts").isNull(), F.col("errors_by_now")).otherwise(F.col("errors"))
    return between.where(silent).select(
        "device_id", "last_ts", "next_ts", F.coalesce(logged, F.lit(0)).cast("long").alias("error_count"))


def device_error_forecast(readings: DataFrame, errors: DataFrame, start: datetime, weeks: int = 6) -> DataFrame:
    """How many errors each device will log in the week from ``start``.

    Learns from the ``weeks`` before ``start`` only. Devices log errors roughly in proportion
    to their readings; that share is the first guess, and a device's own errors count the
    more against it, the more devices differ from their shares. So devices with few errors
    borrow from all others, and busy ones keep their own rate.
    """
    recent = F.col("ts") >= ts_literal(start - timedelta(weeks=weeks))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        earlier = rows.where(F.col("device_id").isNotNull() & (F.col("ts") < ts_literal(start)))
        return earlier.groupBy("device_id").agg(F.count_if(recent).cast("double").alias(name))

    devices = cut_lineage(counted(readings, "readings").join(counted(errors, "errors"), "device_id", "full").select(
        "device_id", F.coalesce("readings", F.lit(0.0)).alias("readings"), F.coalesce("errors", F.lit(0.0)).alias("errors")))
    sums = devices.where("readings > 0").agg(
        F.sum("errors").alias("errors"), F.sum("readings").alias("readings"),
        F.sum(F.col("errors") ** 2).alias("errors_squared"), F.sum(F.col("readings") ** 2).alias("readings_squared"),
        F.sum(F.col("errors") * F.col("readings")).alias("product")).first()
    rate = sums.errors / sums.readings if sums.readings else 0.0
    # How much more the errors vary around the shares than chance alone would make them.
    spread = 0.0
    if rate:
        around = sums.errors_squared - 2 * rate * sums.product + rate ** 2 * sums.readings_squared
        spread = max(0.0, around - sums.errors) / (rate ** 2 * sums.readings_squared)
    share = F.col("readings") * rate
    expected = F.when(share > 0, share * (1 + spread * F.col("errors")) / (1 + spread * share)).otherwise(F.col("errors"))
    return devices.select("device_id", (expected / weeks).alias("expected_errors"))


# Table-level jobs: (spark, tables_dir) -> DataFrame.

def temperature_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting shifts in the level of each device's temperature."""
    return temperature_shifts(read_table(spark, tables_dir, "plc_readings"))


def device_silences_job(spark: SparkSession, tables_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Periods of more than six hours in which a device sent no reading."""
    return device_silences(read_table(spark, tables_dir, "plc_readings"),
                           read_table(spark, tables_dir, "error_log"), settings.devices_as_of)


def device_error_forecast_job(spark: SparkSession, tables_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How many errors each device will log in the coming week."""
    return device_error_forecast(read_table(spark, tables_dir, "plc_readings"),
                                 read_table(spark, tables_dir, "error_log"), settings.forecast_from)
