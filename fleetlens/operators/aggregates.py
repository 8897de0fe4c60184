"""Grouped aggregates of the device health workload."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from fleetlens.functions.time import hours_since_epoch


def device_stats(df: DataFrame, key: str = "device_id", temperature: str = "temperature",
                 pressure: str = "pressure") -> DataFrame:
    """Mean, minimum and maximum of both measures and the temperature's sample
    standard deviation, one row per ``key`` (null is its own group).

    Every aggregate here has a partial form, so Spark combines map-side before the
    shuffle and a device holding a large share of all readings costs one partial
    row per input partition, not a hot reducer.
    """
    t, p = F.col(temperature), F.col(pressure)
    return df.groupBy(key).agg(
        F.avg(t).alias("avg_temperature"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg(p).alias("avg_pressure"),
        F.min(p).alias("min_pressure"),
        F.max(p).alias("max_pressure"),
        F.stddev_samp(t).alias("temp_std_dev"),
    )


def device_stddev(df: DataFrame, key: str = "device_id", measure: str = "temperature",
                  out: str = "temp_std_dev") -> DataFrame:
    """Sample standard deviation of ``measure`` per ``key``; null below two values."""
    return df.groupBy(key).agg(F.stddev_samp(measure).alias(out))


def device_day_stats(readings: DataFrame) -> DataFrame:
    """Counts, means, extremes and spread per device and day, which ``merged_stats`` can add up.

    ``temperature_sq_diff`` is the sum of squared differences from the day's mean.
    """
    t, p = F.col("temperature"), F.col("pressure")
    return readings.groupBy("device_id", F.to_date("ts").alias("reading_date")).agg(
        F.count("*").alias("reading_count"), F.count(t).alias("temperature_count"), F.avg(t).alias("avg_temperature"),
        F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        (F.var_pop(t) * F.count(t)).alias("temperature_sq_diff"), F.count(p).alias("pressure_count"),
        F.avg(p).alias("avg_pressure"), F.min(p).alias("min_pressure"), F.max(p).alias("max_pressure"))


def merged_stats(parts: DataFrame, *keys: str) -> DataFrame:
    """The statistics of all readings behind ``parts``, one row for each value of ``keys``.

    Each part's spread counts around its own mean, and its mean around the common one, so
    nothing is lost to rounding however many parts there are.
    """
    together = Window.partitionBy(*keys)
    weighted = F.col("temperature_count") * F.col("avg_temperature")
    mean = F.sum(weighted).over(together) / F.nullif(F.sum("temperature_count").over(together), F.lit(0))
    apart = F.col("avg_temperature") - F.col("mean")
    pressure = F.sum(F.col("pressure_count") * F.col("avg_pressure"))
    return parts.withColumn("mean", mean).groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"), F.sum("temperature_count").alias("temperature_count"),
        F.max("mean").alias("avg_temperature"), F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum(F.col("temperature_sq_diff") + F.col("temperature_count") * apart * apart).alias("temperature_sq_diff"),
        F.sum("pressure_count").alias("pressure_count"),
        (pressure / F.nullif(F.sum("pressure_count"), F.lit(0))).alias("avg_pressure"),
        F.min("min_pressure").alias("min_pressure"), F.max("max_pressure").alias("max_pressure"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def error_rollup(df: DataFrame, key: str = "device_id", message: str = "error_message",
                 ts: str = "ts", sep: str = "; ") -> DataFrame:
    """Per ``key``: ``error_count`` (all rows) and ``error_messages``, the non-null
    messages as stored, ordered by time then binary text, joined by ``sep``
    (null when there is none).

    The text is built in two steps so that one very noisy device is not sorted
    by a single task: messages are first joined per ``(key, hour)`` in parallel,
    then the hourly texts are joined in hour order. Because the hour is a
    truncation of the time, hour order followed by in-hour order equals the
    overall (time, text) order.
    """
    m, t = _quoted(message), _quoted(ts)
    sep_sql = sep.replace("\\", "\\\\").replace("'", "\\'")
    ntz = isinstance(df.schema[ts].dataType, TimestampNTZType)
    per_slice = (
        df.select(F.col(key), F.col(message), F.col(ts),
                  hours_since_epoch(F.col(ts), ntz).alias("_slice"))
        .groupBy(key, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"),
             F.expr(f"listagg({m}, '{sep_sql}') WITHIN GROUP (ORDER BY {t}, {m})").alias("_text"))
    )
    return per_slice.groupBy(key).agg(
        F.sum("_n").alias("error_count"),
        F.expr(f"listagg(_text, '{sep_sql}') WITHIN GROUP (ORDER BY _slice)").alias("error_messages"),
    ).select(F.col(key), "error_count", "error_messages")


def error_counts_hourly(df: DataFrame, key: str = "device_id", ts: str = "ts") -> DataFrame:
    """``error_count`` per ``key`` and clock hour; hours without errors have no row."""
    hours = hours_since_epoch(F.col(ts), isinstance(df.schema[ts].dataType, TimestampNTZType))
    start = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hours").cast("int"))
    counts = df.groupBy(key, hours.alias("hours")).agg(F.count("*").alias("error_count"))
    return counts.select(key, start.alias("hour_start"), "error_count")


def error_kind(message: Column) -> Column:
    """What kind of error a message reports: its first line without case, numbers and spacing.

    Only the letters A-Z, the digits 0-9 and spaces, tabs and carriage returns are levelled.
    """
    first_line = F.substring_index(message, "\n", 1)
    lowered = F.translate(first_line, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(F.regexp_replace(lowered, "[0-9]+", "#"), "[ \\t\\r]+", " "))


def top_errors(errors: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` frequent kinds of errors per device, ties in the order of their text.

    Errors are counted map-side first, so a noisy device costs one row per kind and task.
    """
    kinds = (errors.select("device_id", "ts", error_kind(F.col("error_message")).alias("error_kind"))
             .where("error_kind != ''").groupBy("device_id", "error_kind")
             .agg(F.count("*").alias("error_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    by_count = Window.partitionBy("device_id").orderBy(F.desc("error_count"), "error_kind")
    return kinds.withColumn("error_rank", F.row_number().over(by_count)).where(F.col("error_rank") <= most).select(
        "device_id", "error_rank", "error_kind", "error_count", "first_ts", "last_ts")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Duplicates removed over all columns (partial de-duplication runs map-side)."""
    return df.distinct()
