"""Device tables kept up to date while readings arrive.

The live status has the newest state of every device, the daily statistics one row per
device and day. Each micro-batch adds what its own readings say about the devices and days
in it; readers put the batches together. Taking the maximum by time, and adding up counts
and deviations, makes the order of arrival irrelevant, and a late reading touches only its
device or day.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.aggregates import device_day_stats, merged_stats
from fleetlens.operators.columns import threshold_status
from fleetlens.plans.device_history import NO_TEMPERATURE
from fleetlens.session import fresh_work_dir
from fleetlens.sources.tables import table_pattern
from fleetlens.streaming._batches import BatchTable, stream_reader

READING_SCHEMA = "device_id bigint, ts timestamp_ntz, temperature double, pressure double"
STATUS_SCHEMA = ("device_id bigint, last_ts timestamp_ntz, temperature double, pressure double, "
                 "temperature_status string")
DAILY_SCHEMA = ("device_id bigint, reading_date date, reading_count bigint, temperature_count bigint, "
                "avg_temperature double, min_temperature double, max_temperature double, temperature_sq_diff double, "
                "pressure_count bigint, avg_pressure double, min_pressure double, max_pressure double")


def device_live_status(readings: DataFrame) -> DataFrame:
    """One row per device: its latest time and the highest values reported then."""
    temperature = F.when(F.col("temperature") != NO_TEMPERATURE, F.col("temperature"))
    # Structs compare by time first; at the latest time a null is less than any value.
    latest = readings.where("device_id is not null").groupBy("device_id").agg(
        F.max(F.struct("ts", temperature.alias("value"))).alias("warmest"),
        F.max(F.struct("ts", "pressure")).alias("tightest"))
    return threshold_status(latest.select(
        "device_id", F.col("warmest.ts").alias("last_ts"), F.col("warmest.value").alias("temperature"),
        "tightest.pressure"), "temperature")


def status_table(target: str) -> BatchTable:
    """The live status at ``target``: of a device's states, the newest counts."""
    return BatchTable(target, STATUS_SCHEMA, cumulative=True,
                      merge=lambda states: device_live_status(states.withColumnRenamed("last_ts", "ts")))


def daily_stats_table(target: str) -> BatchTable:
    """The daily statistics at ``target``, stored by date."""
    return BatchTable(target, DAILY_SCHEMA, partition_by="reading_date",
                      merge=lambda parts: merged_stats(parts, "device_id", "reading_date"))


def _keep(spark: SparkSession, source_dir: str, table: BatchTable, summary: Callable[[DataFrame], DataFrame],
          checkpoint: str, max_files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    readings = stream_reader(spark, READING_SCHEMA, max_files_per_trigger).parquet(source_dir)
    writer = readings.writeStream.foreachBatch(
        lambda batch, batch_id: table.write(summary(batch), batch_id)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def device_live_status_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start keeping the status table at ``target`` from Parquet readings landing in ``source_dir``."""
    return _keep(spark, source_dir, status_table(target), device_live_status, checkpoint, max_files_per_trigger, available_now)


def device_daily_stats_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start keeping the daily statistics at ``target`` from Parquet readings landing in ``source_dir``."""
    return _keep(spark, source_dir, daily_stats_table(target), device_day_stats, checkpoint, max_files_per_trigger, available_now)


def read_device_status(spark: SparkSession, target: str) -> DataFrame:
    return status_table(target).read(spark)


def read_daily_stats(spark: SparkSession, target: str) -> DataFrame:
    return daily_stats_table(target).read(spark)


def device_stats_of_days(daily: DataFrame, first: date, last: date) -> DataFrame:
    """What ``device_stats`` gives for all readings of the days ``first`` to ``last``."""
    merged = merged_stats(daily.where(F.col("reading_date").between(first, last)), "device_id")
    deviation = F.when(F.col("temperature_count") > 1, F.sqrt(F.col("temperature_sq_diff") / (F.col("temperature_count") - 1)))
    return merged.select("device_id", "avg_temperature", "min_temperature", "max_temperature", "avg_pressure",
                         "min_pressure", "max_pressure", deviation.alias("temp_std_dev"))


# Table-level jobs: (spark, tables_dir) -> DataFrame.

def device_live_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored readings into a new status table; return the table."""
    work = fresh_work_dir(spark, "device-status")
    device_live_status_stream(spark, table_pattern(tables_dir, "plc_readings"), f"{work}/status",
                              f"{work}/checkpoint").awaitTermination()
    return read_device_status(spark, f"{work}/status")


def device_daily_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored readings into new daily statistics; return them."""
    work = fresh_work_dir(spark, "daily-stats")
    device_daily_stats_stream(spark, table_pattern(tables_dir, "plc_readings"), f"{work}/daily",
                              f"{work}/checkpoint").awaitTermination()
    return read_daily_stats(spark, f"{work}/daily")
