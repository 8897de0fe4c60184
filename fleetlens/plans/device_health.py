"""Device health: sensor statistics, variability rank and error roll-up per device.

Plan shape (two independent aggregations joined at the end)::

    plc_readings -> range filter (pushed to scan) -> per-device stats (partial agg)
                 -> checkpoint (one row per device) -> distributed variability rank
    error_log    -> range filter (pushed to scan) -> two-step message roll-up
    stats LEFT JOIN roll-up -> status label -> global sort (rank, device)

Aggregating before the join keeps the counts right (joining first would multiply
readings by errors) and keeps the join at one row per device on each side.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.operators.aggregates import device_stats, device_stddev, error_counts_hourly, error_rollup, top_errors
from fleetlens.operators.columns import threshold_status
from fleetlens.operators.filters import time_range_filter
from fleetlens.operators.joins import join_device_errors
from fleetlens.operators.ranking import SLICES, observe_cuts, rank_descending
from fleetlens.session import cut_lineage
from fleetlens.sources.tables import read_table, scan_table

READING_COLUMNS = ("device_id", "ts", "temperature", "pressure")
ERROR_COLUMNS = ("device_id", "ts", "error_message")

REPORT_COLUMNS = (
    "device_id", "avg_temperature", "min_temperature", "max_temperature", "avg_pressure",
    "min_pressure", "max_pressure", "temp_std_dev", "temp_variance_rank", "error_count",
    "error_messages", "temperature_status",
)


#: Partitionings sum in different orders and agree only to about 15 significant digits;
#: a stored report should not change with the cluster layout.
STD_DEV_DECIMALS = 9


def _presented(df: DataFrame) -> DataFrame:
    return df.withColumn("temp_std_dev", F.round("temp_std_dev", STD_DEV_DECIMALS))


def _ranked(per_device: DataFrame) -> DataFrame:
    # Ranks follow the values as presented: deviations shown as equal share a rank.
    # One pass: the checkpoint job also observes the rank's slice cuts.
    observed, cuts = observe_cuts(_presented(per_device), "temp_std_dev", SLICES)
    stored = cut_lineage(observed)
    return rank_descending(stored, "temp_std_dev", "temp_variance_rank", SLICES,
                           cuts.get["cuts"])


def ranked_device_stats(readings: DataFrame, start, end) -> DataFrame:
    """Per-device statistics over ``[start, end]`` with ``temp_variance_rank``."""
    in_range = time_range_filter(readings.select(*READING_COLUMNS), "ts", start, end)
    return _ranked(device_stats(in_range))


def device_health_report(readings: DataFrame, errors: DataFrame,
                         start: datetime | date | str, end: datetime | date | str) -> DataFrame:
    """One 12-column row per device with readings in ``[start, end]``, ordered by
    variability rank, then device id. Devices with errors but no readings are
    absent; error counts include rows with null text."""
    ranked = ranked_device_stats(readings, start, end)
    errors_in_range = time_range_filter(errors.select(*ERROR_COLUMNS), "ts", start, end)
    rollup = error_rollup(errors_in_range)
    report = threshold_status(join_device_errors(ranked, rollup), "avg_temperature")
    return report.select(*REPORT_COLUMNS).orderBy("temp_variance_rank", "device_id")


# Table-level jobs: (spark, tables_dir) -> DataFrame, with the run settings.

def readings_in_range_job(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every reading whose time lies in the report range, bounds included."""
    readings = read_table(spark, tables_dir, "plc_readings")
    return time_range_filter(readings, "ts", settings.report_start, settings.report_end)


def device_stats_job(spark: SparkSession, tables_dir: str,
                     settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-device temperature and pressure statistics over the report range."""
    readings = read_table(spark, tables_dir, "plc_readings", READING_COLUMNS)
    return _presented(device_stats(time_range_filter(readings, "ts", settings.report_start,
                                                     settings.report_end)))


def device_variance_rank_job(spark: SparkSession, tables_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Devices ranked by temperature standard deviation, most variable first."""
    readings = read_table(spark, tables_dir, "plc_readings", ("device_id", "ts", "temperature"))
    in_range = time_range_filter(readings, "ts", settings.report_start, settings.report_end)
    return _ranked(device_stddev(in_range))


def device_error_rollup_job(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-device error count and time-ordered error text over the report range."""
    errors = read_table(spark, tables_dir, "error_log", ERROR_COLUMNS)
    return error_rollup(time_range_filter(errors, "ts", settings.report_start,
                                          settings.report_end))


def device_error_rollup_hourly_job(spark: SparkSession, tables_dir: str,
                                   settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Error counts per device and hour over the report range."""
    errors = read_table(spark, tables_dir, "error_log", ("device_id", "ts"))
    return error_counts_hourly(time_range_filter(errors, "ts", settings.report_start,
                                                 settings.report_end))


def device_top_errors_job(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ten most frequent kinds of errors of each device over the report range."""
    errors = read_table(spark, tables_dir, "error_log", ERROR_COLUMNS)
    return top_errors(time_range_filter(errors, "ts", settings.report_start, settings.report_end))


def device_temperature_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's mean temperature over all readings and its status label."""
    readings = read_table(spark, tables_dir, "plc_readings", ("device_id", "temperature"))
    means = readings.groupBy("device_id").agg(F.avg("temperature").alias("avg_temperature"))
    return threshold_status(means, "avg_temperature")


def device_health_report_job(spark: SparkSession, tables_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The device health report over the stored readings and error log."""
    return device_health_report(read_table(spark, tables_dir, "plc_readings"),
                                read_table(spark, tables_dir, "error_log"),
                                settings.report_start, settings.report_end)


def readings_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table read in parallel slices with its declared schema."""
    return scan_table(spark, tables_dir, "plc_readings")
