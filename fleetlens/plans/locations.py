"""Location ingest: recent reports become inbox messages carrying the report as JSON.

Plan shape: scan (declared schema; the implied time bound of the recency test is
pushed into the scan) -> recency filter in whole milliseconds -> optional address
splitting and relative-position parsing -> JSON body -> envelope -> append. One
stage, no shuffle; the same transformation runs per micro-batch in
:mod:`fleetlens.streaming.locations`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.functions.time import epoch_micros, epoch_millis, millis_half_even
from fleetlens.operators.filters import recent_filter, with_epoch_millis
from fleetlens.operators.locations import (
    inbox_envelope, location_json, location_split, relative_position,
)
from fleetlens.session import fresh_work_dir
from fleetlens.sinks.inbox import append_inbox, read_inbox
from fleetlens.sources.locations import read_location_reports
from fleetlens.sources.tables import read_table, table_path

SPLIT_COLUMNS = ("report_id", "loc_desc", "city", "state", "zip")


def location_ingest(reports: DataFrame, as_of: datetime | None, past_hours: float = 0.125,
                    divide_desc: bool = False, parse_relative: bool = False,
                    destination: str = "Generic", source_tz: str = "UTC") -> DataFrame:
    """Inbox messages for the reports newer than ``as_of - past_hours``.

    ``as_of=None`` uses the current time of the query (or micro-batch). With
    ``divide_desc`` city, state and zip are refilled from the description first;
    ``parse_relative`` also reads ``12 mi S Town`` cities of five-part ones.
    """
    recent = recent_filter(reports, "location_ts", as_of, past_hours, source_tz)
    if divide_desc or parse_relative:
        recent = location_split(recent)
    if parse_relative:
        recent = relative_position(recent)
    return inbox_envelope(location_json(recent), destination=destination)


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_location_reports(spark, table_path(tables_dir, "locations"), "parquet")


def _ingest_job(spark, tables_dir, settings, divide_desc=False, parse_relative=False):
    messages = location_ingest(_reports(spark, tables_dir), settings.locations_as_of,
                               settings.locations_past_hours, divide_desc, parse_relative,
                               source_tz=settings.source_tz)
    inbox = fresh_work_dir(spark, "inbox")
    append_inbox(messages, inbox)
    return read_inbox(spark, inbox)


def location_missed(reports: DataFrame, past_hours: float) -> DataFrame:
    """Reports that had left the look-back window whenever they landed, each once.

    A report landing several times is missed only if every landing was too late; the
    earliest one is returned.
    """
    landed = epoch_micros(F.col("received_at")) - F.lit(round(past_hours * 3_600_000_000))
    missed = epoch_millis(F.col("location_ts")) <= millis_half_even(landed)
    others = [c for c in reports.columns if c not in ("report_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("first")
    return (reports.groupBy("report_id").agg(F.bool_and(missed).alias("missed"), first).where("missed")
            .select("report_id", "first.*").select(*reports.columns))


def location_towns(reports: DataFrame) -> DataFrame:
    """Reports per state and town as their descriptions give them, with the first and last time.

    A report that lands several times counts once, as it first landed.
    """
    fields = ("loc_desc", "city", "state", "zip", "distance", "direction", "location_ts")
    first = reports.groupBy("report_id").agg(F.min(F.struct("received_at", *fields)).alias("first")).select("first.*")
    return relative_position(location_split(first)).groupBy("state", "city").agg(
        F.count("*").alias("report_count"), F.min("location_ts").alias("first_ts"), F.max("location_ts").alias("last_ts"))


# Table-level jobs: (spark, tables_dir) -> DataFrame, with the run settings.

def location_towns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the fleet reports from: reports per state and town."""
    return location_towns(read_table(spark, tables_dir, "locations"))


def location_missed_job(spark: SparkSession, tables_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Reports that landed too late for any ingest run."""
    return location_missed(read_table(spark, tables_dir, "locations"), settings.ingest_window_hours)


def recent_locations_job(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Reports newer than the look-back cutoff, in whole milliseconds."""
    return recent_filter(_reports(spark, tables_dir), "location_ts", settings.locations_as_of,
                         settings.locations_past_hours, settings.source_tz)


def location_epoch_millis_job(spark: SparkSession, tables_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each report's time as UTC epoch milliseconds, rounded half to even."""
    reports = _reports(spark, tables_dir).select("report_id", "location_ts")
    return with_epoch_millis(reports, "location_ts", "epoch_ms", settings.source_tz)


def location_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, state and zip refilled from each report's description."""
    return location_split(_reports(spark, tables_dir).select(*SPLIT_COLUMNS))


def relative_position_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split reports with ``12 mi S Town`` cities read as distance and direction."""
    reports = _reports(spark, tables_dir).select(*SPLIT_COLUMNS, "distance", "direction")
    return relative_position(location_split(reports))


def location_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report serialised into its seven-key JSON body."""
    return location_json(_reports(spark, tables_dir)).select("report_id", "data_file")


def inbox_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report wrapped as an inbox message (no recency filter)."""
    return inbox_envelope(location_json(_reports(spark, tables_dir)))


def location_ingest_job(spark: SparkSession, tables_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recent reports appended to a new inbox table, read back."""
    return _ingest_job(spark, tables_dir, settings)


def location_ingest_split_job(spark: SparkSession, tables_dir: str,
                              settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Location ingest with description splitting."""
    return _ingest_job(spark, tables_dir, settings, divide_desc=True)


def location_ingest_relative_job(spark: SparkSession, tables_dir: str,
                                 settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Location ingest with splitting and relative-position parsing."""
    return _ingest_job(spark, tables_dir, settings, divide_desc=True, parse_relative=True)
