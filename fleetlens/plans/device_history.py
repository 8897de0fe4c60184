"""What devices reported over time: the reading before each error, periods beyond the
temperature limits, and the archive of readings by date.

Work on the order of a device's readings is done per device and hour first, so that a
device with a large share of all readings is spread over many tasks. What has to cross
from one hour to the next is one or two rows an hour.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import hours_since_epoch
from fleetlens.operators.columns import threshold_status
from fleetlens.session import fresh_work_dir
from fleetlens.sources.tables import read_if_present, read_table

READING_COLUMNS = ("device_id", "ts", "temperature", "pressure")
ARCHIVE_SCHEMA = ("device_id bigint, ts timestamp_ntz, temperature double, pressure double, "
                  "reading_date date")
#: Controllers send this temperature when their sensor gives none.
NO_TEMPERATURE = -999.0


def readings_by_time(readings: DataFrame) -> DataFrame:
    """One row per device and time with the highest values; rows without a device go."""
    temperature = F.when(F.col("temperature") != NO_TEMPERATURE, F.col("temperature"))
    return (readings.where("device_id is not null").groupBy("device_id", "ts")
            .agg(F.max(temperature).alias("temperature"), F.max("pressure").alias("pressure"))
            .withColumn("hour", hours_since_epoch(F.col("ts"))))


def error_last_reading(errors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every error with its device's last reading at or before it, however old.

    Errors without a device or an earlier reading keep their row, with nulls.
    """
    taken = readings_by_time(readings).select("device_id", "hour", "ts", F.struct(
        F.col("ts").alias("reading_ts"), "temperature", "pressure").alias("reading"))
    logged = errors.where("device_id is not null").select(
        "device_id", hours_since_epoch(F.col("ts")).alias("hour"), "ts",
        F.struct("error_id", "error_message").alias("error"))
    events = taken.unionByName(logged, allowMissingColumns=True)

    so_far = (Window.partitionBy("device_id", "hour").orderBy("ts", F.col("error").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("reading", F.last("reading", ignorenulls=True).over(so_far)).where("error is not null")
    earlier_hours = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("device_id", "hour").agg(F.max("reading").alias("latest"))
               .select("device_id", "hour", F.last("latest", ignorenulls=True).over(earlier_hours).alias("earlier")))
    matched = found.join(carried, ["device_id", "hour"]).select(
        "error.error_id", "device_id", "ts", "error.error_message",
        F.coalesce("reading", "earlier").alias("reading")).select(
        "error_id", "device_id", "ts", "error_message", "reading.*")
    return matched.unionByName(errors.where("device_id is null").select(
        "error_id", "device_id", "ts", "error_message"), allowMissingColumns=True)


def temperature_excursions(readings: DataFrame, low: float = 0, high: float = 100) -> DataFrame:
    """Unbroken runs of a device's readings that all lie above ``high`` or below ``low``."""
    temperature = F.col("temperature")
    side = F.when(temperature > high, 1).when(temperature < low, -1).otherwise(0)
    in_hour = Window.partitionBy("device_id", "hour")
    by_time = in_hour.orderBy("ts")
    turns = F.coalesce(F.col("side") != F.lag("side").over(by_time), F.lit(True)).cast("int")
    pieces = (readings_by_time(readings).where("temperature is not null").withColumn("side", side)
              .withColumn("turn", turns).withColumn("run", F.sum("turn").over(by_time))
              .groupBy("device_id", "hour", "run", "side")
              .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                   F.count("*").alias("reading_count"), F.max("temperature").alias("highest"),
                   F.min("temperature").alias("lowest"))
              .withColumn("last_run", F.max("run").over(in_hour)))
    # Only an hour's first and last run can go on in its neighbours.
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    by_start = Window.partitionBy("device_id").orderBy("start_ts")
    begins = (F.col("run") > 1) | F.coalesce(F.col("side") != F.lag("side").over(by_start), F.lit(True))
    joined = (pieces.where(at_edge).withColumn("begins", begins.cast("int"))
              .withColumn("excursion", F.sum("begins").over(by_start))
              .groupBy("device_id", "excursion", "side")
              .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                   F.sum("reading_count").alias("reading_count"), F.max("highest").alias("highest"),
                   F.min("lowest").alias("lowest")))
    runs = joined.drop("excursion").unionByName(pieces.where(~at_edge).drop("hour", "run", "last_run"))
    extreme = F.when(F.col("side") > 0, F.col("highest")).otherwise(F.col("lowest"))
    return threshold_status(runs.where("side != 0").withColumn("extreme_temperature", extreme),
                            "extreme_temperature", low, high).select(
        "device_id", "start_ts", "end_ts", "temperature_status", "reading_count", "extreme_temperature")


def missing_readings(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """The distinct readings that ``archive`` lacks, with their ``reading_date``."""
    new = readings.select(*READING_COLUMNS).distinct().withColumn("reading_date", F.to_date("ts"))
    # A few dates, as literals, let the scan leave out all other partitions.
    dates = [row[0] for row in readings.select(F.to_date("ts")).distinct().collect()]
    stored = archive.where(F.col("reading_date").isin([d for d in dates if d is not None])
                           | (F.col("reading_date").isNull() if None in dates else F.lit(False)))
    same = reduce(and_, [new[c].eqNullSafe(stored[c]) for c in new.columns])
    return new.join(stored, same, "left_anti")


def archive_readings(readings: DataFrame, target: str) -> DataFrame:
    """Add the readings that ``target`` lacks to it and return the whole archive.

    The archive is partitioned by reading date and holds each distinct reading once,
    however often it is sent or stored. Nothing stored before is rewritten, and only the
    dates that occur in ``readings`` are read.
    """
    spark = readings.sparkSession
    missing_readings(readings, read_if_present(spark, target, ARCHIVE_SCHEMA)).hint("rebalance", "reading_date") \
        .write.partitionBy("reading_date").mode("append").parquet(target)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(target)


# Table-level jobs: (spark, tables_dir) -> DataFrame.

def error_last_reading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged error with what its device last reported before it."""
    return error_last_reading(read_table(spark, tables_dir, "error_log"),
                              read_table(spark, tables_dir, "plc_readings"))


def temperature_excursions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a device stayed above 100 or below 0 degrees."""
    return temperature_excursions(read_table(spark, tables_dir, "plc_readings"))


def readings_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings stored by date in a new archive, read back."""
    return archive_readings(read_table(spark, tables_dir, "plc_readings"),
                            fresh_work_dir(spark, "readings-archive"))
