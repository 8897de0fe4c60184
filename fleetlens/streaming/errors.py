"""Bursts of errors, found while errors arrive.

Each micro-batch stores its runs of errors that follow each other closely. Runs are joined
like the errors themselves, so readers put those of all batches together: a late error can
lengthen a burst, start one or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import epoch_micros
from fleetlens.session import fresh_work_dir
from fleetlens.sources.tables import table_pattern
from fleetlens.streaming._batches import BatchTable, stream_reader

ERROR_SCHEMA = "error_id bigint, device_id bigint, ts timestamp_ntz, error_message string"
RUN_SCHEMA = "device_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, error_count bigint"
#: Errors of one run are at most this far apart.
GAP_MINUTES = 5


def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` of errors with those of a device that overlap or follow closely made one."""
    by_start = Window.partitionBy("device_id").orderBy("start_ts", "end_ts")
    before = F.max("end_ts").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("start_ts") - before > F.make_dt_interval(mins=F.lit(GAP_MINUTES))
    return (runs.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(by_start)).groupBy("device_id", "run")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("error_count").alias("error_count")).drop("run"))


def error_runs(errors: DataFrame) -> DataFrame:
    """Runs of each device's errors, single errors included.

    Errors within the same five minutes of the clock always belong together. They are
    combined before the shuffle, so a noisy device brings few rows into its window.
    """
    slot = F.floor(epoch_micros(F.col("ts")) / (GAP_MINUTES * 60_000_000))
    return joined_runs(errors.where("device_id is not null").groupBy("device_id", slot.alias("slot")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("error_count")).drop("slot"))


def runs_table(target: str) -> BatchTable:
    """The runs of all batches at ``target``."""
    return BatchTable(target, RUN_SCHEMA, merge=joined_runs)


def error_bursts_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping runs of errors at ``target`` from Parquet error logs landing in ``source_dir``."""
    table = runs_table(target)
    writer = stream_reader(spark, ERROR_SCHEMA, max_files_per_trigger).parquet(source_dir).writeStream.foreachBatch(
        lambda batch, batch_id: table.write(error_runs(batch), batch_id)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_error_bursts(spark: SparkSession, target: str, least: int = 3) -> DataFrame:
    """Runs of at least ``least`` errors among all that have arrived."""
    return runs_table(target).read(spark).where(F.col("error_count") >= least)


def error_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored error log into a new table of runs; return its bursts."""
    work = fresh_work_dir(spark, "error-bursts")
    error_bursts_stream(spark, table_pattern(tables_dir, "error_log"), f"{work}/runs", f"{work}/checkpoint").awaitTermination()
    return read_error_bursts(spark, f"{work}/runs")
