"""Charges fetch as a stream over landed request windows.

Raw replies are appended to the batch's folder of a reply table before they are
parsed, and a micro-batch only calls the service for windows without a recorded
reply in that folder; a restart replays the last batch under the same id, so it
never fetches a recorded window again. The parsed rows of each batch go to their
own folder of the charges table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.operators.charges import charges_parse, charges_requests
from fleetlens.plans.charges import CHARGES_SCHEMA, KEY, recorded_charges_service
from fleetlens.session import fresh_work_dir
from fleetlens.sources.http import Transport, read_replies, run_name
from fleetlens.sources.schemas import CHARGE_WINDOW_SCHEMA
from fleetlens.sources.tables import table_pattern
from fleetlens.streaming._batches import BatchTable, stream_reader


def charges_fetch_stream(spark: SparkSession, source_dir: str, transport: Transport,
                         base_url: str, replies: str, target: str, checkpoint: str,
                         source_tz: str = "UTC",
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the fetch stream from Parquet window files landing in ``source_dir``."""
    windows = stream_reader(spark, CHARGE_WINDOW_SCHEMA, max_files_per_trigger) \
        .parquet(source_dir)

    def fetch_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch keeps its id: its own reply folder tells which windows
        # were already fetched, without reading the replies of earlier batches.
        folder = f"{replies}/batch_id={batch_id}"
        requests = charges_requests(batch, base_url, source_tz)
        pending = requests.join(read_replies(spark, folder, KEY).select(KEY), KEY, "left_anti")
        calls = pending.select(KEY, F.lit("GET").alias("method"), "url",
                               F.lit(None).cast("string").alias("body"))
        transport.exchange(calls, KEY, run_name(folder), resend_unanswered=True).write.mode("append").parquet(folder)
        BatchTable(target, CHARGES_SCHEMA).write(charges_parse(read_replies(spark, folder, KEY)), batch_id)

    writer = windows.writeStream.foreachBatch(fetch_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_charges(spark: SparkSession, target: str) -> DataFrame:
    return BatchTable(target, CHARGES_SCHEMA).read(spark)


def charges_fetch_stream_job(spark: SparkSession, tables_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream the stored request windows through the fetch; return the charges."""
    work = fresh_work_dir(spark, "charges-stream")
    query = charges_fetch_stream(spark, table_pattern(tables_dir, "charge_windows"),
                                 recorded_charges_service(spark, tables_dir),
                                 settings.charges_base_url, f"{work}/replies", f"{work}/charges",
                                 f"{work}/checkpoint", settings.source_tz)
    query.awaitTermination()
    return read_charges(spark, f"{work}/charges")
