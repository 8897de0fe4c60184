"""Repair-order export as a stream over landed inspection items.

Each micro-batch runs the batch export on the items it read: documents of items
without a recorded reply are sent, replies are appended to the batch's folder of
the response table, and the batch's outcomes are written to their own folder. A
restart replays at most the last uncommitted batch under the same batch id; its
answered items are in that batch's reply folder, so nothing is sent twice; its
outcomes are stored once (see :mod:`fleetlens.streaming._batches`); and no batch
reads the replies of earlier ones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.plans.repairs import REPAIR_ORDERS_URL, recorded_post_service, repair_order_export
from fleetlens.session import fresh_work_dir
from fleetlens.sources.http import Transport
from fleetlens.sources.schemas import INSPECTION_SCHEMA
from fleetlens.sources.tables import table_pattern
from fleetlens.streaming._batches import BatchTable, stream_reader

OUTCOME_SCHEMA = ("inspection_item_id bigint, inspection_id bigint, payload string, "
                  "success boolean, outcome string, error_message string")


def repair_order_stream(spark: SparkSession, source_dir: str, transport: Transport,
                        responses: str, outcomes: str, checkpoint: str,
                        as_of: datetime | None, default_company: str,
                        url: str = REPAIR_ORDERS_URL,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the export stream from Parquet files landing in ``source_dir``."""
    items = stream_reader(spark, INSPECTION_SCHEMA, max_files_per_trigger) \
        .parquet(source_dir)

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch keeps its id, so its own reply folder is all a restart
        # needs to see to skip answered items; earlier batches are never re-read.
        replies = f"{responses}/batch_id={batch_id}"
        result = repair_order_export(batch, transport, replies, as_of, default_company, url)
        BatchTable(outcomes, OUTCOME_SCHEMA).write(result, batch_id)

    writer = items.writeStream.foreachBatch(export_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    return BatchTable(outcomes, OUTCOME_SCHEMA).read(spark)


def repair_order_stream_job(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream the stored inspection items through the export; return the outcomes."""
    work = fresh_work_dir(spark, "repair-stream")
    query = repair_order_stream(spark, table_pattern(tables_dir, "inspections"),
                                recorded_post_service(spark, tables_dir),
                                f"{work}/responses", f"{work}/outcomes", f"{work}/checkpoint",
                                settings.repairs_as_of, settings.default_company)
    query.awaitTermination()
    return read_outcomes(spark, f"{work}/outcomes")
