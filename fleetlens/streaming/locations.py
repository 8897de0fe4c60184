"""Location ingest as a stream over landed report files.

Each landed report is judged once, by the micro-batch that reads it, against that
batch's cutoff (a fixed ``as_of`` or the batch time). The stateless transform is
the batch one; Spark's file sink with a checkpoint makes every micro-batch land
in the inbox exactly once, so a restart resumes after the last committed batch
without losing or repeating messages. No watermark is used: lateness is judged
against the clock, not against the newest event seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.plans.locations import location_ingest
from fleetlens.session import fresh_work_dir
from fleetlens.sinks.inbox import read_inbox
from fleetlens.sources.locations import read_location_reports
from fleetlens.sources.tables import table_pattern


def location_stream(spark: SparkSession, source_dir: str, inbox: str, checkpoint: str,
                    as_of: datetime | None = None, past_hours: float = 0.125,
                    divide_desc: bool = False, parse_relative: bool = False,
                    destination: str = "Generic", file_format: str = "parquet",
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True, processing_time: str | None = None,
                    source_tz: str = "UTC") -> StreamingQuery:
    """Start the ingest stream from ``source_dir`` into the inbox at ``inbox``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps polling every ``processing_time``.
    """
    reports = read_location_reports(spark, source_dir, file_format, streaming=True,
                                    max_files_per_trigger=max_files_per_trigger)
    messages = location_ingest(reports, as_of, past_hours, divide_desc, parse_relative,
                               destination, source_tz)
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(inbox)


def location_stream_job(spark: SparkSession, tables_dir: str,
                        settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream the stored reports table into a new inbox; return the inbox."""
    work = fresh_work_dir(spark, "location-stream")
    query = location_stream(spark, table_pattern(tables_dir, "locations"), f"{work}/inbox", f"{work}/checkpoint",
                            settings.locations_as_of, settings.locations_past_hours,
                            source_tz=settings.source_tz)
    query.awaitTermination()
    return read_inbox(spark, f"{work}/inbox")
