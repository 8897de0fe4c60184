"""Repair-order export: one nested JSON document per repaired inspection item, sent
to the customer service, with one delivery outcome per item.

Sending has side effects, so replies go to a response table first and outcomes
are always read from that table:

    inspections -> clean-up -> documents --anti-join answered items--> POST
                -> append replies to the response table (once)
    response table -> classify -> outcomes joined back to the documents

Re-running the job, or a stream restarting a micro-batch, sends only items
without a recorded reply.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.operators.repairs import inspection_cleanup, post_outcomes, repair_order_payload
from fleetlens.session import cut_lineage, fresh_work_dir
from fleetlens.sources.http import HttpTransport, RecordedService, Transport, read_replies, read_send_log, run_name
from fleetlens.sources.tables import read_table

KEY = "inspection_item_id"
#: Where repair orders are posted; a deployment passes its own address.
REPAIR_ORDERS_URL = "https://api.example.com/repair-orders"


def repair_order_documents(inspections: DataFrame, as_of: datetime | None,
                           default_company: str) -> DataFrame:
    """``inspection_item_id``, ``inspection_id`` and the JSON ``payload``."""
    return repair_order_payload(inspections, as_of, default_company).select(
        KEY, "inspection_id", "payload")


def repair_order_post(documents: DataFrame, transport: Transport, responses: str,
                      url: str = REPAIR_ORDERS_URL, resend_unanswered: bool = False) -> DataFrame:
    """POST every document without a recorded outcome; append the replies to the
    response table; return the whole response table with the documents sent.

    Items whose call got no reply are only sent again with ``resend_unanswered``: the
    service may have received them.
    """
    spark = documents.sparkSession
    settled = read_replies(spark, responses, KEY)
    if resend_unanswered:
        settled = settled.where("status_code is not null")
    pending = documents.join(settled.select(KEY), KEY, "left_anti")
    requests = pending.select(KEY, F.lit("POST").alias("method"), F.lit(url).alias("url"),
                              F.col("payload").alias("body"))
    transport.exchange(requests, KEY, run_name(responses), resend_unanswered).write.mode("append").parquet(responses)
    return read_replies(spark, responses, KEY)


def repair_order_export(inspections: DataFrame, transport: Transport, responses: str,
                        as_of: datetime | None, default_company: str,
                        url: str = REPAIR_ORDERS_URL) -> DataFrame:
    """One outcome row per inspection item: the document sent and how it went."""
    documents = repair_order_documents(inspections, as_of, default_company)
    replies = repair_order_post(documents, transport, responses, url)
    # The document is the one stored with its reply: a later run would build another.
    sent = replies.select(KEY, F.col("document").alias("payload"))
    return (inspections.select(KEY, "inspection_id").join(sent, KEY)
            .join(post_outcomes(replies), KEY)
            .select(KEY, "inspection_id", "payload", "success", "outcome", "error_message"))


def repair_order_resume(documents: DataFrame, transport: HttpTransport, run: str,
                        url: str = REPAIR_ORDERS_URL, resend_unanswered: bool = False) -> DataFrame:
    """Carry on a stopped export from its send log: send what the log lacks, return the log.

    One row per item: ``state`` (``answered`` or ``unknown``), the reply's ``status_code`` and
    ``body``, and whether this run sent it (``resumed``). Items that were under way when the
    export stopped are unknown, and only sent again with ``resend_unanswered``.
    """
    spark, log = documents.sparkSession, transport.log_path(run)
    before = cut_lineage(read_send_log(spark, log, KEY).select("call").distinct().withColumn("earlier", F.lit(True)))
    requests = documents.select(KEY, F.lit("POST").alias("method"), F.lit(url).alias("url"), F.col("payload").alias("body"))
    # The replies are in the log as well; running the exchange is all that is left to do.
    transport.exchange(requests, KEY, run, resend_unanswered).write.format("noop").mode("overwrite").save()
    return read_send_log(spark, log, KEY).join(F.broadcast(before), "call", "left").select(
        KEY, "state", "status_code", F.when(F.col("state") == "answered", F.col("body")).alias("body"),
        F.col("earlier").isNull().alias("resumed"))


def recorded_post_service(spark: SparkSession, tables_dir: str) -> RecordedService:
    """The customer service as recorded in the stored replies table."""
    return RecordedService(read_table(spark, tables_dir, "post_replies"), KEY)


def inspection_delivery_status(inspections: DataFrame, replies: DataFrame) -> DataFrame:
    """Per inspection report: its items, how many were accepted and which were not."""
    accepted = post_outcomes(replies).select(KEY, "success")
    delivered = F.coalesce("success", F.lit(False))
    items = inspections.select("inspection_id", KEY).join(accepted, KEY, "left").select(
        "inspection_id", KEY, delivered.alias("delivered"))
    return items.groupBy("inspection_id").agg(
        F.count("*").alias("item_count"), F.count_if("delivered").alias("delivered_count"),
        F.sort_array(F.collect_list(F.when(~F.col("delivered"), F.col(KEY)))).alias("undelivered_items"),
        F.bool_and("delivered").alias("complete"))


# Table-level jobs: (spark, tables_dir) -> DataFrame, with the run settings.

def inspection_cleanup_job(spark: SparkSession, tables_dir: str,
                           settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mechanic and shop names defaulted and the shop street merged."""
    cleaned = inspection_cleanup(read_table(spark, tables_dir, "inspections"),
                                 settings.default_company)
    return cleaned.select(KEY, "mechanic_name", "shop_name", "street")


def repair_order_payload_job(spark: SparkSession, tables_dir: str,
                             settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The repair-order document of every inspection item."""
    documents = repair_order_documents(read_table(spark, tables_dir, "inspections"),
                                       settings.repairs_as_of, settings.default_company)
    return documents.select(KEY, "payload")


def inspection_delivery_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of each inspection report the repair-order service has accepted."""
    return inspection_delivery_status(read_table(spark, tables_dir, "inspections"),
                                      read_table(spark, tables_dir, "post_replies"))


def post_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every stored reply of the repair-order service."""
    return post_outcomes(read_table(spark, tables_dir, "post_replies"))


def repair_order_post_job(spark: SparkSession, tables_dir: str,
                          settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every document sent once; the new response table read back."""
    documents = repair_order_documents(read_table(spark, tables_dir, "inspections"),
                                       settings.repairs_as_of, settings.default_company)
    return repair_order_post(documents, recorded_post_service(spark, tables_dir),
                             fresh_work_dir(spark, "repair-responses")).select(KEY, "status_code", "body")


def repair_order_export_job(spark: SparkSession, tables_dir: str,
                            settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every inspection item exported, with its delivery outcome."""
    return repair_order_export(read_table(spark, tables_dir, "inspections"),
                               recorded_post_service(spark, tables_dir),
                               fresh_work_dir(spark, "repair-responses"),
                               settings.repairs_as_of, settings.default_company)
