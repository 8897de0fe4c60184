"""Charges fetch: one GET per requested time window, each reply expanded into one
row per charge, failed calls kept as rows.

    charge_windows -> URL per window -> GET (transport) -> raw replies
                   -> strict array check -> posexplode -> charges table

Each window's ``max_rows`` is sent as the service's limit; there is no paging or
retry, and windows are not validated (overlapping windows may return the same
charge twice, and both copies are kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_SETTINGS, RunSettings
from fleetlens.functions.json import inspect_json
from fleetlens.operators.charges import charges_parse, charges_requests, charges_typed
from fleetlens.session import fresh_work_dir
from fleetlens.sources.http import RecordedService, Transport
from fleetlens.sources.tables import read_table

KEY = "request_id"
CHARGES_SCHEMA = f"{KEY} bigint, success boolean, pos int, charge string, error_message string"


def charges_source(windows: DataFrame, transport: Transport, base_url: str,
                   source_tz: str = "UTC") -> DataFrame:
    """One GET per window: ``request_id``, ``url``, ``status_code``, ``body``."""
    requests = charges_requests(windows, base_url, source_tz)
    calls = requests.select(KEY, F.lit("GET").alias("method"), "url",
                            F.lit(None).cast("string").alias("body"))
    replies = transport.exchange(calls, KEY).select(KEY, "status_code", "body")
    # A null status means no reply came, so there is no body either.
    return requests.join(replies, KEY, "inner").select(
        KEY, "url", "status_code",
        F.when(F.col("status_code").isNotNull(), F.col("body")).alias("body"))


def charges_fetch(windows: DataFrame, transport: Transport, base_url: str, target: str,
                  source_tz: str = "UTC") -> DataFrame:
    """Fetch every window, append the expanded rows to the charges table at
    ``target`` and return the table."""
    rows = charges_parse(charges_source(windows, transport, base_url, source_tz))
    rows.write.mode("append").parquet(target)
    return windows.sparkSession.read.schema(CHARGES_SCHEMA).parquet(target)


def charges_dedup(charges: DataFrame, windows: DataFrame) -> DataFrame:
    """Typed charges, each id once: from the earliest window, then the smallest request.

    Charges without an id are all kept; those of an unknown window come last.
    """
    placed = charges.join(windows.select(KEY, "window_start"), KEY, "left")
    alone = F.when(F.col("charge_id").isNull(), F.struct(KEY, "pos"))
    first = F.min(F.struct(F.col("window_start").isNull().alias("unknown"), "window_start", KEY, "pos",
                           *[c for c in charges.columns if c not in (KEY, "pos", "charge_id")]))
    return placed.groupBy("charge_id", alone.alias("alone")).agg(first.alias("first")).select(
        "charge_id", "first.*").select(*charges.columns)


def account_monthly_charges(charges: DataFrame) -> DataFrame:
    """Number and sum of charges per account, currency and calendar month."""
    return charges.groupBy("account_id", "currency", F.trunc("charged_at", "month").alias("month")).agg(
        F.count("*").alias("charge_count"), F.sum("amount").alias("total_amount"))


def _merged(spans: DataFrame, *within: str) -> DataFrame:
    """Spans that touch joined into one, for each value of the ``within`` columns."""
    by_start = Window.partitionBy(*within).orderBy("gap_start")
    apart = F.coalesce(F.lag("gap_end").over(by_start) != F.col("gap_start"), F.lit(True)).cast("int")
    return (spans.withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_start))
            .groupBy(*within, "span").agg(F.min("gap_start").alias("gap_start"), F.max("gap_end").alias("gap_end"))
            .drop("span"))


def charges_gaps(windows: DataFrame, replies: DataFrame) -> DataFrame:
    """Times that lie in requested windows but in none that was fetched completely.

    A full reply may have been cut off, so only one with fewer charges than asked for
    counts as complete. Every day is worked out alone; then gaps that touch midnight are
    joined, at most two a day.
    """
    code = F.col("status_code")
    shape = inspect_json(F.when(code.between(200, 299), F.col("body")))
    returned = replies.select(KEY, F.when(shape["kind"] == "array", F.size(shape["items"])).alias("returned"))
    complete = F.coalesce(F.col("returned") < F.col("max_rows"), F.lit(False))
    day = F.col("day").cast("timestamp_ntz")
    next_day = F.date_add("day", 1).cast("timestamp_ntz")
    daily = (windows.where("window_start < window_end").join(returned, KEY, "left")
             .select("window_start", "window_end", complete.cast("int").alias("complete"), F.explode(F.sequence(
                 F.to_date("window_start"),
                 F.to_date(F.col("window_end") - F.expr("interval '0.000001' second")))).alias("day"))
             .select("day", "complete", F.greatest("window_start", day).alias("start"),
                     F.least("window_end", next_day).alias("end")))
    marks = daily.select("day", "complete", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("mark")).groupBy("day", "mark.at").agg(
        F.sum(F.col("mark.step") * F.col("complete")).alias("complete"), F.sum("mark.step").alias("any"))
    by_time = Window.partitionBy("day").orderBy("at")
    open_spans = marks.select(
        "day", F.col("at").alias("gap_start"), F.lead("at").over(by_time).alias("gap_end"),
        F.sum("complete").over(by_time).alias("complete"), F.sum("any").over(by_time).alias("any")).where(
        "complete = 0 and any > 0")
    gaps = _merged(open_spans.select("day", "gap_start", "gap_end"), "day")
    at_midnight = (F.col("gap_start") == day) | (F.col("gap_end") == next_day)
    return _merged(gaps.where(at_midnight).drop("day")).unionByName(gaps.where(~at_midnight).drop("day"))


def recorded_charges_service(spark: SparkSession, tables_dir: str) -> RecordedService:
    """The charges service as recorded in the stored replies table."""
    return RecordedService(read_table(spark, tables_dir, "charge_replies"), KEY)


# Table-level jobs: (spark, tables_dir) -> DataFrame, with the run settings.

def charges_requests_job(spark: SparkSession, tables_dir: str,
                         settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The charges service URL of every requested window."""
    return charges_requests(read_table(spark, tables_dir, "charge_windows"),
                            settings.charges_base_url, settings.source_tz)


def charges_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored charges reply checked and expanded into rows."""
    return charges_parse(read_table(spark, tables_dir, "charge_replies"))


def charges_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed charges from the successful stored replies."""
    return charges_typed(charges_parse(read_table(spark, tables_dir, "charge_replies")))


def charges_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed charges from all successful replies, each charge once."""
    return charges_dedup(charges_typed_job(spark, tables_dir), read_table(spark, tables_dir, "charge_windows"))


def account_monthly_charges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each account was charged per month and currency, each charge once."""
    return account_monthly_charges(charges_dedup_job(spark, tables_dir))


def charges_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time ranges whose charges were requested but never fetched completely."""
    return charges_gaps(read_table(spark, tables_dir, "charge_windows"),
                        read_table(spark, tables_dir, "charge_replies"))


def charges_source_job(spark: SparkSession, tables_dir: str,
                       settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One call per requested window with its raw reply."""
    return charges_source(read_table(spark, tables_dir, "charge_windows"),
                          recorded_charges_service(spark, tables_dir),
                          settings.charges_base_url, settings.source_tz)


def charges_fetch_job(spark: SparkSession, tables_dir: str,
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every window fetched into a new charges table, read back."""
    return charges_fetch(read_table(spark, tables_dir, "charge_windows"),
                         recorded_charges_service(spark, tables_dir),
                         settings.charges_base_url, fresh_work_dir(spark, "charges"),
                         settings.source_tz)
