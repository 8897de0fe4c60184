"""Fetches every charge of the requested windows, though one reply holds only so many.

The service returns the charges of a time range in order and cuts them off after the limit.
A full reply is therefore complete only up to its last charge. What is left of its range is
asked for again in pieces, as many as the charges seen so far let expect, so all pieces of
all ranges are fetched at once and a few rounds are enough.

Every round stores its replies and its charges before the next one begins. Times that were
asked for and never fetched stay on record in the table of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import epoch_micros
from fleetlens.operators.charges import charges_parse, charges_typed
from fleetlens.plans.charges import KEY, charges_source
from fleetlens.session import cut_lineage
from fleetlens.sources.http import Transport
from fleetlens.sources.tables import read_if_present

CHARGE_COLUMNS = ("charge_id", "charged_at", "account_id", "amount", "currency", "memo")
CHARGE_TYPES = ("charge_id bigint, charged_at timestamp_ntz, account_id bigint, amount decimal(38,10), "
                "currency string, memo string")
CALL_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, fetched_to timestamp_ntz, returned bigint, success boolean"
DAY = 24 * 3600 * 1_000_000
#: How full a planned reply should be, and into how many pieces one range may be cut at once.
FILL, MOST_PIECES = 0.7, 200


def _at(micros: Column) -> Column:
    """The wall-clock time ``micros`` after 1970."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def requested_times(windows: DataFrame) -> DataFrame:
    """The times in any window, each once: ranges (start, end) in microseconds, a day at most."""
    start, end = epoch_micros(F.col("window_start")), epoch_micros(F.col("window_end"))
    daily = windows.select(start.alias("from"), end.alias("to")).where(F.col("from") < F.col("to")).select(
        "from", "to", F.explode(F.sequence(F.floor(F.col("from") / DAY), F.floor((F.col("to") - 1) / DAY))).alias("day")).select(
        "day", F.greatest("from", F.col("day") * DAY).alias("start"), F.least("to", (F.col("day") + 1) * DAY).alias("end"))
    by_start = Window.partitionBy("day").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (daily.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("apart").over(by_start))
            .groupBy("day", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).select("start", "end"))


def cut_ranges(ranges: DataFrame) -> DataFrame:
    """Each range (start, end, pieces) cut into that many equal parts that leave out nothing."""
    pieces = F.greatest(F.lit(1), F.least("pieces", F.lit(MOST_PIECES), F.col("end") - F.col("start")))
    part = ranges.withColumn("pieces", pieces).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    length = "(end - start)"
    return part.select(F.expr(f"start + {length} div pieces * i + least(i, {length} % pieces)").alias("start"),
                       F.expr(f"start + {length} div pieces * (i + 1) + least(i + 1, {length} % pieces)").alias("end"))


def _left_over(calls: DataFrame, limit: int) -> DataFrame:
    """What successful calls have not fetched yet, as the next ranges and limits."""
    cut = calls.where("success and reached < end")
    # More charges share one microsecond than a reply holds: that one takes a higher limit.
    stuck = cut.where("reached = start")
    single = stuck.select("start", (F.col("start") + 1).alias("end"), (F.col("max_rows") * 10).alias("max_rows"))
    beyond = stuck.where("end > start + 1").select((F.col("start") + 1).alias("start"), "end", F.lit(1).cast("long").alias("pieces"))
    expected = F.col("returned") * (F.col("end") - F.col("reached")) / (F.col("reached") - F.col("start"))
    others = cut.where("reached > start").select(F.col("reached").alias("start"), "end",
                                                 F.ceil(expected / (limit * FILL)).alias("pieces"))
    return single.union(cut_ranges(beyond.union(others)).withColumn("max_rows", F.lit(limit)))


def fetch_all_charges(windows: DataFrame, transport: Transport, base_url: str, target: str, limit: int = 100) -> DataFrame:
    """Every charge in any of ``windows`` (start included, end not), once; stored at ``target``.

    No call asks for more than ``limit`` charges, unless a single microsecond holds more. A
    failed call is recorded and not repeated here; ``unfetched_times`` has its range.
    """
    spark = windows.sparkSession
    ranges, number = requested_times(windows).withColumn("max_rows", F.lit(limit)), 0
    while True:
        # Stored, so that the calls keep their ids.
        asked = cut_lineage(ranges.withColumn(KEY, F.monotonically_increasing_id()))
        if asked.isEmpty():
            break
        requests = asked.select(KEY, _at(F.col("start")).alias("window_start"), _at(F.col("end")).alias("window_end"), "max_rows")
        charges_parse(charges_source(requests, transport, base_url)).write.parquet(f"{target}/replies/round={number}")
        parsed = spark.read.parquet(f"{target}/replies/round={number}")
        charges = charges_typed(parsed, amount="decimal(38,10)")
        got = parsed.groupBy(KEY).agg(F.bool_and("success").alias("success"), F.count("pos").alias("returned"))
        last = charges.groupBy(KEY).agg(F.max(epoch_micros(F.col("charged_at"))).alias("last"))
        reached = F.when(~F.col("success"), F.col("start")).when(F.col("returned") < F.col("max_rows"), F.col("end")).otherwise(F.col("last"))
        calls = cut_lineage(asked.join(got, KEY).join(last, KEY, "left").withColumn("reached", reached))
        # Charges at a cut-off reply's last time come again, with all others of that time.
        whole = charges.join(calls.select(KEY, "reached"), KEY).where(epoch_micros(F.col("charged_at")) < F.col("reached"))
        whole.select(*CHARGE_COLUMNS).hint("rebalance").write.parquet(f"{target}/charges/round={number}")
        calls.select(_at(F.col("start")).alias("window_start"), _at(F.col("end")).alias("window_end"),
                     _at(F.col("reached")).alias("fetched_to"), "returned", "success").write.parquet(f"{target}/calls/round={number}")
        ranges, number = _left_over(calls, limit), number + 1
    return read_if_present(spark, f"{target}/charges", CHARGE_TYPES).select(*CHARGE_COLUMNS)


def unfetched_times(spark: SparkSession, target: str) -> DataFrame:
    """Ranges whose calls failed: windows for another ``fetch_all_charges``."""
    return read_if_present(spark, f"{target}/calls", CALL_SCHEMA).where("not success").select("window_start", "window_end")
