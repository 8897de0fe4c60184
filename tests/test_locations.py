import json
import os
import tempfile
from datetime import datetime

import pytest

from fleetlens.operators.filters import recent_filter, with_epoch_millis
from fleetlens.operators.locations import location_json, location_split, relative_position
from fleetlens.plans import locations as loc
from fleetlens.plans import expected_sql
from fleetlens.sinks.inbox import read_inbox
from fleetlens.sources.locations import LOCATION_SCHEMA
from fleetlens.streaming.locations import location_stream, location_stream_job
from tests.compare import assert_same_rows

JOBS = [
    ("recent_locations", loc.recent_locations_job, ()),
    ("location_epoch_millis", loc.location_epoch_millis_job, ()),
    ("location_split", loc.location_split_job, ()),
    ("relative_position", loc.relative_position_job, ()),
    ("location_json", loc.location_json_job, ("data_file",)),
    ("inbox_envelope", loc.inbox_envelope_job, ("data_file",)),
    ("location_ingest", loc.location_ingest_job, ("data_file",)),
    ("location_ingest_split", loc.location_ingest_split_job, ("data_file",)),
    ("location_ingest_relative", loc.location_ingest_relative_job, ("data_file",)),
]


def _reports(spark, rows):
    full = [(i, d, None, None, None, 0.0, None, ts, ts) for i, (d, ts) in enumerate(rows)]
    return spark.createDataFrame(full, LOCATION_SCHEMA)


SPLIT_CASES = [
    ("1 Main St, Austin, TX", ("Austin", "TX", None), ("Austin", None, None)),
    ("2 Oak Ave, Boston , MA, 02108", ("Boston", "MA", "02108"), ("Boston", None, None)),
    ("3 Elm St, Boise, ID,", ("Boise", "ID", ""), ("Boise", None, None)),
    ("I-80, 3.5 mi NW Reno, Washoe, NV, 89501", ("3.5 mi NW Reno", "NV", "89501"), ("Reno", 3.5, "NW")),
    ("I-15, 12 mi S Salt Lake City, Salt Lake, UT, 84101", ("12 mi S Salt Lake City", "UT", "84101"),
     ("Salt Lake City", 12.0, "S")),
    ("IL-31, Lake in the Hills, McHenry, IL, 60156", ("Lake in the Hills", "IL", "60156"),
     ("Lake in the Hills", None, None)),
    ("US-2, , Hill, MT, 59501", ("", "MT", "59501"), ("", None, None)),
    ("I-5, \t4 km E  Varn  , X, OR, 1", ("4 km E  Varn", "OR", "1"), ("Varn", 4.0, "E")),
    ("Depot, TX", (None, None, None), (None, None, None)),
    ("a,b,c,d,e,f", (None, None, None), (None, None, None)),
    (None, (None, None, None), (None, None, None)),
    ("", (None, None, None), (None, None, None)),
]


def test_split_and_relative_cases(spark):
    ts = datetime(2025, 5, 9)
    df = _reports(spark, [(d, ts) for d, _, _ in SPLIT_CASES])
    split = {r.report_id: r for r in location_split(df).collect()}
    rel = {r.report_id: r for r in relative_position(location_split(df)).collect()}
    for i, (_, (city, state, zip_), (rcity, dist, direction)) in enumerate(SPLIT_CASES):
        assert (split[i].city, split[i].state, split[i].zip) == (city, state, zip_), i
        assert rel[i].city == (rcity if dist is not None else city), i
        assert rel[i].distance == (dist if dist is not None else 0.0), i
        assert rel[i].direction == direction, i


def test_recency_boundaries(spark):
    as_of = datetime(2025, 5, 9, 12, 0, 0)
    times = [datetime(2025, 5, 9, 11, 52, 30), datetime(2025, 5, 9, 11, 52, 30, 500),
             datetime(2025, 5, 9, 11, 52, 30, 600), datetime(2025, 5, 9, 13, 0, 0),
             datetime(2025, 5, 9, 11, 52, 30, 1500), datetime(2025, 5, 9, 11, 52, 30, 1499)]
    df = _reports(spark, [("x", t) for t in times])
    kept = sorted(r.report_id for r in recent_filter(df, "location_ts", as_of).collect())
    assert kept == [2, 3, 4, 5]
    millis = [r.epoch_ms for r in with_epoch_millis(df, "location_ts").orderBy("report_id").collect()]
    base = 1746791550000
    assert millis == [base, base, base + 1, base + 4050000, base + 2, base + 1]


def test_json_body_keeps_nulls_and_text(spark):
    # Made-up report text with quotes, control characters and non-Latin letters.
    desc = 'Québec "Nord"\\ \n\t \U0001F69A'
    df = _reports(spark, [(desc, datetime(2025, 5, 9, 1, 2, 3, 4))])
    body = json.loads(location_json(df).first().data_file)
    assert list(body) == ["LocDesc", "LocDescCity", "LocDescState", "LocDescZip",
                          "LocDescDistance", "LocDescDirection", "locationDateTime"]
    assert body["LocDesc"] == desc and body["LocDescCity"] is None
    assert body["locationDateTime"] == "2025-05-09T01:02:03.000004"
    nulls = spark.createDataFrame([(1, None, None, None, None, None, None, datetime(2025, 1, 1),
                                    datetime(2025, 1, 1))], LOCATION_SCHEMA)
    assert json.loads(location_json(nulls).first().data_file)["LocDescDistance"] == 0.0


def test_recency_bound_reaches_scan(spark, sf001):
    plan = loc.recent_locations_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(location_ts," in plan


def test_stream_resumes_without_loss_or_repeat(spark, sf001):
    reports = spark.read.parquet(os.path.join(sf001, "locations.parquet"))
    ordered = reports.orderBy("received_at", "report_id").collect()
    half = len(ordered) // 2
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, inbox, ckpt = f"{work}/landing", f"{work}/inbox", f"{work}/ckpt"
    as_of = datetime(2025, 5, 10)

    def run():
        location_stream(spark, landing, inbox, ckpt, as_of, 48.0,
                        max_files_per_trigger=1).awaitTermination()

    spark.createDataFrame(ordered[:half], reports.schema).coalesce(1) \
        .write.mode("append").parquet(landing)
    run()
    first = read_inbox(spark, inbox).count()
    run()  # restart with nothing new adds nothing
    assert read_inbox(spark, inbox).count() == first
    spark.createDataFrame(ordered[half:], reports.schema).coalesce(2) \
        .write.mode("append").parquet(landing)
    run()
    batch = loc.location_ingest(reports, as_of, 48.0)
    assert_same_rows([tuple(r) for r in read_inbox(spark, inbox).collect()],
                     [tuple(r) for r in batch.collect()], ("data_file",), batch.columns)


def test_recency_against_the_query_clock(spark):
    from datetime import timedelta, timezone
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    df = _reports(spark, [("old", now - timedelta(days=2)), ("recent", now - timedelta(minutes=1)),
                          ("future", now + timedelta(days=3))])
    kept = sorted(r.loc_desc for r in recent_filter(df, "location_ts", None, 0.125).collect())
    assert kept == ["future", "recent"]


def test_recency_on_zone_aware_times(spark, sf001):
    from pyspark.sql import functions as F
    reports = spark.read.parquet(os.path.join(sf001, "locations.parquet"))
    aware = reports.withColumn("location_ts", F.col("location_ts").cast("timestamp"))
    as_of = datetime(2025, 5, 10)
    wall = sorted(r.report_id for r in recent_filter(reports, "location_ts", as_of, 48.0).collect())
    zoned = sorted(r.report_id for r in recent_filter(aware, "location_ts", as_of, 48.0).collect())
    assert wall == zoned and wall
