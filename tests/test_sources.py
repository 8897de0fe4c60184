import os
import tempfile
from datetime import datetime

import pytest

from fleetlens.plans.charges import charges_fetch_job
from fleetlens.plans.locations import location_ingest_job
from fleetlens.plans.repairs import repair_order_export_job
from fleetlens.sinks.inbox import INBOX_SCHEMA, append_inbox, read_inbox
from fleetlens.sources.locations import (
    LOCATION_SCHEMA, land_location_reports, read_landed_reports, read_location_reports, read_rejected_lines,
    write_location_reports_json,
)
from fleetlens.sources.tables import read_table, scan_table
from fleetlens.streaming.charges import charges_fetch_stream_job
from fleetlens.streaming.locations import location_stream_job
from fleetlens.streaming.repairs import repair_order_stream_job


def test_location_reports_round_trip_exactly(spark):
    # Made-up reports with awkward text and times.
    rows = [
        (1, "I-80,\t3.5 mi NW Reno ,\u00a0NV, 89501", "Reno", None, "", 3.5, "NW",
         datetime(2025, 5, 9, 1, 2, 3, 4), datetime(2025, 5, 9, 1, 2, 4)),
        (2, None, None, None, None, None, None, datetime(2025, 5, 9), datetime(2025, 5, 9)),
        (2, None, None, None, None, None, None, datetime(2025, 5, 9), datetime(2025, 5, 9)),
        (3, 'quote " back\\slash \U0001F69A\nnew line', "\u3000", "x", "00000", -0.0, "",
         datetime(1999, 12, 31, 23, 59, 59, 999999), datetime(2000, 1, 1)),
    ]
    df = spark.createDataFrame(rows, LOCATION_SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landed")
    write_location_reports_json(df, folder, rows_per_file=1)
    assert len([f for f in os.listdir(folder) if f.endswith(".json")]) >= 2
    back = read_location_reports(spark, folder, "json")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_inbox_appends_never_replace(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "inbox")
    messages = spark.createDataFrame([tuple(f"v{i}" for i in range(7))], INBOX_SCHEMA)
    append_inbox(messages, folder)
    append_inbox(messages, folder)
    assert read_inbox(spark, folder).count() == 2


def test_scan_keeps_declared_schema(spark, sf001):
    table = scan_table(spark, sf001, "plc_readings")
    assert [f.simpleString() for f in table.schema.fields] == [
        "device_id:bigint", "ts:timestamp_ntz", "temperature:double", "pressure:double"]
    assert read_table(spark, sf001, "plc_readings", ["device_id"]).columns == ["device_id"]


def test_work_folders_live_under_the_checkpoint_setting(spark):
    from fleetlens.session import checkpoint_root, fresh_work_dir
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = fresh_work_dir(spark, "inbox"), fresh_work_dir(spark, "inbox")
    assert first != second and first.startswith(root + "/inbox-")


@pytest.mark.parametrize("job,batch", [
    (location_stream_job, location_ingest_job), (repair_order_stream_job, repair_order_export_job),
    (charges_fetch_stream_job, charges_fetch_job)])
def test_streams_read_tables_stored_as_folders(spark, sf0001, job, batch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("locations", "inspections", "post_replies", "charge_windows", "charge_replies"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    streamed = sorted(map(str, job(spark, folder).collect()))
    assert streamed and streamed == sorted(map(str, batch(spark, sf0001).collect()))


def test_broken_lines_are_kept_apart(spark, tmp_path):
    # Made-up lines; the first three are good.
    good = ['{"report_id":1}', ' {"report_id":2,"distance":1.5,"unknown":[1]} ', '{"report_id":3,"location_ts":"2025-04-01T00:00:00"}']
    broken = ['{"report_id":4', '{"report_id":5} {"report_id":6}', '{"report_id":7},{"report_id":8}', '[{"report_id":9}]', "7", "null",
              "", '{"report_id":"x"}', '{"report_id":10,"distance":"far"}', '{"report_id":11} end', '{"report_id":12,"location_ts":"soon"}']
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "lines.json").write_text("\n".join(good + broken + broken[:1]) + "\n")
    for _ in range(2):
        land_location_reports(spark, str(tmp_path / "landed"), str(tmp_path / "tables"))
    reports = read_landed_reports(spark, str(tmp_path / "tables"))
    assert sorted(r.report_id for r in reports.collect()) == [1, 1, 2, 2, 3, 3]
    rejects = read_rejected_lines(spark, str(tmp_path / "tables"))
    assert sorted(r.line for r in rejects.collect()) == sorted(2 * (broken + broken[:1]))
    assert read_location_reports(spark, str(tmp_path / "landed")).count() == 3
