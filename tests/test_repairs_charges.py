import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.charges import charges_parse, charges_requests, charges_typed
from fleetlens.operators.repairs import inspection_cleanup, post_outcomes, repair_order_payload
from fleetlens.plans import charges as ch
from fleetlens.plans import expected_sql
from fleetlens.plans import repairs as rp
from fleetlens.sources.http import HttpTransport, RecordedService
from fleetlens.sources.schemas import INSPECTION_SCHEMA
from fleetlens.streaming.charges import charges_fetch_stream_job
from fleetlens.streaming.repairs import read_outcomes, repair_order_stream, repair_order_stream_job

JOBS = [
    ("inspection_cleanup", rp.inspection_cleanup_job, ()),
    ("repair_order_payload", rp.repair_order_payload_job, ("payload",)),
    ("post_outcomes", rp.post_outcomes_job, ()),
    ("repair_order_post", rp.repair_order_post_job, ()),
    ("repair_order_export", rp.repair_order_export_job, ("payload",)),
    ("charges_requests", ch.charges_requests_job, ()),
    ("charges_source", ch.charges_source_job, ()),
    ("charges_parse", ch.charges_parse_job, ("charge",)),
    ("charges_typed", ch.charges_typed_job, ()),
    ("charges_fetch", ch.charges_fetch_job, ("charge",)),
]


def _inspection(spark, **over):
    row = dict(inspection_item_id=10, inspection_id=1, part_id=5, repair_order_number="RO-1",
               mechanic_name="  ", shop_name="Shop A", shop_address1=None, shop_address2="Unit 2",
               shop_city="Laval", shop_state="QC", shop_country="CA", shop_zip="H7A 0A1",
               comment=None, driver="Driver 7", ts=datetime(2024, 1, 30, 8, 0, 0))
    row.update(over)
    return spark.createDataFrame([tuple(row.values())], INSPECTION_SCHEMA)


def test_payload_golden(spark):
    df = repair_order_payload(_inspection(spark), datetime(2024, 1, 31), "Default Co")
    doc = json.loads(df.first().payload)
    assert list(doc) == ["reparationNo", "mechanicName", "mechanicCompany", "mechanicDateUtc",
                         "mechanicAddress", "mechanicComment", "fleetRepName", "fleetRepDateUtc",
                         "fleetRepAddress", "repairedInspectionItemIdList"]
    assert doc == {
        "reparationNo": "RO-1", "mechanicName": "Default Co", "mechanicCompany": "Shop A",
        "mechanicDateUtc": "2024-01-31T00:00:00.000000Z",
        "mechanicAddress": {"name": "", "street": ", Unit 2", "city": "Laval", "district": "QC",
                            "country": "CA", "postalCode": "H7A 0A1"},
        "mechanicComment": None, "fleetRepName": "Driver 7",
        "fleetRepDateUtc": "2024-01-30T08:00:00.000000Z",
        "fleetRepAddress": {"name": "", "street": "", "city": "", "district": "", "country": "",
                            "postalCode": ""},
        "repairedInspectionItemIdList": [10]}


@pytest.mark.parametrize("line1,line2,street", [
    (None, "Unit 2", ", Unit 2"), (None, None, ""), ("1 Main", " ", "1 Main"),
    ("1 Main ", "\t", "1 Main "), (" 1 Main", " B ", " 1 Main,  B "),
])
def test_street_rules(spark, line1, line2, street):
    df = inspection_cleanup(_inspection(spark, shop_address1=line1, shop_address2=line2,
                                        mechanic_name="\t", shop_name=" "), "Default Co")
    row = df.first()
    assert (row.street, row.mechanic_name, row.shop_name) == (street, "Default Co", "Default Co")


REPLIES = [
    (1, 200, '[{"id":1},{"id":2}]'), (2, 200, "[]"), (3, 201, '{"id":1}'),
    (4, 200, '{"message":"rejected"}'), (5, 200, '{"message":null}'), (6, 200, "not json"),
    (7, 200, ""), (8, 500, '{"id":1}'), (9, None, None), (10, 202, ' {"Message":"x"} '),
    (11, 200, '{"a":{"message":1}}'), (12, 200, '{"a":1} trailing'), (13, 200, "{'message':1}"),
    (14, 200, '[{"id":1},{"id":'), (15, 299, ' [1, "two", null] '), (16, 200, None),
]


def test_reply_classification(spark):
    df = spark.createDataFrame(REPLIES, "inspection_item_id bigint, status_code int, body string")
    got = {r.inspection_item_id: (r.outcome, r.success, r.error_message is None)
           for r in post_outcomes(df).collect()}
    expected = {1: "unreadable_reply", 2: "unreadable_reply", 3: "success", 4: "api_error",
                5: "api_error", 6: "unreadable_reply", 7: "unreadable_reply",
                8: "transport_error", 9: "transport_error", 10: "success", 11: "success",
                12: "unreadable_reply", 13: "unreadable_reply", 14: "unreadable_reply",
                15: "unreadable_reply", 16: "unreadable_reply"}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(ok == (out == "success") and (err == ok) for out, ok, err in got.values())


def test_charges_parse_cases(spark):
    df = spark.createDataFrame(REPLIES, "request_id bigint, status_code int, body string")
    rows = [(r.request_id, r.success, r.pos, r.charge, r.error_message is None)
            for r in charges_parse(df).collect()]
    by_id = {}
    for rid, ok, pos, charge, no_err in rows:
        by_id.setdefault(rid, []).append((ok, pos, charge, no_err))
    assert sorted(by_id[1]) == [(True, 0, '{"id":1}', True), (True, 1, '{"id":2}', True)]
    assert by_id[2] == [(True, None, None, True)]
    assert sorted(by_id[15]) == [(True, 0, "1", True), (True, 1, '"two"', True), (True, 2, "null", True)]
    for rid in (3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16):
        assert by_id[rid] == [(False, None, None, False)], rid


def test_charges_typed_fields(spark):
    # Made-up charge elements: one complete, one with bad and missing fields.
    body = json.dumps([
        {"id": 9, "chargedAt": "2025-05-02T12:28:00.097397Z", "accountId": 60, "amount": 10.5,
         "currency": "EUR", "memo": "péage"},
        {"id": "x", "chargedAt": "yesterday", "amount": None, "memo": 5},
        7,
    ])
    df = spark.createDataFrame([(1, 200, body)], "request_id bigint, status_code int, body string")
    rows = sorted(charges_typed(charges_parse(df)).collect(), key=lambda r: r.pos)
    assert len(rows) == 2
    first, second = rows
    assert (first.charge_id, first.charged_at, first.account_id, str(first.amount),
            first.currency, first.memo) == (9, datetime(2025, 5, 2, 12, 28, 0, 97397), 60,
                                            "10.50", "EUR", "péage")
    assert (second.charge_id, second.charged_at, second.account_id, second.amount,
            second.currency, second.memo) == (None, None, None, None, None, "5")


def test_request_urls(spark):
    windows = spark.createDataFrame(
        [(1, datetime(2024, 1, 24), datetime(2024, 1, 31), 100)],
        "request_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, max_rows int")
    expected = ("https://api.example.com/charges/?dtstart=2024-01-24T00:00:00.000000Z"
                "&dtend=2024-01-31T00:00:00.000000Z&limit=100")
    for base in ("https://api.example.com", "https://api.example.com/"):
        assert charges_requests(windows, base).first().url == expected


class FakeService:
    """Made-up stand-in for the remote service: records every call in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, method, url, headers, body):
        assert headers["Authorization"] == "Bearer secret-token-for-test"
        assert headers["Accept"] == "application/json"
        key = json.loads(body)["repairedInspectionItemIdList"][0]
        with open(os.path.join(self.folder, f"{key}-{os.urandom(4).hex()}"), "w") as f:
            f.write(method)
        if key % 3 == 0:
            raise ConnectionError("made-up network failure")
        return 200, '{"id": %d}' % key


@pytest.mark.parametrize("concurrency", [1, 4])
def test_http_transport_sends_once_and_hides_token(spark, concurrency):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = os.path.join(work, "calls")
    os.makedirs(calls)
    items = spark.createDataFrame(
        [tuple(_inspection(spark, inspection_item_id=i).first()) for i in range(1, 31)],
        INSPECTION_SCHEMA)
    # The bearer token is made up for the test.
    transport = HttpTransport("secret-token-for-test", f"{work}/journal", partitions=3,
                              send=FakeService(calls), concurrency=concurrency)
    out = rp.repair_order_export(items, transport, f"{work}/responses",
                                 datetime(2025, 5, 12), "Default Co")
    rows = {r.inspection_item_id: r.outcome for r in out.collect()}
    assert len(rows) == 30
    assert all((v == "transport_error") == (k % 3 == 0) for k, v in rows.items())
    assert len(os.listdir(calls)) == 30
    assert "secret-token-for-test" not in repr(transport)
    # A second run finds every reply recorded and sends nothing.
    again = rp.repair_order_export(items, transport, f"{work}/responses",
                                   datetime(2025, 5, 12), "Default Co")
    assert again.count() == 30 and len(os.listdir(calls)) == 30
    # On request, the ten calls that got no reply are made again; each item keeps one row.
    documents = rp.repair_order_documents(items, None, "Default Co")
    replies = rp.repair_order_post(documents, transport, f"{work}/responses", resend_unanswered=True)
    assert replies.count() == 30 and len(os.listdir(calls)) == 40
    # Items already answered keep the document that was sent, whatever a later run builds.
    later = rp.repair_order_export(items, transport, f"{work}/responses", None, "Default Co")
    sent = {r.inspection_item_id: r.payload for r in later.collect()}
    assert '"mechanicDateUtc":"2025-05-12T00:00:00.000000Z"' in sent[1]


def test_journal_prevents_resend_on_task_retry(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = os.path.join(work, "calls")
    os.makedirs(calls)
    items = spark.createDataFrame(
        [tuple(_inspection(spark, inspection_item_id=i).first()) for i in range(1, 11)],
        INSPECTION_SCHEMA)
    docs = rp.repair_order_documents(items, datetime(2025, 5, 12), "Default Co")
    requests = docs.selectExpr("inspection_item_id", "'POST' AS method", "'u' AS url",
                               "payload AS body")
    # The bearer token is made up for the test.
    transport = HttpTransport("secret-token-for-test", f"{work}/journal", partitions=2,
                              send=FakeService(calls))
    # Evaluating the same exchange twice stands in for a retried task: the second
    # evaluation reads the journal and calls nobody.
    first = transport.exchange(requests, "inspection_item_id", "one-run").collect()
    second = transport.exchange(requests, "inspection_item_id", "one-run").collect()
    assert len(os.listdir(calls)) == 10
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    # Another exchange has a journal of its own and does call the service.
    transport.exchange(requests, "inspection_item_id").collect()
    assert len(os.listdir(calls)) == 20


def test_repair_stream_resumes(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inspections = spark.read.parquet(os.path.join(sf001, "inspections.parquet"))
    rows = inspections.orderBy("inspection_item_id").collect()
    service = RecordedService(spark.read.parquet(os.path.join(sf001, "post_replies.parquet")),
                              "inspection_item_id")

    def run():
        repair_order_stream(spark, f"{work}/landing", service, f"{work}/responses",
                            f"{work}/outcomes", f"{work}/ckpt", datetime(2025, 5, 12),
                            "Default Co").awaitTermination()

    half = len(rows) // 2
    spark.createDataFrame(rows[:half], inspections.schema).write.mode("append").parquet(f"{work}/landing")
    run()
    assert read_outcomes(spark, f"{work}/outcomes").count() == half
    spark.createDataFrame(rows[half:], inspections.schema).write.mode("append").parquet(f"{work}/landing")
    run()
    run()
    out = read_outcomes(spark, f"{work}/outcomes")
    assert out.count() == len(rows)
    assert out.select("inspection_item_id").distinct().count() == len(rows)
    responses = spark.read.parquet(f"{work}/responses")
    assert responses.count() == len(rows)


def test_replayed_batch_is_stored_once(spark):
    from fleetlens.streaming._batches import BatchTable
    table = BatchTable(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out", "k bigint, v string")
    assert table.read(spark).count() == 0
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    table.write(first, 0)
    table.write(first, 0)          # replay of a committed batch
    table.write(spark.createDataFrame([(3, "c")], "k bigint, v string"), 1)
    rows = sorted(tuple(r) for r in table.read(spark).collect())
    assert rows == [(1, "a"), (2, "b"), (3, "c")]
    # An attempt that wrote rows but never committed is not read.
    first.write.parquet(f"{table.target}/part=batch-2/attempt=unfinished")
    assert table.read(spark).count() == 3


@pytest.mark.parametrize("cumulative", [False, True])
def test_many_batches_are_read_from_few_files(spark, cumulative):
    from fleetlens.streaming._batches import BatchTable

    def largest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = BatchTable(f"{folder}/out", "k bigint, v bigint", largest if cumulative else None, cumulative, merged_batches=5)
    for batch in range(23):
        table.write(spark.createDataFrame([(batch % 3, batch)], "k bigint, v bigint").coalesce(1), batch)
    rows = table.read(spark)
    assert sorted(tuple(r) for r in rows.collect()) == ([(0, 21), (1, 22), (2, 20)] if cumulative else sorted((b % 3, b) for b in range(23)))
    # Three batches since the last merge, and the merges: one file each.
    assert len(rows.inputFiles()) == (3 + 1 if cumulative else 3 + 4)


class FakeChargesService:
    """Made-up charges service: answers by window id, fails for odd ids."""

    def __call__(self, method, url, headers, body):
        assert method == "GET" and body is None
        assert headers == {"Authorization": "Bearer made-up-token", "Accept": "application/json"}
        window = int(url.split("limit=")[1])
        if window % 2:
            raise TimeoutError("made-up timeout")
        return 200, json.dumps([{"id": window, "amount": 1.5}])


def test_charges_source_over_http(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    windows = spark.createDataFrame(
        [(i, datetime(2025, 4, 1), datetime(2025, 4, 2), i) for i in range(1, 7)],
        "request_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, max_rows int")
    # The bearer token is made up for the test.
    transport = HttpTransport("made-up-token", f"{work}/journal", partitions=2,
                              send=FakeChargesService())
    replies = {r.request_id: r for r in ch.charges_source(windows, transport,
                                                           "https://api.example.com").collect()}
    assert sorted(replies) == [1, 2, 3, 4, 5, 6]
    assert all((r.status_code is None) == (k % 2 == 1) for k, r in replies.items())
    assert all(r.body is None for k, r in replies.items() if k % 2)
    rows = charges_parse(ch.charges_source(windows, transport, "https://api.example.com")).collect()
    assert sorted((r.request_id, r.success) for r in rows) == [
        (1, False), (2, True), (3, False), (4, True), (5, False), (6, True)]
    for r in rows:
        assert "made-up-token" not in " ".join(str(v) for v in r)
