"""Request/reply exchange with a remote service, as a DataFrame operation.

A request table has ``request_key``, ``method``, ``url`` and ``body``; exchanging
it yields one reply row per request: the key, ``status_code`` (null when no reply
came), the reply ``body`` and the ``document`` that was sent.

:class:`HttpTransport` sends the requests from the executors. Each task keeps a
send log on shared storage, with a line before each call and one after it; a retried
attempt of the same task reads the log first and sends no request again. :class:`RecordedService` does the same work, but the replies
come from a table of recorded ones instead of the network.

The bearer token lives inside the transport object that Spark ships with the
task; it never appears in a column, a plan string or a log line.
"""

from __future__ import annotations

import http.client
import json
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage, fresh_work_dir
from fleetlens.sources.tables import read_if_present

REPLY_FIELDS = "status_code int, body string, document string"

#: So many requests of a task are answered before their replies are handed on.
REPLIES_HELD = 200

SendFn = Callable[[str, str, dict, "str | None"], "tuple[int | None, str | None]"]


def read_replies(spark: SparkSession, path: str, key: str, key_type: str = "bigint") -> DataFrame:
    """The reply table stored at ``path``, one row per key; empty before its first reply.

    A key that got no reply at first and one later has the later one.
    """
    stored = read_if_present(spark, path, f"`{key}` {key_type}, {REPLY_FIELDS}")
    reply = F.max_by(F.struct("status_code", "body", "document"), F.col("status_code").isNotNull())
    return stored.groupBy(key).agg(reply.alias("reply")).select(key, "reply.*")


def run_name(replies: str) -> str:
    """The name of all work that fills one reply table, whenever it is started."""
    return f"run-{uuid.uuid5(uuid.NAMESPACE_URL, replies).hex}"


class Transport:
    """Turns a request table into a reply table."""

    def exchange(self, requests: DataFrame, key: str, run: str | None = None,
                 resend_unanswered: bool = False) -> DataFrame:
        """``run`` names work that may be started again and should then go on where it
        stopped; without it every exchange starts afresh. Requests of that run which got no
        reply are only sent again with ``resend_unanswered``."""
        raise NotImplementedError


def pooled_http_send(timeout: float) -> SendFn:
    """A send function that keeps one connection per host open and reuses it for
    the following requests of the same task."""
    connections: dict = {}

    def send(method, url, headers, body):
        parts = urlsplit(url)
        where = (parts.scheme, parts.netloc)
        conn = connections.get(where)
        if conn is None:
            factory = http.client.HTTPSConnection if parts.scheme == "https" \
                else http.client.HTTPConnection
            conn = connections[where] = factory(parts.netloc, timeout=timeout)
        path = parts.path or "/"
        if parts.query:
            path += "?" + parts.query
        data = body.encode("utf-8") if body is not None else None
        try:
            conn.request(method, path, body=data, headers=headers)
            reply = conn.getresponse()
            return reply.status, reply.read().decode("utf-8", "replace")
        except Exception:
            conn.close()
            connections.pop(where, None)
            raise
    return send


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark itself would give it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    uri = target.getFileSystem(conf).makeQualified(target).toString()
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri


def read_send_log(spark: SparkSession, log: str, key: str, key_type: str = "bigint") -> DataFrame:
    """The calls noted in the send log at ``log``, one row per key.

    ``state`` is ``answered`` if a reply is known and ``unknown`` if a call began and nothing
    came back, so that the service may or may not have received it. ``call`` names the
    exchange that sent the request.
    """
    lines = read_if_present(spark, log, f"k {key_type}, {REPLY_FIELDS}, call string", "json").where("k is not null")
    answered = F.col("status_code").isNotNull()
    entry = F.max_by(F.struct("status_code", "body", "document", "call"), F.struct(answered, F.col("body").isNotNull()))
    return lines.groupBy(F.col("k").alias(key)).agg(entry.alias("entry")).select(
        key, F.when(F.col("entry.status_code").isNotNull(), "answered").otherwise("unknown").alias("state"), "entry.*")


class _SendLog:
    """The calls of one task, kept as JSON lines on shared storage.

    A line is written before each call and another one with its reply. Both get a file of
    their own, which exists in full before the work goes on; ``merge`` then puts the lines
    of many calls into one file.
    """

    def __init__(self, root: str, partition: int):
        from pyarrow import fs as pafs
        self._fs, base = pafs.FileSystem.from_uri(root)
        self._dir = f"{base.rstrip('/')}/part={partition:05d}"
        self._fs.create_dir(self._dir, recursive=True)
        self._own = []
        # Where an earlier attempt left each call; bodies are read when their turn comes.
        self._files = {}
        for info in self._fs.get_file_info(pafs.FileSelector(self._dir)):
            for k in self._read(info.path):
                self._files.setdefault(k, set()).add(info.path)

    def _read(self, path: str) -> dict:
        found = {}
        with self._fs.open_input_stream(path) as stream:
            for line in stream.read().decode("utf-8", "replace").splitlines():
                try:
                    entry = json.loads(line)
                except ValueError:  # cut off: what it announced never happened
                    continue
                known = entry.get("status_code"), entry.get("body"), entry["document"]
                if known[0] is not None or entry["k"] not in found:
                    found[entry["k"]] = known
        return found

    def known(self, keys: list) -> dict:
        """What earlier attempts noted of ``keys``: replies, or no status where none is known."""
        found = {}
        for path in set().union(*(self._files.get(k, ()) for k in keys)):
            for k, entry in self._read(path).items():
                if entry[0] is not None or entry[1] is not None or k not in found:
                    found[k] = entry
        wanted = set(keys)
        return {k: entry for k, entry in found.items() if k in wanted}

    def _write(self, lines: list[dict]) -> str:
        path = f"{self._dir}/{uuid.uuid4().hex}.jsonl"
        with self._fs.open_output_stream(path) as out:
            out.write("".join(json.dumps(line) + "\n" for line in lines).encode("utf-8"))
        return path

    def note(self, key, document: str | None, status: int | None = None, body: str | None = None) -> None:
        line = {"k": key, "status_code": status, "body": body, "document": document}
        self._own.append((self._write([line]), line))

    def merge(self) -> None:
        """Put the lines this task has written since the last merge into one file."""
        if len(self._own) > 1:
            last = {line["k"]: line for _, line in self._own}  # a reply comes after its call
            self._write(list(last.values()))
            for path, _ in self._own:
                self._fs.delete_file(path)
        self._own = []


def request_headers(token: str, method: str) -> dict:
    headers = {"Authorization": f"Bearer {token}", "Accept": "application/json"}
    if method in ("POST", "PUT", "PATCH"):
        headers["Content-Type"] = "application/json; charset=utf-8"
    return headers


class HttpTransport(Transport):
    """Send requests from the executors with a bearer token and JSON headers.

    ``journal`` is a folder on storage every executor reaches (for instance below the
    checkpoint folder). It holds the send logs: each call is noted before it is made and
    again with its reply, so a task that dies at any moment, or a run that is started again,
    sends no request twice. A request whose call was under way just then gets a row without
    a status, and is only sent again if the caller asks for it. ``partitions`` sets how many
    tasks call the service at once and ``concurrency`` how many requests each of them keeps
    open (one keep-alive connection per thread), so the service sees at most
    ``partitions * concurrency`` parallel calls. Each key is sent once. ``send`` replaces the
    HTTP client (tests inject a fake one).
    """

    def __init__(self, token: str, journal: str, partitions: int = 8, timeout: float = 600.0,
                 send: SendFn | None = None, concurrency: int = 1):
        self._token = token
        self._journal = journal
        self._partitions = partitions
        self._timeout = timeout
        self._send = send
        self._concurrency = max(1, concurrency)

    def __repr__(self) -> str:
        return (f"HttpTransport(journal={self._journal!r}, partitions={self._partitions}, "
                f"concurrency={self._concurrency})")

    def log_path(self, run: str) -> str:
        """The folder of the send log of ``run``."""
        return f"{self._journal}/{run}"

    def exchange(self, requests: DataFrame, key: str, run: str | None = None,
                 resend_unanswered: bool = False) -> DataFrame:
        spark, key_type = requests.sparkSession, requests.schema[key].dataType.simpleString()
        schema = f"`{key}` {key_type}, {REPLY_FIELDS}"
        log = self.log_path(run or uuid.uuid4().hex)
        # What an earlier, stopped run of the same work has sent comes from its log.
        sent = read_send_log(spark, log, key, key_type)
        if not sent.inputFiles():
            return self._send_all(requests, key, log, schema)
        if resend_unanswered:
            sent = sent.where("state = 'answered'")
        sent = cut_lineage(sent)
        replies = self._send_all(requests.join(sent.select(key), key, "left_anti"), key, log, schema)
        return replies.union(sent.join(requests.select(key), key, "left_semi").select(*replies.columns))

    def _send_all(self, requests: DataFrame, key: str, log: str, schema: str) -> DataFrame:
        log = qualified(requests.sparkSession, f"{log}/call={uuid.uuid4().hex}")
        timeout, injected, concurrency = self._timeout, self._send, self._concurrency
        headers_for = partial(request_headers, self._token)

        def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import threading
            from concurrent.futures import ThreadPoolExecutor, as_completed

            from pyspark import TaskContext
            book = _SendLog(log, TaskContext.get().partitionId())
            per_thread = threading.local()

            def call(k, method, url, body, known):
                send = injected
                if known is not None:  # a recorded service answers with the row's own reply
                    status = known["status_code"]  # a float where other rows have none
                    send = lambda *_: (None if pd.isna(status) else int(status), known["body"])
                elif send is None:
                    if not hasattr(per_thread, "send"):
                        per_thread.send = pooled_http_send(timeout)
                    send = per_thread.send
                book.note(k, body)
                try:
                    reply = send(method, url, headers_for(method), body)
                except Exception as err:  # a failed call is a reply row
                    reply = None, f"transport error: {type(err).__name__}"
                book.note(k, body, *reply)
                return (*reply, body)

            last = {}  # rows are sorted by key: a repeated key follows its first row
            with ThreadPoolExecutor(max_workers=concurrency) as pool:
                # Only the replies of a few requests are held at once.
                for batch in (b[i:i + REPLIES_HELD] for b in batches for i in range(0, len(b), REPLIES_HELD)):
                    keys = [k.item() if hasattr(k, "item") else k for k in batch[key]]
                    # Reading again does no harm, so a GET that was under way is repeated.
                    reads = {k for k, method in zip(keys, batch["method"]) if method == "GET"}
                    done = {k: r for k, r in book.known(keys).items() if k not in reads or r[:2] != (None, None)}
                    done |= {k: r for k, r in last.items() if k in keys[:1]}
                    calls, submitted = {}, set()
                    known = batch["known"] if "known" in batch else [None] * len(keys)
                    for k, *request in zip(keys, batch["method"], batch["url"], batch["body"], known):
                        if k not in done and k not in submitted:
                            submitted.add(k)
                            calls[pool.submit(call, k, *request)] = k
                    try:
                        for future in as_completed(calls):
                            done[calls[future]] = future.result()
                    except BaseException:  # the task ends here: make no further calls
                        pool.shutdown(wait=False, cancel_futures=True)
                        raise
                    book.merge()
                    last = {k: done[k] for k in keys[-1:]}
                    out = [(k, *done[k]) for k in keys]
                    yield pd.DataFrame(out, columns=[key, "status_code", "body", "document"]).astype(
                        {"status_code": "Int32"})

        # Hash partitioning on the key gives every request the same task index on
        # a retry, which is what the per-partition log relies on.
        columns = [key, "method", "url", "body", *(c for c in requests.columns if c == "known")]
        spread = requests.select(*columns).repartition(self._partitions, key).sortWithinPartitions(key)
        return spread.mapInPandas(send_all, schema)


class RecordedService(HttpTransport):
    """A service whose replies are known in advance: ``replies`` has ``key``,
    ``status_code`` and ``body``. A request without a recorded reply got none.

    Requests are built, sent and logged as for any service; only the last step, the call
    itself, returns the recorded reply.
    """

    def __init__(self, replies: DataFrame, key: str, partitions: int = 8, journal: str | None = None):
        super().__init__("recorded", journal or fresh_work_dir(replies.sparkSession, "recorded-calls"), partitions)
        self._replies = replies.select(
            F.col(key).alias("_reply_key"), F.struct(
                F.col("status_code").cast("int").alias("status_code"), "body").alias("_reply"))

    def exchange(self, requests: DataFrame, key: str, run: str | None = None,
                 resend_unanswered: bool = False) -> DataFrame:
        none = F.struct(F.lit(None).cast("int").alias("status_code"), F.lit(None).cast("string").alias("body"))
        joined = requests.join(self._replies, requests[key] == self._replies["_reply_key"], "left")
        return super().exchange(joined.select(
            *[requests[c] for c in (key, "method", "url", "body")],
            F.coalesce("_reply", none).alias("known")), key, run, resend_unanswered)
