import json
import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent('''
    import json, os, sys
    from pyspark.sql import SparkSession
    sys.path.insert(0, sys.argv[1])
    from fleetlens.sources.http import HttpTransport, read_send_log
    work = sys.argv[2]
    spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
             .getOrCreate())

    class CrashingService:
        """Made-up service; each task's first attempt dies during its third call, which
        the service may or may not have received."""

        def __call__(self, method, url, headers, body):
            from pyspark import TaskContext
            ctx = TaskContext.get()
            key = json.loads(body)["k"]
            answered = len([n for n in os.listdir(os.path.join(work, "calls"))
                            if n.startswith(f"p{ctx.partitionId()}-")])
            died = os.path.join(work, f"died-{ctx.partitionId()}")
            if answered >= 2 and not os.path.exists(died):
                open(died, "w").close()
                os._exit(1)  # made-up executor loss
            with open(os.path.join(work, "calls", f"{key}-{os.urandom(4).hex()}"), "w") as f:
                f.write(str(ctx.attemptNumber()))
            open(os.path.join(work, "calls", f"p{ctx.partitionId()}-{key}"), "w").close()
            return 200, json.dumps({"ok": key})

    requests = spark.createDataFrame(
        [(i, "POST", "u", json.dumps({"k": i})) for i in range(40)],
        "k bigint, method string, url string, body string")
    transport = HttpTransport("made-up-token", os.path.join(work, "journal"), partitions=4,
                              send=CrashingService())
    rows = transport.exchange(requests, "k", "orders").collect()
    log = read_send_log(spark, transport.log_path("orders"), "k").collect()
    calls = len(os.listdir(os.path.join(work, "calls"))) // 2
    again = transport.exchange(requests, "k", "orders", resend_unanswered=True).collect()
    print(json.dumps([sorted([r.k, r.status_code] for r in rows), sorted([r.k, r.state] for r in log),
                      calls, sorted([r.k, r.status_code] for r in again)]))
''')


def test_retried_task_sends_nothing_twice():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(work, "calls"))
    script = os.path.join(work, "exchange.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    done = subprocess.run([sys.executable, script, ROOT, work], capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    rows, log, calls, again = json.loads(done.stdout.strip().splitlines()[-1])
    # Every task died during one call. That one has no known reply and was not repeated.
    in_flight = [k for k, status in rows if status is None]
    assert [k for k, _ in rows] == list(range(40)) and len(in_flight) == 4 and calls == 36
    assert log == [[k, "unknown" if k in in_flight else "answered"] for k in range(40)]
    # On request it was, and all that had been answered stayed as it was.
    assert again == [[k, 200] for k in range(40)]
    names = [n for n in os.listdir(os.path.join(work, "calls")) if not n.startswith("p")]
    assert sorted(int(n.split("-")[0]) for n in names) == list(range(40))
    attempts = {open(os.path.join(work, "calls", n)).read() for n in names}
    assert "0" in attempts and attempts - {"0"}, attempts
