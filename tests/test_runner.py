import os
import tempfile

from fleetlens.__main__ import available_jobs, main


def test_every_plan_job_is_listed(capsys):
    jobs = available_jobs()
    assert {"device_health_report", "order_extract", "location_stream", "charges_fetch"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "device_health_report:" in capsys.readouterr().out


def test_runner_writes_the_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    assert main(["device_stats", "--tables", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = available_jobs()["device_stats"](spark, sf001)
    assert written.count() == expected.count() and written.columns == expected.columns
