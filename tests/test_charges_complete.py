"""Fetching all charges through replies that hold only a few."""

import json
import os
from datetime import datetime, timedelta
from urllib.parse import parse_qs, urlsplit

from fleetlens.plans.charges_complete import cut_ranges, fetch_all_charges, unfetched_times
from fleetlens.sources.http import HttpTransport

DAY = datetime(2025, 4, 1)
# Made-up charges in seconds of the day: sparse, dense, and more at one time than a reply holds.
SECONDS = [*range(0, 80_000, 900), *(40_000 + n / 50 for n in range(300)), *[50_000.5] * 47, *range(86_400, 90_000, 60)]


class FewAtATime:
    """Made-up charges service; it fails for ranges that begin at noon of the second day."""

    def __init__(self, calls):
        self.calls = calls

    def __call__(self, method, url, headers, body):
        asked = {k: v[0] for k, v in parse_qs(urlsplit(url).query).items()}
        start, end = (datetime.fromisoformat(asked[k].rstrip("Z")) for k in ("dtstart", "dtend"))
        open(os.path.join(self.calls, f"{start.isoformat()} {end.isoformat()} {asked['limit']}"), "x").close()
        if start == DAY + timedelta(hours=36):
            return 503, "busy"
        times = sorted((DAY + timedelta(seconds=s), n) for n, s in enumerate(SECONDS))
        found = [{"id": n, "chargedAt": t.isoformat(timespec="microseconds") + "Z", "amount": "1.25"} for t, n in times if start <= t < end]
        return 200, json.dumps(found[:int(asked["limit"])])


def test_every_charge_is_fetched_once(spark, tmp_path):
    (tmp_path / "calls").mkdir()
    hours = [(0, 9), (3, 14), (14, 23), (24, 24.5), (24.25, 25), (36, 37), (5, 5), (9, 8)]
    windows = spark.createDataFrame([(DAY + timedelta(hours=a), DAY + timedelta(hours=b)) for a, b in hours],
                                    "window_start timestamp_ntz, window_end timestamp_ntz")
    service = HttpTransport("made-up-token", str(tmp_path / "log"), partitions=2, send=FewAtATime(str(tmp_path / "calls")))
    charges = fetch_all_charges(windows, service, "https://api.example.com", str(tmp_path / "table"), limit=10)
    expected = [n for n, s in enumerate(SECONDS) if any(a * 3600 <= s < b * 3600 for a, b in hours)]
    assert sorted(r.charge_id for r in charges.collect()) == expected
    assert [tuple(r) for r in unfetched_times(spark, str(tmp_path / "table")).collect()] == [
        (DAY + timedelta(hours=36), DAY + timedelta(hours=37))]
    # Only the one crowded microsecond was asked for with a higher limit.
    high = [name for name in os.listdir(tmp_path / "calls") if not name.endswith(" 10")]
    assert high == ["2025-04-01T13:53:20.500000 2025-04-01T13:53:20.500001 100"]


def test_pieces_leave_out_nothing(spark):
    ranges = spark.createDataFrame([(10, 27, 5), (0, 3, 9), (7, 8, 1), (1000, 2000, 1)], "start long, end long, pieces long")
    pieces = sorted(tuple(r) for r in cut_ranges(ranges).collect())
    assert pieces == [(0, 1), (1, 2), (2, 3), (7, 8), (10, 14), (14, 18), (18, 21), (21, 24), (24, 27), (1000, 2000)]
