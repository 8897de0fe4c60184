"""Run settings of the table-level jobs.

Every job that reads "now" takes an explicit ``as_of`` so that a rerun over the same
tables returns the same rows. The settings below describe the snapshot the stored
tables were extracted at; callers running against live data pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class RunSettings:
    # Device health report range; a bare date is midnight, both bounds inclusive.
    report_start: datetime = datetime(2025, 4, 1)
    report_end: datetime = datetime(2025, 4, 28)
    # Until when devices are known to have been silent.
    devices_as_of: datetime = datetime(2025, 5, 12)
    # First moment of the week whose errors are forecast.
    forecast_from: datetime = datetime(2025, 5, 5)
    # Order extract snapshot time (default for missing creation dates).
    orders_as_of: datetime = datetime(2025, 5, 12)
    # Location ingest as-of time and look-back window in hours.
    locations_as_of: datetime = datetime(2025, 5, 10)
    locations_past_hours: float = 48.0
    # How long after its own time a report can still be ingested when runs never pause.
    ingest_window_hours: float = 0.125
    # Repair-order export: time stamped on documents, fallback company name.
    repairs_as_of: datetime = datetime(2025, 5, 12)
    default_company: str = "Default Co"
    # Charges service base address.
    charges_base_url: str = "https://api.example.com"
    # Zone the stored wall-clock times are in.
    source_tz: str = "UTC"


DEFAULT_SETTINGS = RunSettings()
