"""Row filters: time ranges, status lists and recency cut-offs.

Each filter is written as a plain column-vs-literal predicate where possible so
that Catalyst pushes it into the Parquet or JDBC scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import (
    as_datetime, epoch_millis, is_ntz, millis_half_even, python_epoch_millis, ts_literal,
    wall_clock_from_micros,
)

#: Statuses an order extract selects when the caller gives no list.
DEFAULT_STATUSES = ("OPEN", "DELIVERED", "STARTED", "COMPLETE")


def time_range_filter(df: DataFrame, ts: str, start: datetime | date | str,
                      end: datetime | date | str) -> DataFrame:
    """Rows with ``start <= ts <= end``; a bare date means that day's midnight."""
    low, high = ts_literal(start, df, ts), ts_literal(end, df, ts)
    return df.where(F.col(ts).between(low, high))


def clean_status_list(statuses: Iterable[str | None] | None) -> list[str]:
    """The list to match: defaults for ``None``, blank entries dropped.

    An explicit list that is empty once blanks are dropped is a caller error, not
    a request for nothing: it raises ``ValueError``.
    """
    if statuses is None:
        return list(DEFAULT_STATUSES)
    kept = [s for s in statuses if s is not None and s.strip() != ""]
    if not kept:
        raise ValueError("status list is empty after dropping blank entries")
    return kept


def _fold(col: Column) -> Column:
    # Lower case and drop trailing ASCII spaces only: tabs, leading spaces and
    # no-break spaces still distinguish two statuses.
    return F.lower(F.rtrim(col))


def status_filter(df: DataFrame, column: str, statuses: Iterable[str | None] | None = None,
                  ignore_case: bool = False) -> DataFrame:
    """Rows whose ``column`` is in the cleaned status list; null never matches.

    Exact matching is an IN list that reaches the scan. With ``ignore_case`` the
    comparison ignores letter case and trailing spaces.
    """
    values = clean_status_list(statuses)
    if not ignore_case:
        return df.where(F.col(column).isin(values))
    folded = sorted({v.lower().rstrip(" ") for v in values})
    return df.where(_fold(F.col(column)).isin(folded))


def recency_cutoff_millis(as_of: datetime | date | str, past_hours: float,
                          source_tz: str = "UTC") -> int:
    """UTC epoch milliseconds of ``as_of - past_hours``, rounded half to even."""
    cutoff = as_datetime(as_of) - timedelta(hours=past_hours)
    return python_epoch_millis(cutoff, source_tz)


def recent_filter(df: DataFrame, ts: str, as_of: datetime | date | str | None,
                  past_hours: float = 0.125, source_tz: str = "UTC") -> DataFrame:
    """Rows whose time, in whole UTC milliseconds, is after ``as_of - past_hours``.

    Both sides are rounded half to even to milliseconds and compared strictly;
    there is no upper bound. ``as_of=None`` means the query's (or micro-batch's)
    current time. For a fixed ``as_of`` an implied plain bound on ``ts`` is added
    so that the scan can skip old row groups; it never removes a kept row.
    """
    ntz = is_ntz(df, ts)
    millis = epoch_millis(F.col(ts), source_tz, ntz)
    if as_of is None:
        now_micros = F.unix_micros(F.current_timestamp())
        span = int(round(past_hours * 3_600_000_000))
        return df.where(millis > millis_half_even(now_micros - F.lit(span)))
    cutoff_ms = recency_cutoff_millis(as_of, past_hours, source_tz)
    # A kept row has micros >= cutoff_ms * 1000 + 500. Away from UTC, widen the
    # bound by a day so that any zone offset stays on the safe side.
    bound = wall_clock_from_micros(cutoff_ms * 1000 + 500)
    if source_tz.upper() != "UTC" or not ntz:
        bound -= timedelta(days=1)
    return df.where((F.col(ts) >= ts_literal(bound, df, ts)) & (millis > F.lit(cutoff_ms)))


def with_epoch_millis(df: DataFrame, ts: str, out: str = "epoch_ms",
                      source_tz: str = "UTC") -> DataFrame:
    """Adds ``out``: the UTC epoch milliseconds of ``ts`` rounded half to even."""
    return df.withColumn(out, epoch_millis(F.col(ts), source_tz, is_ntz(df, ts)))


__all__ = [
    "DEFAULT_STATUSES", "clean_status_list", "recency_cutoff_millis",
    "recent_filter", "status_filter", "time_range_filter", "with_epoch_millis",
]
