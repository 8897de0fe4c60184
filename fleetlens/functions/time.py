"""Time expressions: literals, UTC epoch arithmetic and ISO text.

Stored times are wall-clock values (``timestamp_ntz``) in a known source zone. The
helpers below do their arithmetic on wall-clock values so the results do not
depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_EPOCH = datetime(1970, 1, 1)


def as_datetime(value: datetime | date | str) -> datetime:
    """A naive datetime from a datetime, a date (midnight) or ISO text."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def ts_literal(value: datetime | date | str, like: DataFrame | None = None,
               column: str | None = None) -> Column:
    """A timestamp literal typed like ``like[column]`` (wall clock if ntz).

    A literal of the column's own type keeps the comparison a plain column-vs-
    literal predicate, which Parquet and JDBC scans can push down.
    """
    text = as_datetime(value).isoformat(sep=" ")
    if like is not None and column is not None:
        dtype = like.schema[column].dataType
        if isinstance(dtype, TimestampType):
            return F.lit(text).cast("timestamp")
    return F.lit(text).cast("timestamp_ntz")


def _wall_clock_utc(col: Column, source_tz: str) -> Column:
    if source_tz.upper() == "UTC":
        return col
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), col)


def epoch_seconds(col: Column, source_tz: str = "UTC", ntz: bool = True) -> Column:
    """Exact seconds (``decimal(24,6)``) since 1970-01-01 UTC.

    For wall-clock values the difference to the epoch is taken as a day-time
    interval, which involves no time zone; ``timestamp_diff`` and casts to
    ``timestamp`` would go through the session zone and shift values that fall
    in its daylight-saving gaps.
    """
    if not ntz:
        return (F.unix_micros(col).cast("decimal(24,6)") / F.lit(1_000_000)).cast("decimal(24,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (_wall_clock_utc(col, source_tz) - epoch).cast("decimal(24,6)")


def epoch_micros(col: Column, source_tz: str = "UTC", ntz: bool = True) -> Column:
    """Microseconds since 1970-01-01 UTC of a wall-clock time in ``source_tz``."""
    if not ntz:
        return F.unix_micros(col)
    return (epoch_seconds(col, source_tz) * F.lit(1_000_000)).cast("bigint")


def millis_half_even(micros: Column) -> Column:
    """Whole milliseconds from microseconds, rounding half to even."""
    return F.bround(micros.cast("decimal(20,0)") / F.lit(1000), 0).cast("bigint")


def epoch_millis(col: Column, source_tz: str = "UTC", ntz: bool = True) -> Column:
    """UTC epoch milliseconds of a wall-clock time, rounded half to even."""
    return F.bround(epoch_seconds(col, source_tz, ntz) * F.lit(1000), 0).cast("bigint")


def python_epoch_millis(value: datetime, source_tz: str = "UTC") -> int:
    """The same rounding as :func:`epoch_millis` for a driver-side constant."""
    if source_tz.upper() != "UTC":
        from zoneinfo import ZoneInfo
        aware = value.replace(tzinfo=ZoneInfo(source_tz)).astimezone(timezone.utc)
        value = aware.replace(tzinfo=None)
    delta = value - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    quotient, remainder = divmod(micros, 1000)
    if remainder > 500 or (remainder == 500 and quotient % 2 == 1):
        quotient += 1
    return quotient


def wall_clock_from_micros(micros: int) -> datetime:
    """The UTC wall-clock time ``micros`` after the epoch."""
    return _EPOCH + timedelta(microseconds=micros)


def iso_text(col: Column, zulu: bool = False) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` text (with a trailing ``Z`` if ``zulu``).

    Built from the value's own text rather than ``date_format``: formatting goes
    through the session time zone, which moves wall-clock values that fall in a
    daylight-saving gap of that zone.
    """
    text = col.cast("string")
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), 6, "0")
    iso = F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), fraction)
    return F.concat(iso, F.lit("Z")) if zulu else iso


def hours_since_epoch(col: Column, ntz: bool = True) -> Column:
    """Whole hours from 1970-01-01 00:00 to a wall-clock (or absolute) time."""
    return F.floor(epoch_seconds(col, "UTC", ntz) / F.lit(3600)).cast("bigint")


def is_ntz(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampNTZType)
