"""Per-row column operators: labels, defaults and summary text."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import plain_decimal_text
from fleetlens.functions.time import as_datetime

#: Temperature status labels of the device health report.
HIGH_TEMPERATURE = "High Temperature Warning"
LOW_TEMPERATURE = "Low Temperature Warning"
NORMAL = "Normal"


def threshold_status(df: DataFrame, column: str, low: float = 0, high: float = 100,
                     out: str = "temperature_status") -> DataFrame:
    """Adds ``out``: above ``high`` a high warning, below ``low`` a low warning,
    otherwise (null included) ``Normal``. Both bounds are strict."""
    value = F.col(column)
    return df.withColumn(out, F.when(value > high, F.lit(HIGH_TEMPERATURE))
                         .when(value < low, F.lit(LOW_TEMPERATURE))
                         .otherwise(F.lit(NORMAL)))


#: Stand-in for "the run's current time" in a null-defaults spec.
AS_OF = object()


def _default_literal(default, as_of: datetime | None) -> Column:
    if default is AS_OF:
        # Stored times are UTC wall clock, so "now" is too; fixed once per run.
        moment = datetime.now(timezone.utc).replace(tzinfo=None) if as_of is None \
            else as_datetime(as_of)
        return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(default, (datetime, date)):
        return F.lit(as_datetime(default).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(default, Decimal):
        return F.lit(default)
    return F.lit(default)


def null_defaults(df: DataFrame, spec: Sequence[tuple[str, str, object]],
                  as_of: datetime | None = None) -> DataFrame:
    """One ``select``: each ``(source, output, default)`` becomes
    ``coalesce(source, default) AS output``; a default of ``None`` keeps nulls and
    :data:`AS_OF` means the run's ``as_of`` time."""
    columns = []
    for source, output, default in spec:
        col = F.col(source)
        if default is not None:
            col = F.coalesce(col, _default_literal(default, as_of).cast(df.schema[source].dataType))
        columns.append(col.alias(output))
    return df.select(*columns)


def order_summary_lines(df: DataFrame, out: str = "line") -> DataFrame:
    """Adds ``Order #{number}: {status} - {bike type} (Qty: {quantity})``.

    Null text prints as empty and the quantity without trailing fractional zeros.
    """
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    line = F.concat(F.lit("Order #"), text("order_number"), F.lit(": "), text("order_status"),
                    F.lit(" - "), text("bike_type"), F.lit(" (Qty: "),
                    F.coalesce(plain_decimal_text(F.col("quantity")), F.lit("")), F.lit(")"))
    return df.withColumn(out, line)
