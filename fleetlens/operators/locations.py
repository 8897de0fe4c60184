"""Location report operators: address splitting, relative positions, JSON bodies
and inbox envelopes. All are per-row projections with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import trim_unicode
from fleetlens.functions.time import iso_text

#: Fixed routing fields of an inbox message carrying a location report.
CONTENT_TYPE = "MobileComlocationReport"
DIRECTION = "Incoming"
SOURCE = "Generic"
STATUS = "New"
ENTRY_SOURCE = "Workflow"

INBOX_COLUMNS = ("content_type", "data_file", "destination", "direction", "source",
                 "status", "entry_source")

_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _part(parts: Column, index: int) -> Column:
    return trim_unicode(F.get(parts, index))


def location_split(df: DataFrame, desc: str = "loc_desc") -> DataFrame:
    """Refill city, state and zip from the comma-separated description.

    Empty parts count. 3 parts: city 1, state 2; 4 parts: city 1, state 2, zip 3;
    5 parts: city 1, state 3, zip 4 (0-based). Chosen parts are trimmed of
    Unicode white space; any other count, or a null description, changes nothing.
    """
    parts = F.split(F.col(desc), ",", -1)
    n = F.size(parts)
    return df.withColumns({
        "city": F.when(n.isin(3, 4, 5), _part(parts, 1)).otherwise(F.col("city")),
        "state": F.when(n.isin(3, 4), _part(parts, 2)).when(n == 5, _part(parts, 3))
                  .otherwise(F.col("state")),
        "zip": F.when(n == 4, _part(parts, 3)).when(n == 5, _part(parts, 4))
                .otherwise(F.col("zip")),
    })


def relative_position(df: DataFrame, desc: str = "loc_desc") -> DataFrame:
    """For five-part descriptions, read a city like ``12 mi S Some Town``.

    Expects :func:`location_split` to have run. The city is split on single
    spaces; with more than three tokens and a decimal number first, distance is
    token 0, direction token 2 and city the rest joined by one space, trimmed.
    Other rows keep their values.
    """
    five = F.size(F.split(F.col(desc), ",", -1)) == 5
    tokens = F.split(F.col("city"), " ", -1)
    n = F.size(tokens)
    applies = five & (n > 3) & F.coalesce(F.get(tokens, 0).rlike(_NUMBER), F.lit(False))
    rest = trim_unicode(F.array_join(F.slice(tokens, 4, n - 3), " "))
    return df.withColumns({
        "distance": F.when(applies, F.get(tokens, 0).cast("double")).otherwise(F.col("distance")),
        "direction": F.when(applies, F.get(tokens, 2)).otherwise(F.col("direction")),
        "city": F.when(applies, rest).otherwise(F.col("city")),
    })


def location_json(df: DataFrame, out: str = "data_file") -> DataFrame:
    """Adds ``out``: the seven-key JSON body of each report, nulls kept.

    An unset distance is written as 0.0 and the report time as microsecond ISO
    text without zone.
    """
    body = F.struct(
        F.col("loc_desc").alias("LocDesc"),
        F.col("city").alias("LocDescCity"),
        F.col("state").alias("LocDescState"),
        F.col("zip").alias("LocDescZip"),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("LocDescDistance"),
        F.col("direction").alias("LocDescDirection"),
        iso_text(F.col("location_ts")).alias("locationDateTime"),
    )
    return df.withColumn(out, F.to_json(body, {"ignoreNullFields": "false"}))


def inbox_envelope(df: DataFrame, payload: str = "data_file",
                   destination: str = "Generic") -> DataFrame:
    """One inbox message per row: the payload and six fixed routing fields."""
    return df.select(
        F.lit(CONTENT_TYPE).alias("content_type"),
        F.col(payload).alias("data_file"),
        F.lit(destination).alias("destination"),
        F.lit(DIRECTION).alias("direction"),
        F.lit(SOURCE).alias("source"),
        F.lit(STATUS).alias("status"),
        F.lit(ENTRY_SOURCE).alias("entry_source"),
    )
