"""Repair-order operators: inspection clean-up, nested JSON documents and the
classification of the service's replies."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json import inspect_json
from fleetlens.functions.text import default_if_blank, is_blank
from fleetlens.functions.time import as_datetime, iso_text

SUCCESS, API_ERROR, UNREADABLE, TRANSPORT_ERROR = (
    "success", "api_error", "unreadable_reply", "transport_error")

_ADDRESS_KEYS = ("name", "street", "city", "district", "country", "postalCode")


def street(line1: Column, line2: Column) -> Column:
    """Line 1 (null read as empty), then ``", "`` and line 2 if that is not blank.

    Values are not trimmed, and a null line 1 with a line 2 gives ``", line 2"``.
    """
    return F.concat(F.coalesce(line1, F.lit("")),
                    F.when(~is_blank(line2), F.concat(F.lit(", "), line2)).otherwise(F.lit("")))


def inspection_cleanup(df: DataFrame, default_company: str) -> DataFrame:
    """Blank mechanic or shop names become ``default_company``; adds ``street``."""
    return df.withColumns({
        "mechanic_name": default_if_blank(F.col("mechanic_name"), default_company),
        "shop_name": default_if_blank(F.col("shop_name"), default_company),
        "street": street(F.col("shop_address1"), F.col("shop_address2")),
    })


def _as_of_text(as_of: datetime | str | None) -> Column:
    moment = datetime.now(timezone.utc).replace(tzinfo=None) if as_of is None \
        else as_datetime(as_of)
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ"))


def repair_order_payload(df: DataFrame, as_of: datetime | str | None, default_company: str,
                         out: str = "payload") -> DataFrame:
    """Adds ``out``: the ten-key repair-order document of each inspection item.

    Times are microsecond ISO text with ``Z``; the report time is written as
    stored. Nulls are written as JSON null.
    """
    mechanic_address = F.struct(
        F.lit("").alias("name"),
        street(F.col("shop_address1"), F.col("shop_address2")).alias("street"),
        F.col("shop_city").alias("city"), F.col("shop_state").alias("district"),
        F.col("shop_country").alias("country"), F.col("shop_zip").alias("postalCode"))
    empty_address = F.struct(*[F.lit("").alias(k) for k in _ADDRESS_KEYS])
    document = F.struct(
        F.col("repair_order_number").alias("reparationNo"),
        default_if_blank(F.col("mechanic_name"), default_company).alias("mechanicName"),
        default_if_blank(F.col("shop_name"), default_company).alias("mechanicCompany"),
        _as_of_text(as_of).alias("mechanicDateUtc"),
        mechanic_address.alias("mechanicAddress"),
        F.col("comment").alias("mechanicComment"),
        F.col("driver").alias("fleetRepName"),
        iso_text(F.col("ts"), zulu=True).alias("fleetRepDateUtc"),
        empty_address.alias("fleetRepAddress"),
        F.array(F.col("inspection_item_id")).alias("repairedInspectionItemIdList"),
    )
    return df.withColumn(out, F.to_json(document, {"ignoreNullFields": "false"}))


def _status_ok(status: Column) -> Column:
    return status.isNotNull() & status.between(200, 299)


def post_outcomes(replies: DataFrame, key: str = "inspection_item_id",
                  status: str = "status_code", body: str = "body") -> DataFrame:
    """One outcome per reply: ``success``, ``outcome`` and ``error_message``.

    No reply or a status outside 200-299 is a transport error; otherwise a body
    that is not exactly one JSON object is unreadable; an object with a top-level
    key ``message`` (any value, case-sensitive) is an API error; else success.
    """
    ok = _status_ok(F.col(status))
    shape = inspect_json(F.when(ok, F.col(body)))
    is_object = F.coalesce(shape["kind"] == "object", F.lit(False))
    has_message = F.coalesce(F.array_contains(shape["keys"], "message"), F.lit(False))
    outcome = (F.when(~ok, F.lit(TRANSPORT_ERROR))
               .when(~is_object, F.lit(UNREADABLE))
               .when(has_message, F.lit(API_ERROR))
               .otherwise(F.lit(SUCCESS)))
    message_value = F.get_json_object(F.col(body), "$.message")
    error = (F.when(F.col(status).isNull(), F.lit("no reply from the service"))
             .when(~ok, F.concat(F.lit("HTTP status "), F.col(status).cast("string")))
             .when(~is_object, F.lit("reply is not a JSON object"))
             .when(has_message, F.coalesce(F.concat(F.lit("service error: "), message_value),
                                           F.lit("service error without text")))
             .otherwise(F.lit(None).cast("string")))
    return replies.select(F.col(key), outcome.alias("outcome"), error.alias("error_message")) \
        .select(key, (F.col("outcome") == SUCCESS).alias("success"), "outcome", "error_message")
