"""Charges operators: request URLs per time window, reply checks and typed charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json import inspect_json
from fleetlens.functions.time import iso_text, is_ntz

#: Text fields of one charge element; each is parsed from text to its own type.
CHARGE_TEXT_SCHEMA = ("struct<id:string,chargedAt:string,accountId:string,amount:string,"
                      "currency:string,memo:string>")


def _utc_text(df: DataFrame, column: str, source_tz: str) -> Column:
    col = F.col(column)
    if is_ntz(df, column) and source_tz.upper() != "UTC":
        col = F.convert_timezone(F.lit(source_tz), F.lit("UTC"), col)
    return iso_text(col, zulu=True)


def charges_url_base(base_url: str) -> str:
    return base_url if base_url.endswith("/") else base_url + "/"


def charges_requests(windows: DataFrame, base_url: str, source_tz: str = "UTC",
                     key: str = "request_id", start: str = "window_start",
                     end: str = "window_end", limit: str = "max_rows") -> DataFrame:
    """``key`` and ``url``: one charges query per window, bounds as UTC
    microsecond ISO text, the limit in plain digits. Windows are not validated."""
    url = F.concat(F.lit(charges_url_base(base_url) + "charges/?dtstart="),
                   _utc_text(windows, start, source_tz), F.lit("&dtend="),
                   _utc_text(windows, end, source_tz), F.lit("&limit="),
                   F.col(limit).cast("bigint").cast("string"))
    return windows.select(F.col(key), url.alias("url"))


def charges_parse(replies: DataFrame, key: str = "request_id", status: str = "status_code",
                  body: str = "body") -> DataFrame:
    """Expand each reply: one row per element of a JSON-array body.

    A reply succeeds when its status is 200-299 and its body is exactly one JSON
    array. Each element gives ``pos`` (0-based) and ``charge`` (its JSON text);
    an empty array gives one successful row with null ``pos``; a failure gives one
    row with ``success`` false and an ``error_message``.
    """
    code = F.col(status)
    ok_status = code.isNotNull() & code.between(200, 299)
    shape = inspect_json(F.when(ok_status, F.col(body)))
    is_array = F.coalesce(shape["kind"] == "array", F.lit(False))
    error = (F.when(code.isNull(), F.lit("no reply from the service"))
             .when(~ok_status, F.concat(F.lit("HTTP status "), code.cast("string")))
             .when(~is_array, F.lit("reply is not a JSON array")))
    checked = replies.select(F.col(key), is_array.alias("success"),
                             F.when(is_array, shape["items"]).alias("_items"),
                             error.alias("error_message"))
    return checked.select(key, "success", F.posexplode_outer("_items").alias("pos", "charge"),
                          "error_message") \
        .select(key, "success", F.col("pos").cast("int"), "charge", "error_message")


def charges_typed(parsed: DataFrame, key: str = "request_id", amount: str = "decimal(18,2)") -> DataFrame:
    """Typed charges, ``amount`` being the type of that column, from the rows of :func:`charges_parse` that hold a JSON object.

    A missing, null or unconvertible field is null; ``chargedAt`` (UTC with
    ``Z``) becomes a UTC wall-clock time.
    """
    # Failed and empty replies carry no charge text, so filtering on the exploded
    # column alone keeps only elements of successful replies. (A filter on
    # ``success`` would be pushed below the explode and run the reply check twice.)
    objects = parsed.where(F.col("charge").startswith("{"))
    fields = F.from_json(F.col("charge"), CHARGE_TEXT_SCHEMA)
    charged = fields["chargedAt"]
    charged_at = F.when(charged.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+Z$"),
                        F.regexp_replace(charged, "Z$", "").try_cast("timestamp_ntz"))
    return objects.select(
        F.col(key), F.col("pos"),
        fields["id"].try_cast("bigint").alias("charge_id"),
        charged_at.alias("charged_at"),
        fields["accountId"].try_cast("bigint").alias("account_id"),
        fields["amount"].try_cast(amount).alias("amount"),
        fields["currency"].alias("currency"),
        fields["memo"].alias("memo"),
    )
