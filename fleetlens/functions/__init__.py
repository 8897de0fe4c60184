"""Column-level helpers shared by the operators."""

from fleetlens.functions.text import default_if_blank, is_blank, plain_decimal_text, trim_unicode
from fleetlens.functions.time import epoch_micros, epoch_millis, iso_text, ts_literal

__all__ = [
    "default_if_blank", "epoch_micros", "epoch_millis", "is_blank", "iso_text",
    "plain_decimal_text", "trim_unicode", "ts_literal",
]
