"""Text expressions built from Spark's JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space. Spark's plain trim() removes
# only the space.
UNICODE_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                       + "".join(chr(c) for c in range(0x2000, 0x200B))
                       + "\u2028\u2029\u202f\u205f\u3000")


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.trim(col, F.lit(UNICODE_WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text (never null itself)."""
    return F.coalesce(trim_unicode(col) == "", F.lit(True))


def default_if_blank(col: Column, default: str) -> Column:
    """``col`` unless it is blank, else the literal ``default``."""
    return F.when(is_blank(col), F.lit(default)).otherwise(col)


def plain_decimal_text(col: Column) -> Column:
    """A decimal printed without exponent, trailing fractional zeros or point.

    Up to ten decimals. Built from its whole and fractional digits, because casting a
    small decimal to text gives an exponent in sessions without ANSI mode.
    """
    size = F.abs(col.cast("decimal(38,10)"))
    whole = F.floor(size)
    digits = F.lpad((size % 1 * 10_000_000_000).cast("bigint").cast("string"), 10, "0")
    fraction = F.rtrim(digits, F.lit("0"))
    return F.concat(F.when(col < 0, "-").otherwise(""), whole.cast("string"),
                    F.when(fraction == "", "").otherwise(F.concat(F.lit("."), fraction)))
