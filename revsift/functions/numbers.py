"""Numeric expressions: parsing rating text, rounding like Python's format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsift.functions.text import WS

# A signed decimal number with optional surrounding white space.
DECIMAL_TEXT = f"^[{WS}]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+))[{WS}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """The text read as a signed decimal number (white space around ignored), else NULL."""
    number = F.regexp_extract(F.coalesce(_col(c).cast("string"), F.lit("")), DECIMAL_TEXT, 1)
    return F.when(number != "", number).try_cast("double")


def truncated_rating(c: Column | str) -> Column:
    """Rating text as a number truncated toward zero, when it parses and lies in 1-5; else NULL."""
    value = parse_decimal(c)
    whole = F.when(F.abs(value) < 1e9, value).cast("int")
    return F.when(whole.between(1, 5), whole)


def round2(c: Column | str) -> Column:
    """Round to two decimals the way Python formats ``f"{x:.2f}"``: half to even on the binary value.

    ``format_number`` rounds the exact binary value half-to-even; the result is
    read back as a double.  Values are moderate (ratings, ratios), so the
    thousands separator never appears; it is removed anyway.
    """
    text = F.regexp_replace(F.format_number(_col(c), 2), ",", "")
    return text.try_cast("double")
