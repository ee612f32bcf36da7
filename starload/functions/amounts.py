"""Parse source strings into exact numeric types. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import as_column, extract_digits
from starload.schema import MONEY, PERCENTAGE

_MANTISSA = r"^\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?0*[0-9]{1,4})?\s*$"
# Short-circuit underflow: casting 1e-999999999 would compute a billion digits just to return zero.
_UNDERFLOW_PATTERN = _MANTISSA + r"[eE]-[0-9]+\s*$"


def parse_decimal(text: Column | str, data_type: str) -> Column:
    """Parse an ASCII decimal with optional surrounding whitespace, sign and exponent, rounding half away from zero.

    Returns null if the string is malformed or the value overflows ``data_type``.
    """
    text = as_column(text)
    numeric_text = F.when(text.rlike(_NUMBER_PATTERN), text).when(
        text.rlike(_UNDERFLOW_PATTERN), "0"
    )
    return numeric_text.try_cast(data_type)


def parse_price(text: Column | str) -> Column:
    """Parse a unit price such as ``$17.5``. Values with thousands separators become null."""
    return parse_decimal(F.replace(text, F.lit("$")), MONEY)


def parse_money(text: Column | str) -> Column:
    """Parse a monetary amount such as ``$1,450.00``."""
    return parse_price(F.replace(text, F.lit(",")))


def parse_percentage(text: Column | str) -> Column:
    """Parse a percentage on a 0-100 scale, such as ``12.5``. Values with a percent sign become null."""
    return parse_decimal(text, PERCENTAGE)


def parse_quantity(text: Column | str) -> Column:
    """Parse a string's digits as an int. Signs and decimal points are stripped, so ``-2.5 units`` becomes 25."""
    return extract_digits(text).try_cast("int")
