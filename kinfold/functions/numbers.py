"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.text import is_full_match

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"

_INTEGER_PATTERN = "[+-]?[0-9]+"
_PRICE_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]{1,2})?"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse trimmed text as an integer or a price. Return null if it is blank, malformed or overflows the type.

    The format is validated first because a plain cast also accepts exponents and control characters, and
    silently reduces a price to two decimal places.
    """
    pattern = _PRICE_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def coalesce_amount(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def line_amount() -> Column:
    """Return price times quantity for a ledger row, or 0 if either is null."""
    return coalesce_amount(F.col("price") * F.col("quantity"))


def total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return coalesce_amount(F.sum(amount))


def sum_or_zero(column: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
