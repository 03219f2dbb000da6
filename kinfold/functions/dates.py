"""Strict date parsing. Invalid dates and strings that do not exactly match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.text import is_full_match


def iso_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, the format used by shop B and the income source."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def compact_day(text: Column) -> Column:
    """Parse a ``yyMMdd`` date, the format used by shop A, assuming a year from 2000 to 2099."""
    year = F.concat(F.lit("20"), text.substr(1, 2))
    iso_text = F.concat_ws("-", year, text.substr(3, 2), text.substr(5, 2))
    return F.when(is_full_match(text, "[0-9]{6}"), iso_text.try_cast("date"))
