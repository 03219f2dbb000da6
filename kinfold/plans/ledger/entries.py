"""Normalise both ledgers to one schema. An *entry* is a purchase or a return; shop A's other row types do not affect spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.dates import compact_day, iso_day
from kinfold.functions.numbers import line_amount, total
from kinfold.operators.frames import union_by_name
from kinfold.sources.tables import Tables

PURCHASE, RETURN = "PUR", "RET"

LEDGER_TABLES = {"A": "a_transactions", "B": "b_transactions"}
ACCOUNT_KEY = ("source", "custid")
TRANSACTION_FIELDS = ("transtype", "transdate", "custid", "prodid", "quantity", "price")

_DATE_PARSERS = {"A": compact_day, "B": iso_day}


def is_return() -> Column:
    """Return a predicate that is true when the entry is a return."""
    return F.col("transtype") == RETURN


def normalize_shop_rows(ledger_df: DataFrame, source: str) -> DataFrame:
    """Add ``source`` and an upper-case ``transtype`` to a shop's rows of any type. All shop B rows are purchases."""
    transtype = F.upper("transtype") if source == "A" else F.lit(PURCHASE)
    return ledger_df.withColumns({"source": F.lit(source), "transtype": transtype})


def get_shop_entries(ledger_df: DataFrame, source: str) -> DataFrame:
    """Return a shop's entries with a parsed ``trans_day`` and a signed ``amount`` that is negative for returns."""
    amount = line_amount()
    return (
        normalize_shop_rows(ledger_df, source)
        .filter(F.col("transtype").isin(PURCHASE, RETURN))
        .withColumns(
            {
                "prodid": F.upper("prodid"),
                "trans_day": _DATE_PARSERS[source](F.col("transdate")),
                "amount": F.when(is_return(), -amount).otherwise(amount),
            }
        )
    )


def entries(tables: Tables) -> DataFrame:
    """Union the entries of both shops, keeping duplicates and rows without a customer."""
    return union_by_name(
        get_shop_entries(tables[table_name], source)
        for source, table_name in LEDGER_TABLES.items()
    )


def get_account_entries(tables: Tables) -> DataFrame:
    """Return the entries with a non-null ``custid``."""
    return entries(tables).filter(F.isnotnull("custid"))


def filter_dated_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries with a valid ``trans_day``."""
    # The explode blocks predicate pushdown, so Catalyst cannot inline the date parsing into this or any later filter.
    return entries_df.withColumn("trans_day", F.explode(F.array("trans_day"))).filter(
        F.isnotnull("trans_day")
    )


def account_spend(entries_df: DataFrame) -> DataFrame:
    """Return net ``spend`` for each account in the given entries."""
    return (
        entries_df.filter(F.isnotnull("custid"))
        .groupBy(*ACCOUNT_KEY)
        .agg(total("amount").alias("spend"))
    )


def month_start() -> Column:
    """Truncate ``trans_day`` to the first day of its month."""
    return F.trunc("trans_day", "month").alias("month_start")
