"""Job entry points for the stored ledgers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.text import empty_to_null
from kinfold.plans.ledger import accounts, checks, returns
from kinfold.plans.ledger.entries import entries
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.tables import StoredTables, write_table
from kinfold.workspace import resolve_output_folder


def unified_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both shops' purchases and returns to one table with parsed dates and signed amounts."""
    entries_df = entries(StoredTables(spark, data_dir)).select(
        "source",
        "transid",
        "transtype",
        "trans_day",
        "custid",
        empty_to_null("prodid").alias("prodid"),
        "quantity",
        "price",
        "amount",
        "received_on",
    )
    return write_table(
        entries_df, resolve_output_folder(spark, output, "unified_ledger")
    )


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each month's net sales to include transactions that arrived after month end."""
    return checks.summarize_late_arrivals(StoredTables(spark, data_dir))


def orphan_spend(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Report spend for customer IDs that have no matching customer row."""
    return checks.orphan_spend(
        StoredTables(spark, data_dir), thresholds.transaction_threshold
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and report how much they inflate spend."""
    return checks.repeated_transactions(StoredTables(spark, data_dir))


def compare_source_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both shops price each product in the same unit, since their amounts are summed without conversion."""
    return checks.compare_median_prices(StoredTables(spark, data_dir))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shop A's returns to their purchases and flag inconsistencies."""
    return returns.validate_returns(StoredTables(spark, data_dir)["a_transactions"])


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace shop A's returns and adjustments back to their root transactions."""
    return returns.correction_chains(StoredTables(spark, data_dir)["a_transactions"])


def discounted_net_spend(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Flag shop A customers who would no longer exceed the spend threshold if discounts were applied."""
    ledger_df = StoredTables(spark, data_dir)["a_transactions"]
    return returns.compute_discounted_spend(ledger_df, thresholds.transaction_threshold)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the return rate and most common return reason for each shop A product."""
    return returns.product_return_rates(StoredTables(spark, data_dir)["a_transactions"])


def trailing_year_spend(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute monthly, trailing twelve-month and lifetime spend so the threshold can be applied to recent spend."""
    return accounts.trailing_year_spend(
        StoredTables(spark, data_dir), thresholds.transaction_threshold
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, reporting_day: date = accounts.REPORTING_DAY
) -> DataFrame:
    """Score every account that has a purchase from 1 to 5 on recency, frequency and spend."""
    return accounts.rfm_scores(
        accounts.buying_habits(StoredTables(spark, data_dir), reporting_day)
    )
