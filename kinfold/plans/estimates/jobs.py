"""Jobs that compute cheap estimates before an exact job is run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinfold.plans.estimates import sketches
from kinfold.plans.identity.records import clean_customer_records
from kinfold.sources.tables import StoredTables


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shop's monthly and cumulative distinct buyers."""
    return sketches.estimate_distinct_buyers(StoredTables(spark, data_dir))


def approx_threshold_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate income and spend percentiles to help choose the audience thresholds."""
    return sketches.estimate_threshold_percentiles(
        StoredTables(spark, data_dir), percents
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many people each pair of sources has in common, without joining them."""
    return sketches.source_overlap(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find walk-in, guest and trade accounts by their disproportionate share of a ledger's rows."""
    return sketches.find_heavy_hitter_accounts(StoredTables(spark, data_dir), share)
