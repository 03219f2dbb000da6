"""Jobs that measure and improve the quality of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.identity import normalized_identity_columns
from kinfold.operators.frames import select_without_pushdown, union_by_name
from kinfold.plans.identity.records import (
    clean_customer_records,
    union_customer_records,
)
from kinfold.plans.quality import addresses, profiling, spelling
from kinfold.sources.layouts import FEEDS
from kinfold.sources.tables import StoredTables


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five inputs for missing values, padding, mixed case and cardinality."""
    tables = StoredTables(spark, data_dir)
    return union_by_name(
        profiling.column_profile(tables[layout.table]).select(
            F.lit(layout.table).alias("table_name"), "*"
        )
        for layout in FEEDS
    )


def address_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each combination of name and address fields is missing in each source."""
    return profiling.address_completeness(
        union_customer_records(StoredTables(spark, data_dir))
    )


def identity_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate identities, such as placeholder values, that cause join fan-out in the audience."""
    return profiling.identity_fanout(
        union_customer_records(StoredTables(spark, data_dir))
    )


def split_street_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every distinct street address into post town, street, house number and flat number."""
    records = union_customer_records(StoredTables(spark, data_dir))
    streets = select_without_pushdown(
        records, *normalized_identity_columns(["street_address"])
    )
    return addresses.with_street_parts(streets.dropna().distinct())


def fill_region_from_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing districts and provinces and flag conflicts, using the most frequent region per postcode."""
    return addresses.find_region_anomalies(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def canonical_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize misspelt and inconsistently abbreviated addresses to their most frequent spelling."""
    return spelling.canonicalize_addresses(
        clean_customer_records(StoredTables(spark, data_dir))
    )
