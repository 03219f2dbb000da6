"""Identity resolution jobs for the accounts of all three sources."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.plans.identity import accuracy, duplicates, master, matching, people
from kinfold.plans.identity.records import clean_customer_records, is_complete
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.tables import StoredTables, write_table
from kinfold.workspace import resolve_output_folder


def clean_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all customer records and normalize their names and addresses."""
    return clean_customer_records(StoredTables(spark, data_dir)).withColumn(
        "is_complete", is_complete()
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people in each combination of sources."""
    return master.source_overlap(clean_customer_records(StoredTables(spark, data_dir)))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts within each source, and the id to keep for each."""
    return duplicates.duplicate_accounts(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def match_relaxed_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accounts despite missing diacritics, truncated fields, punctuation and swapped names."""
    return matching.find_relaxed_matches(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def match_fuzzy_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accounts in the same postcode whose names and street are within a total edit distance of two."""
    return matching.find_fuzzy_matches(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def approx_similar_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accounts with similar names and street, even if a postcode is missing or wrong."""
    return matching.find_similar_matches(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def match_incomplete_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each partial address that has exactly one candidate among the other records."""
    return matching.find_address_completions(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each person's accounts under one id, across address changes and duplicate accounts."""
    return people.build_identity_clusters(
        clean_customer_records(StoredTables(spark, data_dir))
    )


def match_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact and looser match rules against manual review labels, reporting missed and false matches."""
    return accuracy.evaluate_match_rules(StoredTables(spark, data_dir))


def golden_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one golden record per person to ``master``, and records with incomplete identities to ``incomplete``."""
    output_dir = resolve_output_folder(spark, output, "golden_customers")
    records = clean_customer_records(
        StoredTables(spark, data_dir), *master.MASTER_ATTRIBUTES
    )
    write_table(records.filter(~is_complete()), f"{output_dir}/incomplete")
    return write_table(master.build_golden_records(records), f"{output_dir}/master")


def household_spend(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Sum spend and income per address to find households that qualify on their combined totals."""
    return master.build_households(StoredTables(spark, data_dir), thresholds)
