"""Master data per identity and per address, consolidated from all three sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.dates import iso_day
from kinfold.functions.identity import ADDRESS_COLUMNS, IDENTITY_COLUMNS
from kinfold.functions.nulls import all_not_null
from kinfold.functions.numbers import total
from kinfold.functions.text import empty_to_null
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.plans.audience.selection import (
    DEFAULT_PREFERRED,
    UNKNOWN_TENURE,
    member_id,
    member_source,
)
from kinfold.plans.identity.records import (
    SOURCE_LAYOUTS,
    clean_customer_records,
    is_complete,
)
from kinfold.plans.ledger.entries import account_spend, entries
from kinfold.settings import Thresholds
from kinfold.sources.tables import Tables

MASTER_ATTRIBUTES = ("preferred", "est_income", "own_or_rent", "info_date")


def source_overlap(records: DataFrame) -> DataFrame:
    """Count complete identities and their records for each combination of sources they appear in."""
    source_combination = F.concat_ws(
        "",
        *(
            F.when(F.bool_or(F.col("source") == source), source)
            for source in SOURCE_LAYOUTS
        ),
    )
    return (
        records.filter(is_complete())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(source_combination.alias("sources"), F.count("*").alias("records"))
        .groupBy("sources")
        .agg(F.count("*").alias("identities"), F.sum("records").alias("records"))
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one golden record per complete identity from cleaned records that include ``MASTER_ATTRIBUTES``.

    Income and housing tenure are taken from the same estimate: the most recent, with ties broken by highest income.
    """
    info_date = iso_day(F.col("info_date"))
    sortable_estimate = F.struct(
        info_date.isNull(),
        -F.unix_date(info_date),
        F.isnull("est_income"),
        F.bitwise_not("est_income"),
        F.upper("own_or_rent").alias("own_or_rent"),
        "est_income",
    )
    source_ids = {
        f"{source.lower()}_id": F.when(F.col("source") == source, F.col("id"))
        for source in SOURCE_LAYOUTS
    }
    return (
        records.filter(is_complete())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            *(F.min(source_id).alias(name) for name, source_id in source_ids.items()),
            F.min(empty_to_null(F.upper("preferred"))).alias("preferred"),
            F.min(F.when(F.col("source") == "C", sortable_estimate)).alias("estimate"),
            F.count("*").alias("records"),
        )
        .select(
            *IDENTITY_COLUMNS,
            member_id(),
            member_source(),
            *source_ids,
            F.coalesce("preferred", F.lit(DEFAULT_PREFERRED)).alias("preferred"),
            "estimate.est_income",
            F.coalesce("estimate.own_or_rent", F.lit(UNKNOWN_TENURE)).alias(
                "own_or_rent"
            ),
            "records",
        )
    )


def build_households(tables: Tables, thresholds: Thresholds) -> DataFrame:
    """Aggregate the number of people and shop accounts, total spend and highest income per complete address."""
    residents = clean_customer_records(tables, "est_income").filter(
        all_not_null(ADDRESS_COLUMNS)
    )
    people = (
        residents.groupBy(*IDENTITY_COLUMNS)
        .agg(F.max("est_income").alias("income"))
        .select(*ADDRESS_COLUMNS, "income")
    )
    accounts = (
        residents.filter(F.col("source") != "C")
        .select(*ADDRESS_COLUMNS, "source", "id")
        .distinct()
    )
    spend = account_spend(entries(tables)).withColumnRenamed("custid", "id")
    exceeds_spend_threshold = F.col("purchases") > thresholds.transaction_threshold
    exceeds_income_threshold = F.coalesce(
        F.col("top_income") > thresholds.income_threshold, F.lit(False)
    )
    return (
        union_by_name([people, lookup_join(accounts, spend, ["source", "id"], "left")])
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.count_if(F.isnull("source")).alias("people"),
            F.count("source").alias("accounts"),
            total("spend").alias("purchases"),
            F.max("income").alias("top_income"),
        )
        .withColumn("qualifies", exceeds_spend_threshold | exceeds_income_threshold)
    )
