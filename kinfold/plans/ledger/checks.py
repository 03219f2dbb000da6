"""Data quality checks on ledger totals: late-arriving rows, unknown customers, duplicates and mismatched price units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.numbers import sum_or_zero, total
from kinfold.operators.frames import union_by_name
from kinfold.operators.ranking import compute_quantile_boundaries
from kinfold.plans.ledger.entries import (
    ACCOUNT_KEY,
    get_account_entries,
    filter_dated_entries,
    entries,
    is_return,
    month_start,
)
from kinfold.sources.tables import Tables

# Medians that differ by more than this factor suggest different units, such as złoty and grosze.
SUSPECT_PRICE_FACTOR = 10


def summarize_late_arrivals(tables: Tables) -> DataFrame:
    """Return net sales per shop and month: the amount at month end, the late-arriving amount and the restated total."""
    is_late = F.col("late")
    return (
        filter_dated_entries(entries(tables))
        .groupBy(
            "source",
            month_start(),
            (F.col("received_on") > F.last_day("trans_day")).alias("late"),
        )
        .agg(
            F.count("*").alias("rows"),
            total("amount").alias("amount"),
            F.max("received_on").alias("received_on"),
        )
        .groupBy("source", "month_start")
        .agg(
            sum_or_zero("rows").alias("entries"),
            sum_or_zero(F.when(is_late, F.col("rows"))).alias("late_entries"),
            total(F.when(~is_late, F.col("amount"))).alias("reported_amount"),
            total(F.when(is_late, F.col("amount"))).alias("late_amount"),
            total("amount").alias("restated_amount"),
            F.max("received_on").alias("settled_on"),
        )
    )


def orphan_spend(tables: Tables, threshold: int) -> DataFrame:
    """Return accounts with entries but no customer row. Only those in shop B can qualify for the audience, without a name."""
    customer_keys_df = union_by_name(
        tables[table].select(F.lit(source).alias("source"), "custid")
        for source, table in (("A", "a_customers"), ("B", "b_customers"))
    )
    accounts_df = (
        get_account_entries(tables)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("entries"),
            total("amount").alias("spend"),
            F.min("trans_day").alias("first_day"),
            F.max("trans_day").alias("last_day"),
        )
    )
    return accounts_df.join(
        customer_keys_df.distinct(), list(ACCOUNT_KEY), "anti"
    ).withColumn(
        "reaches_audience", (F.col("source") == "B") & (F.col("spend") > threshold)
    )


def repeated_transactions(tables: Tables) -> DataFrame:
    """Return duplicated transactions and the amount they add in excess of the most recently received copy."""
    payload = F.struct("custid", "quantity", "price", "transtype")
    latest_amount = F.max(F.struct("received_on", "amount"))["amount"]
    return (
        entries(tables)
        .groupBy("source", "transid")
        .agg(
            F.count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
            F.min("received_on").alias("first_received"),
            F.max("received_on").alias("last_received"),
            total("amount").alias("counted_amount"),
            (total("amount") - latest_amount).alias("excess_amount"),
        )
        .filter(F.col("copies") > 1)
    )


def compare_median_prices(tables: Tables) -> DataFrame:
    """Compare the shops' exact median purchase prices for every product that both sell."""
    sales_df = entries(tables).filter(
        ~is_return() & (F.col("price") > 0) & (F.col("prodid") != "")
    )
    medians_df = compute_quantile_boundaries(
        sales_df, ["prodid", "source"], "price", parts=2
    )
    a_median = F.col("a_median")
    b_median = F.col("b_median")
    return (
        medians_df.withColumn("source", F.lower("source"))
        .groupBy("prodid")
        .pivot("source", ["a", "b"])
        .agg(F.max("group_rows").alias("rows"), F.max(F.get("cuts", 0)).alias("median"))
        .dropna()
        .select(
            "prodid",
            "a_rows",
            "b_rows",
            a_median,
            b_median,
            (b_median.cast("double") / a_median.cast("double")).alias("price_ratio"),
            (
                F.greatest(a_median, b_median)
                > F.least(a_median, b_median) * SUSPECT_PRICE_FACTOR
            ).alias("suspect"),
        )
    )
