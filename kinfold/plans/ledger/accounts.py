"""Per-account spend and purchasing metrics over time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.numbers import MONEY_TYPE, total
from kinfold.operators.ranking import (
    assign_quantile_bucket,
    compute_quantile_boundaries,
)
from kinfold.plans.ledger.entries import (
    ACCOUNT_KEY,
    get_account_entries,
    filter_dated_entries,
    is_return,
    month_start,
)
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize

REPORTING_DAY = date(2024, 1, 1)


def trailing_year_spend(tables: Tables, threshold: int) -> DataFrame:
    """Return monthly, trailing twelve-month and lifetime spend for each account and active month."""
    monthly_df = (
        filter_dated_entries(get_account_entries(tables))
        .groupBy(*ACCOUNT_KEY, month_start())
        .agg(total("amount").alias("month_spend"))
    )
    # Pre-aggregation limits each window partition to one row per month, regardless of the account's entry count.
    month_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    return monthly_df.select(
        "*",
        F.sum("month_spend")
        .over(month_window.rangeBetween(-11, 0))
        .alias("trailing_spend"),
        F.sum("month_spend").over(month_window).alias("lifetime_spend"),
    ).withColumn("qualifies", F.col("trailing_spend") > threshold)


def buying_habits(tables: Tables, reporting_day: date) -> DataFrame:
    """Return ``recency_days``, ``purchase_days`` and net ``spend`` for accounts with a purchase before ``reporting_day``."""
    purchase_day = F.when(~is_return(), F.col("trans_day"))
    # Encode purchase days as one bitmap per 64 days to count distinct days without shuffling a row for each.
    day_bit = F.when(~is_return(), F.expr("shiftleft(1L, unix_date(trans_day) & 63)"))
    return (
        filter_dated_entries(get_account_entries(tables))
        .filter(F.col("trans_day") < reporting_day)
        .groupBy(*ACCOUNT_KEY, F.shiftright(F.unix_date("trans_day"), 6))
        .agg(
            F.max(purchase_day).alias("last_day"),
            F.bit_or(day_bit).alias("days"),
            total("amount").alias("amount"),
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.datediff(F.lit(reporting_day), F.max("last_day")).alias("recency_days"),
            F.sum(F.bit_count("days")).alias("purchase_days"),
            total("amount").alias("spend"),
        )
        .filter(F.col("purchase_days") > 0)
    )


def rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Add each account's exact quintile within its shop for recency, frequency and spend; 5 is best."""
    rfm_df = materialize(rfm_df)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("purchase_days"),
        "spend_score": F.col("spend"),
    }
    metrics_df = rfm_df.select(
        "source",
        *(
            metric.cast(MONEY_TYPE).alias(score_col)
            for score_col, metric in metrics.items()
        )
    )
    boundaries_df = (
        compute_quantile_boundaries(
            metrics_df.unpivot("source", list(metrics), "score", "merit"),
            ["source", "score"],
            "merit",
            5,
        )
        .groupBy("source")
        .pivot("score", list(metrics))
        .agg(F.first("cuts"))
    )
    # The boundaries have one row per shop, so they are safe to broadcast.
    return rfm_df.join(F.broadcast(boundaries_df), "source").withColumns(
        {
            score_col: assign_quantile_bucket(metric, score_col)
            for score_col, metric in metrics.items()
        }
    )
