"""Sketch-based estimates of distinct buyers, percentiles and source overlap, plus heavy-hitter detection."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS
from kinfold.functions.numbers import MONEY_TYPE
from kinfold.operators.frames import union_by_name
from kinfold.operators.heavy_hitters import find_heavy_hitters
from kinfold.plans.identity.records import SOURCE_LAYOUTS, is_complete
from kinfold.plans.ledger.entries import (
    LEDGER_TABLES,
    get_account_entries,
    account_spend,
    filter_dated_entries,
    entries,
    is_return,
    month_start,
)
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize

# Sketches of 2**14 and 2**16 entries have standard errors of about 0.8% and 0.4%.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_distinct_buyers(tables: Tables) -> DataFrame:
    """Estimate distinct buyers per shop and month, and cumulatively by merging the monthly HyperLogLog sketches."""
    monthly = (
        filter_dated_entries(get_account_entries(tables))
        .filter(~is_return())
        .groupBy("source", month_start())
        .agg(
            F.count("*").alias("purchase_rows"),
            F.hll_sketch_agg("custid", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("source").orderBy("month_start")
    )
    return monthly.withColumns(
        {
            "buyers": F.hll_sketch_estimate("sketch"),
            "buyers_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def estimate_threshold_percentiles(
    tables: Tables, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of income and of each shop's spend per account. Each estimate is an observed value."""
    incomes = (
        tables["cust_info"]
        .select(F.lit("income"), F.col("est_income").cast(MONEY_TYPE))
        .dropna()
    )
    spends = account_spend(entries(tables)).select(
        F.concat(F.lit("spend_"), F.lower("source")), "spend"
    )
    values = materialize(incomes.union(spends).toDF("measure", "value"))
    values = values.withColumn("near", F.col("value").cast("double"))
    percentiles = F.percentile_approx(
        "near", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    estimates = (
        values.groupBy("measure")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percents)).alias("pct"),
            percentiles.alias("near"),
        )
        .select("measure", "value_count", F.inline(F.arrays_zip("pct", "near")))
    )
    # The sketch stores doubles, so join its estimates (one per measure and percentile) back to the exact values.
    return (
        values.join(F.broadcast(estimates), ["measure", "near"])
        .groupBy("measure", "pct", "value_count")
        .agg(F.min("value").alias("estimate"))
    )


def source_overlap(records: DataFrame) -> DataFrame:
    """For each pair of sources, estimate the distinct complete identities in each, their union and their intersection."""
    identity_hash = F.when(is_complete(), F.xxhash64(*IDENTITY_COLUMNS))
    sketches = records.agg(
        *(
            F.theta_sketch_agg(
                F.when(F.col("source") == name, identity_hash), _THETA_LG_NOM_ENTRIES
            ).alias(name)
            for name in SOURCE_LAYOUTS
        )
    )
    pair_estimates = [
        F.struct(
            F.lit(left).alias("left_source"),
            F.lit(right).alias("right_source"),
            F.theta_sketch_estimate(left).alias("left_people"),
            F.theta_sketch_estimate(right).alias("right_people"),
            F.theta_sketch_estimate(
                F.theta_union(left, right, _THETA_LG_NOM_ENTRIES)
            ).alias("either_people"),
            F.theta_sketch_estimate(F.theta_intersection(left, right)).alias(
                "shared_people"
            ),
        )
        for left, right in combinations(SOURCE_LAYOUTS, 2)
    ]
    return sketches.select(F.inline(F.array(*pair_estimates)))


def find_heavy_hitter_accounts(tables: Tables, min_share: float) -> DataFrame:
    """Return accounts with at least ``min_share`` of their ledger's rows. ``estimated_rows`` is an exact count."""
    return union_by_name(
        find_heavy_hitters(tables[ledger], "custid", min_share).select(
            F.lit(source).alias("source"), "*"
        )
        for source, ledger in LEDGER_TABLES.items()
    ).withColumnsRenamed({"rows": "estimated_rows", "total_rows": "ledger_rows"})
