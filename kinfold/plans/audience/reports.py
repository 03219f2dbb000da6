"""Audience reports: row count funnel, spend reconciliation, member breakdowns and threshold sensitivity."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.nulls import all_not_null
from kinfold.functions.numbers import sum_or_zero, total
from kinfold.functions.text import trim
from kinfold.operators.frames import union_by_name
from kinfold.operators.ranking import (
    assign_quantile_bucket,
    compute_quantile_boundaries,
)
from kinfold.plans.audience import income
from kinfold.plans.audience.selection import Audience, member_source
from kinfold.plans.audience.tallies import count_member_rows, count_stage_contributions
from kinfold.plans.ledger.entries import ACCOUNT_KEY, account_spend, entries, is_return
from kinfold.settings import Thresholds
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize


def build_funnel_report(tables: Tables, thresholds: Thresholds) -> DataFrame:
    """Return the row count after each stage of the audience pipeline."""
    audience = Audience(tables, thresholds, materialize(account_spend(entries(tables))))
    above_income_threshold = F.col("est_income") > thresholds.income_threshold
    stage_counts = [
        audience.a_totals.agg(F.count("*").alias("a_totals")),
        audience.b_totals.agg(F.count("*").alias("b_totals")),
        income.earner_decisions(tables["cust_info"], thresholds).agg(
            F.count_if(above_income_threshold).alias("income_passes"),
            F.count_if(
                F.col("est_income") > income.get_vip_income_threshold(thresholds)
            ).alias("vip_candidates"),
            F.count_if(above_income_threshold & ~F.col("kept")).alias("vip_removed"),
        ),
        count_stage_contributions(audience).agg(
            F.count_if(F.col("source") == "A").alias("a_side"),
            F.count_if(F.col("source") == "B").alias("b_side"),
            F.count_if(F.col("source") == "C").alias("earners"),
            sum_or_zero("matched_rows").alias("matched"),
            sum_or_zero("paired_rows").alias("in_both"),
            sum_or_zero("spender_rows").alias("spenders"),
            sum_or_zero("rows").alias("audience"),
        ),
    ]
    return union_by_name(
        df.unpivot([], df.columns, "stage", "row_count") for df in stage_counts
    )


def build_reconciliation_report(tables: Tables, thresholds: Thresholds) -> DataFrame:
    """Return the total spend after each step from the ledgers to the audience, and its change from the previous step."""
    account_totals = materialize(
        entries(tables)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            total(F.when(~is_return(), F.col("amount"))).alias("bought"),
            total("amount").alias("spend"),
        )
    )
    audience = Audience(
        tables, thresholds, account_totals.filter(F.isnotnull("custid"))
    )
    matched_a_totals = audience.a_totals.join(
        tables["a_customers"].select("custid").distinct(), "custid", "semi"
    )
    step_totals = [
        account_totals.agg(
            total("bought").alias("purchases"),
            total("spend").alias("net_of_returns"),
            total(F.when(F.isnotnull("custid"), F.col("spend"))).alias("with_custid"),
        ),
        union_by_name([matched_a_totals, audience.b_totals]).agg(
            total("spend").alias("with_customer")
        ),
        count_stage_contributions(audience).agg(
            total("matched_sum").alias("matched"),
            total("spender_sum").alias("above_threshold"),
            total("purchases_sum").alias("audience"),
        ),
    ]
    step_names = [name for df in step_totals for name in df.columns]
    return (
        union_by_name(
            df.unpivot([], df.columns, "step_name", "total") for df in step_totals
        )
        .select(
            F.array_position(F.lit(step_names), F.col("step_name"))
            .cast("int")
            .alias("step_no"),
            "*",
        )
        .withColumn(
            "difference",
            F.col("total") - F.lag("total").over(Window.orderBy("step_no")),
        )
    )


def summarize_by_region(audience: Audience) -> DataFrame:
    """Roll up member counts by qualifying criterion, spend and mean income per district, per province and overall."""
    has_spend = F.isnotnull("purchases")
    has_income = F.isnotnull("est_income")
    row_count = F.col("rows")
    count_exprs = {
        "members": row_count,
        "by_spend": F.when(~has_income, row_count),
        "by_income": F.when(~has_spend, row_count),
        "by_both": F.when(has_spend & has_income, row_count),
    }
    sum_exprs = {
        **count_exprs,
        "purchases": F.col("purchases_sum"),
        "income_sum": F.col("income_sum"),
    }
    district_totals = (
        count_member_rows(audience)
        .groupBy(
            *(
                F.coalesce(trim(name), F.lit("")).alias(name)
                for name in ("voivodship", "district")
            )
        )
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    )
    region_columns = ("region_level", "voivodship", "district")
    rollup_levels = F.expr(
        "stack(3, 'district', voivodship, district, 'voivodship', voivodship, '', 'total', '', '')"
    )
    # An empty audience has no districts to roll up, so add a placeholder to guarantee a grand total row.
    total_placeholder = (
        district_totals.sparkSession.range(1)
        .select(F.lit("total"), F.lit(""), F.lit(""))
        .toDF(*region_columns)
    )
    mean_income = F.try_divide(
        F.sum("income_sum").cast("double"),
        sum_or_zero("by_income") + sum_or_zero("by_both"),
    )
    return (
        union_by_name(
            [
                district_totals.select(
                    rollup_levels.alias(*region_columns), *sum_exprs
                ),
                total_placeholder,
            ]
        )
        .groupBy(*region_columns)
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_exprs),
            total("purchases").alias("purchases"),
            mean_income.alias("mean_income"),
        )
    )


def build_threshold_grid(
    tables: Tables,
    thresholds: Thresholds,
    income_thresholds: Sequence[int],
    spend_thresholds: Sequence[int],
) -> DataFrame:
    """Return the exact audience size for every combination of income and spend threshold.

    Each identity is aggregated to a profile: its spender row count per spend threshold and its earner row count
    per income threshold. There are few distinct profiles, and only those are exploded across the grid. Any VIP
    that a higher income threshold stops excluding fails that threshold anyway, so VIP exclusion runs only once.
    """
    broadest_audience = Audience(
        tables,
        replace(
            thresholds,
            income_threshold=min(income_thresholds),
            transaction_threshold=min(spend_thresholds),
        ),
    )
    # A zero-weight profile ensures that combinations with no members still appear in the output.
    placeholder_profile = (
        tables["cust_info"].sparkSession.range(1).select(F.lit(0).alias("identities"))
    )
    grid = (
        union_by_name(
            [
                _count_identities_by_profile(
                    broadest_audience, income_thresholds, spend_thresholds
                ),
                placeholder_profile,
            ]
        )
        .select(
            "*",
            F.posexplode(F.lit(list(income_thresholds)).cast("array<bigint>")).alias(
                "row", "income_threshold"
            ),
        )
        .select(
            "*",
            F.posexplode(F.lit(list(spend_thresholds)).cast("array<bigint>")).alias(
                "column", "transaction_threshold"
            ),
        )
    )
    a_count = F.get("a", "column")
    b_count = F.get("b", "column")
    c_count = F.get("c", "row")
    weight = F.col("identities")
    from_a, from_b = (
        sum_or_zero(weight * spender_count * F.greatest(c_count, F.lit(1)))
        for spender_count in (a_count, b_count)
    )
    from_c = sum_or_zero(F.when(a_count + b_count == 0, weight * c_count))
    return grid.groupBy("income_threshold", "transaction_threshold").agg(
        (from_a + from_b + from_c).alias("members"),
        from_a.alias("from_a"),
        from_b.alias("from_b"),
        from_c.alias("from_c"),
    )


def top_spenders_by_region(audience: Audience, count: int) -> DataFrame:
    """Return the top ``count`` spenders per province by combined spend. Each task emits only its local top rows."""
    sort_order = (
        F.desc("purchases"),
        F.asc_nulls_last("a_id"),
        F.asc_nulls_last("b_id"),
    )
    rank = F.row_number().over(Window.partitionBy("voivodship").orderBy(*sort_order))
    return (
        audience.best_spenders(count)
        .select(trim("voivodship").alias("voivodship"), "a_id", "b_id", "purchases")
        .filter(F.col("voivodship") != "")
        .distinct()
        .select("voivodship", rank.alias("spend_rank"), "a_id", "b_id", "purchases")
        .filter(F.col("spend_rank") <= count)
    )


def spend_by_income_band(audience: Audience, num_bands: int) -> DataFrame:
    """Aggregate spend by exact income quantile for people whose full name, address and income are known."""
    incomes = audience.tables["cust_info"].select(
        *exact_identity_columns(), "est_income"
    )
    # A person's highest combined spend is the sum of their maximum total in each shop, so no join is needed.
    people = materialize(
        union_by_name([incomes, audience.a_side, audience.b_side])
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.max("est_income").alias("income"),
            F.max("sum_a").alias("sum_a"),
            F.max("sum_b").alias("sum_b"),
        )
        .filter(
            F.isnotnull("income") & ~F.array_contains(F.array(*IDENTITY_COLUMNS), "")
        )
        .select(
            "income",
            F.coalesce(F.col("sum_a") + F.col("sum_b"), "sum_a", "sum_b").alias(
                "spend"
            ),
        )
    )
    boundaries = (
        compute_quantile_boundaries(people, [], "income", num_bands)
        .select("cuts")
        .scalar()
    )
    return (
        people.withColumn("cuts", boundaries)
        .groupBy(assign_quantile_bucket(F.col("income"), "cuts").alias("income_band"))
        .agg(
            F.count("*").alias("people"),
            F.count("spend").alias("buyers"),
            F.count_if(
                F.coalesce("spend", F.lit(0))
                > audience.thresholds.transaction_threshold
            ).alias("spenders"),
            F.min("income").alias("min_income"),
            F.max("income").alias("max_income"),
            total("spend").alias("total_spend"),
        )
    )


def _count_identities_by_profile(
    audience: Audience,
    income_thresholds: Sequence[int],
    spend_thresholds: Sequence[int],
) -> DataFrame:
    """Count ``identities`` for each combination of the per-threshold row counts in ``a``, ``b`` and ``c``."""
    if audience.crowded:
        spenders = count_stage_contributions(audience, spend_thresholds).select(
            *IDENTITY_COLUMNS, "source", "purchases", "limit", "spender_rows"
        )
        a_row_counts = [
            F.when(F.col("limit") == threshold, F.col("spender_rows"))
            for threshold in spend_thresholds
        ]
    else:
        spenders = audience.spenders.select(
            *IDENTITY_COLUMNS, member_source(), "purchases"
        )
        a_row_counts = [
            (F.col("purchases") > threshold).cast("int")
            for threshold in spend_thresholds
        ]
    is_source_a = F.col("source") == "A"
    b_spend = F.when(F.col("source") == "B", F.col("purchases"))
    # An identity containing a null never matches in a join, so group its spenders and earners separately.
    null_key_group = F.when(~all_not_null(IDENTITY_COLUMNS), F.col("source"))
    return (
        union_by_name(
            [spenders, audience.earners.select(*IDENTITY_COLUMNS, "est_income")]
        )
        .groupBy(*IDENTITY_COLUMNS, null_key_group)
        .agg(
            F.array(
                *(
                    sum_or_zero(F.when(is_source_a, row_count))
                    for row_count in a_row_counts
                )
            ).alias("a"),
            F.array(
                *(F.count_if(b_spend > threshold) for threshold in spend_thresholds)
            ).alias("b"),
            F.array(
                *(
                    F.count_if(F.col("est_income") > threshold)
                    for threshold in income_thresholds
                )
            ).alias("c"),
        )
        .groupBy("a", "b", "c")
        .agg(F.count("*").alias("identities"))
    )
