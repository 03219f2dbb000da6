"""Audience aggregates, computed without building the joined rows.

An identity with a thousand rows in each source fans out to a billion audience rows. Reports need only counts,
sums and maxima, which can be derived from one sorted pass over the three thousand input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS
from kinfold.functions.nulls import all_not_null
from kinfold.functions.numbers import coalesce_amount
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import apply_with_skew_handling
from kinfold.operators.windows import GroupAggregates
from kinfold.plans.audience.selection import Audience, member_preference
from kinfold.workspace import materialize


def count_member_rows(audience: Audience) -> DataFrame:
    """Return one row per customer or income row that supplies members' ``source`` and ``id``.

    Each has its identity, ``preferred``, the number of audience ``rows`` attributed to it, their maximum
    ``purchases`` and ``est_income``, and the corresponding totals ``purchases_sum`` and ``income_sum``.
    """
    return count_stage_contributions(audience).filter(F.col("rows") > 0)


def count_stage_contributions(
    audience: Audience, spend_thresholds: Sequence[int] | None = None
) -> DataFrame:
    """Return every shop A, shop B and earner row with its contribution to each downstream stage.

    A joined row is attributed to the input row that would supply its id. In addition to the columns of
    :func:`count_member_rows`, the result has ``matched_rows``, ``matched_sum``, ``paired_rows`` (rows with both
    shops), ``spender_rows`` and ``spender_sum``. If given, ``spend_thresholds`` replaces the audience's own
    threshold, and each shop A row appears once per value, which is stored in ``limit``.
    """
    df = _with_identity_totals(
        audience, spend_thresholds or [audience.thresholds.transaction_threshold]
    )
    spend, threshold, b_rows, c_rows = (
        F.col(name) for name in ("spend", "limit", "b_rows", "c_rows")
    )
    is_paired = _is_source("A") & (b_rows > 0)
    is_unpaired = (_is_source("A") & (b_rows == 0)) | (
        _is_source("B") & F.isnull("best_a")
    )
    is_unpaired_spender = is_unpaired & (spend > threshold)
    df = df.withColumns(
        {
            "paired_rows": F.when(is_paired, b_rows).otherwise(0),
            "matched_rows": F.when(is_paired, b_rows).otherwise(
                is_unpaired.cast("int")
            ),
            "matched_sum": F.when(is_paired, spend * b_rows + F.col("b_sum")).when(
                is_unpaired, spend
            ),
            "spender_rows": F.when(is_paired, F.col("partners")).otherwise(
                is_unpaired_spender.cast("int")
            ),
            "spender_sum": F.when(
                is_paired, spend * F.col("partners") + F.col("partner_sum")
            ).when(is_unpaired_spender, spend),
            "purchases": F.when(is_paired, spend + F.col("best_b")).when(
                is_unpaired, spend
            ),
        }
    )
    max_spend = F.coalesce(F.col("best_a") + F.col("best_b"), "best_a", "best_b")
    is_income_only = _is_source("C") & (max_spend.isNull() | (max_spend <= threshold))
    fan_out = F.greatest(c_rows, F.lit(1))
    return df.select(
        "source",
        "id",
        "person.identity.*",
        member_preference(),
        "limit",
        "paired_rows",
        "matched_rows",
        "matched_sum",
        "spender_rows",
        "spender_sum",
        F.when(is_income_only, 1)
        .otherwise(F.col("spender_rows") * fan_out)
        .alias("rows"),
        "purchases",
        (F.col("spender_sum") * fan_out).alias("purchases_sum"),
        F.coalesce("est_income", "best_c").alias("est_income"),
        F.coalesce("est_income", F.col("spender_rows") * F.col("c_sum")).alias(
            "income_sum"
        ),
    )


def _with_identity_totals(
    audience: Audience, spend_thresholds: Sequence[int]
) -> DataFrame:
    """Union the rows of all three sources and add per-identity aggregates.

    Shop B rows are sorted by descending spend, and each shop A row is sorted among them by its shortfall from the
    threshold. The shop B rows before it are then exactly the ``partners`` with which it exceeds the threshold.
    """
    source_dfs = {
        "A": audience.a_side.withColumnRenamed("sum_a", "spend").withColumn(
            "limit", F.explode(F.lit(list(spend_thresholds)))
        ),
        "B": audience.b_side.withColumnRenamed("sum_b", "spend"),
        "C": audience.earners,
    }
    df = union_by_name(
        source_df.withColumnRenamed("custid", "id").withColumn("source", F.lit(source))
        for source, source_df in source_dfs.items()
    )
    # An identity with a null field matches nothing, so each such account forms its own group.
    fallback_key = F.when(~all_not_null(IDENTITY_COLUMNS), F.struct("source", "id"))
    df = df.withColumns(
        {
            "person": F.struct(
                F.struct(*IDENTITY_COLUMNS).alias("identity"),
                fallback_key.alias("loner"),
            ),
            "person_hash": F.xxhash64(*IDENTITY_COLUMNS),
            "place": F.when(_is_source("A"), F.col("spend") - F.col("limit")).otherwise(
                -F.col("spend")
            ),
            "limit": F.coalesce(
                "limit", F.lit(audience.thresholds.transaction_threshold)
            ),
            "tie_break": (
                F.monotonically_increasing_id() if audience.crowded else F.col("id")
            ),
        }
    ).drop(*IDENTITY_COLUMNS)
    a_spend, b_spend = (F.when(_is_source(source), F.col("spend")) for source in "AB")
    aggregates = GroupAggregates(
        by=["person_hash", "person"],
        order=["place", "source", "tie_break"],
        running={
            "partners": _is_source("B").cast("int"),
            "partner_sum": coalesce_amount(b_spend),
        },
        sums={
            "b_rows": _is_source("B").cast("int"),
            "b_sum": b_spend,
            "c_rows": _is_source("C").cast("int"),
            "c_sum": F.col("est_income").cast("decimal(38,0)"),
        },
        maxima={"best_a": a_spend, "best_b": b_spend, "best_c": F.col("est_income")},
    )
    if not audience.crowded:
        return aggregates.over_windows(df)
    return apply_with_skew_handling(
        materialize(df), aggregates.by, aggregates.over_windows, aggregates.over_ranges
    )


def _is_source(source: str) -> Column:
    return F.col("source") == source
