"""Multi-campaign audience selection, mailing list preparation and control group assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS
from kinfold.functions.nulls import all_not_null
from kinfold.functions.text import empty_to_null, squeeze, trim
from kinfold.operators.joins import (
    JoinFunction,
    RowFilter,
    join_above_threshold,
    lookup_join,
)
from kinfold.operators.ranking import compute_quantile_boundaries
from kinfold.plans.audience import income
from kinfold.plans.audience.selection import (
    Audience,
    join_spenders_to_earners,
    member_columns,
)
from kinfold.plans.audience.tallies import count_member_rows
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize


def campaign_audiences(tables: Tables) -> DataFrame:
    """Return the audience for every row of ``campaigns``, tagged with its ``campaign_id``.

    Transactions are aggregated and matched once for all campaigns, and a row is replicated only for the
    campaigns it qualifies for. A single income ranking is shared, because each campaign's top earners are
    always a prefix of it.
    """
    audience = Audience(tables)
    cust_info = tables["cust_info"]
    campaigns = tables["campaigns"]
    bounds = campaigns.agg(
        F.min("income_threshold"), F.min("vip_income"), F.max("max_reject")
    ).first()
    min_income_threshold, min_vip_income, max_reject = (value or 0 for value in bounds)
    incomes = income.filter_incomes_above(cust_info, min_income_threshold)
    ranked_incomes = lookup_join(
        incomes,
        income.top_earners(cust_info, min_vip_income, max_reject),
        ["id"],
        "left",
    )
    is_excluded = (F.col("best_rank") <= F.col("max_reject")) & (
        F.col("best_income") > F.col("vip_income")
    )

    def select_members(row_filter: RowFilter, join_fn: JoinFunction) -> DataFrame:
        spend_thresholds = campaigns.select("campaign_id", "transaction_threshold")
        spenders = join_above_threshold(
            audience.matched_part(row_filter, join_fn),
            "purchases",
            spend_thresholds,
            "transaction_threshold",
        )
        earners = join_above_threshold(
            row_filter(ranked_incomes), "est_income", campaigns, "income_threshold"
        )
        earners = earners.filter(~F.coalesce(is_excluded, F.lit(False))).select(
            *incomes.columns, "campaign_id"
        )
        return join_spenders_to_earners(
            spenders, earners, join_fn, "campaign_id"
        ).select("campaign_id", *member_columns())

    return audience.crowds.in_parts(select_members)


def build_mailing_list(audience: Audience) -> DataFrame:
    """Deduplicate an audience to one row per complete identity, after normalizing whitespace.

    Spend and income take the maximum of the merged rows rather than the sum, which would double-count them.
    """
    first_member = F.min(F.struct("source", "id"))
    return (
        count_member_rows(audience)
        .withColumns({name: empty_to_null(squeeze(name)) for name in IDENTITY_COLUMNS})
        .filter(all_not_null(IDENTITY_COLUMNS))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            first_member["source"].alias("source"),
            first_member["id"].alias("id"),
            F.min("preferred").alias("preferred"),
            F.max("est_income").alias("est_income"),
            F.max("purchases").alias("purchases"),
            F.sum("rows").alias("merged_rows"),
        )
    )


def get_unreachable_members(audience: Audience) -> DataFrame:
    """Return the rows that :func:`build_mailing_list` excludes because a name or address field is missing."""
    is_incomplete = F.exists(
        F.array(*IDENTITY_COLUMNS), lambda value: value.isNull() | (trim(value) == "")
    )
    return audience.narrowed(lambda df: df.filter(is_incomplete)).members


def assign_control_group(
    members: DataFrame, seed: int, num_buckets: int = 10
) -> DataFrame:
    """Assign exactly ``1 / num_buckets`` of each source's members, rounded up, to the 'control' arm.

    ``members`` has ``source``, ``id`` and the number of audience ``rows`` that each record represents. Members are
    ordered by a seeded hash, so the assignment does not depend on input order or partitioning.
    """
    hashed_members = materialize(
        members.groupBy("source", "id")
        .agg(F.sum("rows").alias("audience_rows"))
        .withColumn(
            "lot", F.struct(F.xxhash64(F.lit(seed), "source", "id").alias("draw"), "id")
        )
    )
    # Safe to broadcast: there is only one row per source.
    boundaries = F.broadcast(
        compute_quantile_boundaries(hashed_members, ["source"], "lot", num_buckets)
    )
    arm = F.when(F.col("lot") <= F.get("cuts", 0), "control").otherwise("target")
    return hashed_members.join(boundaries, "source").select(
        "source", "id", "audience_rows", arm.alias("arm")
    )
