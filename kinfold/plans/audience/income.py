"""Income-based audience selection: high earners, excluding a capped number of top earners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import exact_identity_columns
from kinfold.operators.joins import lookup_join
from kinfold.operators.ranking import SMALL_ROW_THRESHOLD, top_n_rows
from kinfold.settings import Thresholds


def filter_incomes_above(cust_info: DataFrame, threshold: int) -> DataFrame:
    """Return the income rows strictly above ``threshold``, with identity columns in their exact-match form."""
    return cust_info.filter(F.col("est_income") > threshold).select(
        "id",
        *exact_identity_columns(),
        "est_income",
        F.upper("own_or_rent").alias("own_or_rent")
    )


def get_vip_income_threshold(thresholds: Thresholds) -> int:
    """Return the higher of the two income thresholds, since a top earner must exceed both."""
    return max(thresholds.income_threshold, thresholds.vip_income)


def top_earners(cust_info: DataFrame, threshold: int, max_rows: int) -> DataFrame:
    """Return the IDs of the top ``max_rows`` income rows above ``threshold``, with ``best_rank`` and ``best_income``.

    The limit applies to rows, so an ID with several high estimates occupies several ranks. Ties go to the lower ID.
    """
    candidates = cust_info.filter(F.col("est_income") > threshold).select(
        "id", "est_income"
    )
    ranked_df = top_n_rows(candidates, [F.desc("est_income"), "id"], max_rows, "rank")
    best_per_id = ranked_df.groupBy("id").agg(
        F.min("rank").alias("best_rank"), F.max("est_income").alias("best_income")
    )
    return F.broadcast(best_per_id) if max_rows <= SMALL_ROW_THRESHOLD else best_per_id


def earners(cust_info: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the income rows above the threshold, excluding every row with a top earner's ID."""
    excluded_earners = top_earners(
        cust_info, get_vip_income_threshold(thresholds), thresholds.max_reject
    )
    return lookup_join(
        filter_incomes_above(cust_info, thresholds.income_threshold),
        excluded_earners,
        ["id"],
        "anti",
    )


def earner_decisions(cust_info: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Label each income row with the reason :func:`earners` keeps or drops it."""
    excluded_earners = top_earners(
        cust_info, get_vip_income_threshold(thresholds), thresholds.max_reject
    )
    decision = (
        F.when(F.isnull("est_income"), "no_income")
        .when(F.col("est_income") <= thresholds.income_threshold, "below_threshold")
        .when(F.isnotnull("best_rank"), "vip_removed")
        .when(F.col("est_income") > thresholds.vip_income, "vip_beyond_cap")
        .otherwise("earner")
    )
    return (
        lookup_join(cust_info, excluded_earners, ["id"], "left")
        .select("id", "est_income", "info_date", decision.alias("decision"))
        .withColumn("kept", F.col("decision").isin("vip_beyond_cap", "earner"))
    )
