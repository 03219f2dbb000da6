"""Analyse shop A's returns, adjustments and discounts, which audience selection does not validate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.dates import compact_day
from kinfold.functions.numbers import sum_or_zero, total
from kinfold.functions.text import is_full_match
from kinfold.operators.frames import max_row_per_key, union_by_name
from kinfold.operators.graphs import resolve_roots
from kinfold.operators.joins import lookup_join
from kinfold.plans.ledger.entries import is_return, get_shop_entries

# Deduplication keeps the copy of each transaction that sorts last by these columns.
_DEDUP_ORDER = ("received_on", "quantity", "custid", "transdate")


def validate_returns(ledger_df: DataFrame) -> DataFrame:
    """Validate each return against the purchase it references. ``status`` is the first failed check, or 'ok'."""
    entries_df = get_shop_entries(ledger_df, "A").select(
        "transid", *_DEDUP_ORDER, "returnid", "transtype"
    )
    returns_df = max_row_per_key(
        entries_df.filter(is_return()).drop("transtype"), ["transid"], _DEDUP_ORDER
    )
    purchases_df = (
        entries_df.filter(~is_return())
        .groupBy(F.col("transid").alias("returnid"))
        .agg(F.max(F.struct(*_DEDUP_ORDER)).alias("purchase"))
    )
    returned_purchases_df = (
        returns_df.groupBy("returnid")
        .agg(sum_or_zero("quantity").alias("units_back"))
        .join(purchases_df, "returnid")
    )
    days_to_return = F.datediff(
        compact_day(F.col("transdate")), compact_day(F.col("purchase.transdate"))
    )
    status = (
        F.when(F.isnull("returnid"), "no_reference")
        .when(F.isnull("purchase"), "unknown_purchase")
        .when(F.col("custid") != F.col("purchase.custid"), "other_customer")
        .when(days_to_return < 0, "before_purchase")
        .when(F.col("purchase.quantity") < F.col("units_back"), "over_returned")
        .otherwise("ok")
    )
    return lookup_join(returns_df, returned_purchases_df, ["returnid"], "left").select(
        "transid",
        "custid",
        "returnid",
        status.alias("status"),
        days_to_return.alias("days_to_return"),
    )


def correction_chains(ledger_df: DataFrame) -> DataFrame:
    """Resolve the root of each transaction that references another, and classify its chain as 'rooted', 'broken' or 'cycle'."""
    corrections_df = ledger_df.filter(F.isnotnull("returnid"))
    edges_df = corrections_df.groupBy(F.col("transid").alias("node")).agg(
        F.min("returnid").alias("parent")
    )
    # The iterative traversal only processes corrections. All IDs are scanned once to find the few dangling references.
    missing_ids_df = (
        union_by_name(
            [
                corrections_df.selectExpr("returnid AS end"),
                ledger_df.selectExpr("transid AS end", "true AS known"),
            ]
        )
        .groupBy("end")
        .agg((F.count("known") == 0).alias("missing"))
        .filter("missing")
    )
    return lookup_join(resolve_roots(edges_df), missing_ids_df, ["end"], "left").select(
        F.col("node").alias("transid"),
        F.when(F.isnull("end"), "cycle")
        .when(F.col("missing"), "broken")
        .otherwise("rooted")
        .alias("status"),
        F.col("end").alias("root_transid"),
        F.col("depth").cast("int"),
    )


def compute_discounted_spend(ledger_df: DataFrame, threshold: int) -> DataFrame:
    """Return net spend per customer with and without discounts. Only integer percentages from 0 to 100 are applied."""
    parsed_discount = F.when(
        is_full_match(F.col("discount"), "[0-9]+"),
        F.col("discount").try_cast("decimal(3,0)"),
    )
    discount_pct = F.when(parsed_discount <= 100, parsed_discount).otherwise(0)
    paid_fraction = ((100 - discount_pct) / 100).cast("decimal(3,2)")
    # Amounts have at most 29 digits. Casting to that precision keeps the product exact until it is rounded to cents.
    discounted_amount = F.round(
        F.col("amount").cast("decimal(29,2)") * paid_fraction, 2
    )
    return (
        get_shop_entries(ledger_df, "A")
        .filter(F.isnotnull("custid"))
        .groupBy("custid")
        .agg(
            total("amount").alias("sum_a"),
            total(discounted_amount).alias("discounted_sum"),
        )
        .withColumn(
            "drops_out",
            (F.col("sum_a") > threshold) & (F.col("discounted_sum") <= threshold),
        )
    )


def product_return_rates(ledger_df: DataFrame) -> DataFrame:
    """Compute units sold and returned, return rate, net sales and the most common return reason per product."""
    reason_totals_df = (
        get_shop_entries(ledger_df, "A")
        .groupBy(
            "prodid", F.when(is_return(), F.upper("reason")).alias("return_reason")
        )
        .agg(
            F.sum("quantity").alias("units"),
            total("amount").alias("amount"),
            F.count("*").alias("rows"),
        )
    )
    reason = F.col("return_reason")
    units_sold = sum_or_zero(F.when(reason.isNull(), F.col("units")))
    units_returned = sum_or_zero(F.when(reason.isNotNull(), F.col("units")))
    return reason_totals_df.groupBy("prodid").agg(
        units_sold.alias("units_sold"),
        units_returned.alias("units_returned"),
        F.when(units_sold > 0, units_returned / units_sold).alias("return_rate"),
        total("amount").alias("net_amount"),
        F.min(F.when(reason != "", F.struct(-F.col("rows"), reason)))[
            "return_reason"
        ].alias("top_reason"),
    )
