"""Spend branch of the audience pipeline: aggregate totals per shop, join them to customers and match across shops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.numbers import coalesce_amount, sum_or_zero, total
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import JoinFunction, lookup_join
from kinfold.plans.ledger.entries import is_return, get_shop_entries


def net_spend_by_customer(ledger: DataFrame, source: str) -> DataFrame:
    """Return net ``spend`` per ``custid`` for one shop. Customers with no purchases or returns are omitted."""
    shop_entries = get_shop_entries(ledger, source).filter(F.isnotnull("custid"))
    return shop_entries.groupBy("custid").agg(total("amount").alias("spend"))


def sum_purchases_and_returns(a_transactions: DataFrame) -> DataFrame:
    """Sum ``bought`` and ``returned`` per shop A customer. Each is null if there are no transactions of that type."""
    return (
        get_shop_entries(a_transactions, "A")
        .filter(F.isnotnull("custid"))
        .groupBy("custid")
        .agg(
            F.sum(F.when(~is_return(), F.col("amount"))).alias("bought"),
            F.sum(F.when(is_return(), -F.col("amount"))).alias("returned"),
        )
    )


def fill_nulls_with_zero(df: DataFrame, *amount_columns: str) -> DataFrame:
    """Replace nulls with 0 in the given amount columns."""
    return df.withColumns(
        {column: coalesce_amount(column) for column in amount_columns}
    )


def join_a_customer_totals(
    a_customers: DataFrame, totals: DataFrame, is_skewed: bool = True
) -> DataFrame:
    """Inner join shop A's customer rows to their totals as ``sum_a``. Totals without a customer are dropped.

    Set ``is_skewed`` if a customer id may be a hot key. Otherwise the join reuses the totals' partitioning.
    """
    customers = a_customers.select(
        "custid", *exact_identity_columns(), F.upper("preferred").alias("preferred")
    )
    totals = totals.select("custid", F.col("spend").alias("sum_a"))
    return (
        lookup_join(customers, totals, ["custid"])
        if is_skewed
        else customers.join(totals, "custid")
    )


def join_b_customer_totals(
    b_customers: DataFrame, totals: DataFrame, is_skewed: bool = True
) -> DataFrame:
    """Right join shop B's customer rows to their totals as ``sum_b``. Unmatched totals get a null identity."""
    customers = b_customers.select("custid", *exact_identity_columns())
    totals = totals.select("custid", F.col("spend").alias("sum_b"))
    if not is_skewed:
        return customers.join(totals, "custid", "right")
    # An outer join cannot split a hot custid across tasks, so compute matched and unmatched rows separately.
    matched = lookup_join(customers, totals, ["custid"])
    # Avoid an anti join: Catalyst would push it below the totals aggregation and scan the ledger a second time.
    customer_ids = (
        b_customers.select("custid").distinct().withColumn("known", F.lit(True))
    )
    unmatched = (
        totals.join(customer_ids, "custid", "left")
        .filter(F.isnull("known"))
        .drop("known")
    )
    return union_by_name([matched, unmatched])


def top_buyers_per_identity(
    buyers: DataFrame, amount_column: str, count: int
) -> DataFrame:
    """Return each identity's top ``count`` accounts in one shop. Its top cross-shop pairs use only these accounts."""
    rank = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(F.desc(amount_column), "custid")
    )
    accounts = buyers.dropDuplicates(["custid", *IDENTITY_COLUMNS, amount_column])
    return accounts.withColumn("rank", rank).filter(F.col("rank") <= count).drop("rank")


def join_buyers_by_identity(
    a_side: DataFrame, b_side: DataFrame, join_fn: JoinFunction
) -> DataFrame:
    """Full outer join both shops' buyers on exact identity and add their combined spend as ``purchases``."""
    a_side = a_side.withColumnRenamed("custid", "a_id")
    b_side = b_side.withColumnRenamed("custid", "b_id")
    joined = join_fn(a_side, b_side, IDENTITY_COLUMNS, "full")
    return fill_nulls_with_zero(joined, "sum_a", "sum_b").withColumn(
        "purchases", F.col("sum_a") + F.col("sum_b")
    )


def compare_join_types(
    totals: DataFrame, customers: DataFrame, threshold: int, keeps_orphans: bool
) -> DataFrame:
    """Compare the row counts of the inner and outer joins of a shop's totals with its rows above the threshold.

    Both counts are derived from the number of customer rows per total, so neither join is executed.
    ``keeps_orphans`` controls whether a total without a customer row can qualify, as in shop B.
    """
    totals_with_counts = totals.join(
        customers.groupBy("custid").agg(F.count("*").alias("rows")), "custid", "left"
    )
    above_threshold = F.col("spend") > threshold
    is_orphan = F.isnull("rows")
    if keeps_orphans:
        match_count = F.when(above_threshold, F.coalesce("rows", F.lit(1)))
        orphan_count = F.count_if(is_orphan & above_threshold).alias(
            "passing_without_customer"
        )
        below_threshold = ~above_threshold
    else:
        match_count = F.when(above_threshold, F.col("rows"))
        orphan_count = F.count_if(is_orphan).alias("without_customer")
        below_threshold = ~above_threshold & ~is_orphan
    return totals_with_counts.agg(
        F.count("*").alias("total_rows"),
        sum_or_zero(match_count).alias("inner_rows"),
        orphan_count,
        F.count_if(below_threshold).alias("below_threshold"),
        sum_or_zero(F.coalesce(match_count, F.lit(1))).alias("outer_rows"),
    ).withColumn("counts_equal", F.col("inner_rows") == F.col("outer_rows"))
