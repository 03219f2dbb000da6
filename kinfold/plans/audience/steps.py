"""Each step of the audience pipeline as a standalone job, for tracing why a customer is included or excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import numbers
from kinfold.functions.identity import IDENTITY_COLUMNS
from kinfold.operators.frames import union_by_name
from kinfold.operators.ranking import top_n_rows
from kinfold.plans.audience import answers, income, spend
from kinfold.plans.audience.selection import Audience, member_id, member_source
from kinfold.plans.ledger.entries import (
    LEDGER_TABLES,
    get_shop_entries,
    normalize_shop_rows,
)
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.tables import StoredTables

_SOURCE_ID_COLUMNS = ("a_id", "b_id", "c_id")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price times quantity for every row of both ledgers, without applying signs or discounts."""
    tables = StoredTables(spark, data_dir)
    transactions = union_by_name(
        normalize_shop_rows(tables[ledger], source)
        for source, ledger in LEDGER_TABLES.items()
    )
    return transactions.select(
        "source",
        "transid",
        "custid",
        "quantity",
        "price",
        numbers.line_amount().alias("amount"),
    )


def filter_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep shop A's purchases and returns, the only rows that count towards spend."""
    entries = get_shop_entries(StoredTables(spark, data_dir)["a_transactions"], "A")
    return entries.select("transid", "transtype", "custid", "quantity", "price")


def sum_purchases_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchases per shop A customer, omitting customers with none."""
    return join_purchases_returns(spark, data_dir).select("custid", "bought").dropna()


def sum_returns_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum returns per shop A customer, omitting customers with none."""
    return join_purchases_returns(spark, data_dir).select("custid", "returned").dropna()


def sum_purchases_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchases per shop B customer id."""
    return Audience(StoredTables(spark, data_dir)).b_totals.withColumnRenamed(
        "spend", "sum_b"
    )


def join_purchases_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase and return totals per shop A customer, with null for a missing total."""
    return spend.sum_purchases_and_returns(
        StoredTables(spark, data_dir)["a_transactions"]
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase and return totals per shop A customer, with 0 for a missing total."""
    return spend.fill_nulls_with_zero(
        join_purchases_returns(spark, data_dir), "bought", "returned"
    )


def net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each shop A customer's returns from their purchases. The result may be negative."""
    return fill_zero(spark, data_dir).withColumn(
        "sum_a", F.col("bought") - F.col("returned")
    )


def join_customers_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join net spend to shop A's customer rows, dropping unmatched rows on either side."""
    tables = StoredTables(spark, data_dir)
    return spend.join_a_customer_totals(
        tables["a_customers"], Audience(tables).a_totals
    )


def join_customers_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shop B's customer rows to its totals, keeping unmatched totals."""
    tables = StoredTables(spark, data_dir)
    return spend.join_b_customer_totals(
        tables["b_customers"], Audience(tables).b_totals
    )


def filter_spend_a(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the customers whose net spend in shop A alone exceeds the threshold."""
    return join_customers_a(spark, data_dir).filter(
        F.col("sum_a") > thresholds.transaction_threshold
    )


def filter_spend_b(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the accounts, with or without a customer row, whose spend in shop B alone exceeds the threshold."""
    return join_customers_b(spark, data_dir).filter(
        F.col("sum_b") > thresholds.transaction_threshold
    )


def audit_join_a(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare row counts for inner and outer joins of shop A's totals with its qualifying customers."""
    tables = StoredTables(spark, data_dir)
    totals = Audience(tables).a_totals
    threshold = thresholds.transaction_threshold
    return spend.compare_join_types(
        totals, tables["a_customers"], threshold, keeps_orphans=False
    )


def audit_join_b(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare row counts for inner and outer joins of shop B's totals with its qualifying accounts."""
    tables = StoredTables(spark, data_dir)
    totals = Audience(tables).b_totals
    threshold = thresholds.transaction_threshold
    return spend.compare_join_types(
        totals, tables["b_customers"], threshold, keeps_orphans=True
    )


def match_identity_ab(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Match both shops' buyers on exact name and address, and flag those who qualify only on combined spend."""
    threshold = thresholds.transaction_threshold
    only_combined = (F.col("purchases") > threshold) & (
        F.greatest("sum_a", "sum_b") <= threshold
    )
    return Audience(StoredTables(spark, data_dir)).matched.select(
        "a_id",
        "b_id",
        *IDENTITY_COLUMNS,
        "sum_a",
        "sum_b",
        "purchases",
        only_combined.alias("only_combined")
    )


def combined_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the spend of each pair of matched accounts, treating a missing shop as 0."""
    return Audience(StoredTables(spark, data_dir)).matched.select(
        "a_id", "b_id", "sum_a", "sum_b", "purchases"
    )


def filter_combined_spend(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the buyers whose spend across both shops exceeds the threshold."""
    spenders = Audience(StoredTables(spark, data_dir), thresholds).spenders
    return spenders.select("a_id", "b_id", *IDENTITY_COLUMNS, "purchases")


def top_spender(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find the buyer with the highest combined spend, including walk-in and anonymous accounts."""
    return answers.top_spender(Audience(StoredTables(spark, data_dir), thresholds))


def filter_income(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the income rows above the income threshold."""
    return income.filter_incomes_above(
        StoredTables(spark, data_dir)["cust_info"], thresholds.income_threshold
    )


def filter_vip_candidates(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the income rows above the VIP threshold, which are candidates for exclusion as top earners."""
    return income.filter_incomes_above(
        StoredTables(spark, data_dir)["cust_info"],
        income.get_vip_income_threshold(thresholds),
    )


def top_vips(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Rank the top earners excluded from the income branch."""
    candidates = filter_vip_candidates(spark, data_dir, thresholds).drop("own_or_rent")
    return top_n_rows(
        candidates,
        [F.desc("est_income"), "id", *IDENTITY_COLUMNS],
        thresholds.max_reject,
        "vip_rank",
    )


def anti_join_vip(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """List the income rows that still qualify once the top earners are removed."""
    return Audience(StoredTables(spark, data_dir), thresholds).earners


def top_income(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Find the highest remaining earner after the top earners are removed."""
    return answers.get_top_earner(Audience(StoredTables(spark, data_dir), thresholds))


def match_identity_c(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Match spenders to earners on exact name and address, before defaults are applied."""
    qualified = Audience(StoredTables(spark, data_dir), thresholds).qualified
    return qualified.select(
        *_SOURCE_ID_COLUMNS,
        *IDENTITY_COLUMNS,
        "preferred",
        "est_income",
        "own_or_rent",
        "purchases"
    )


def resolve_id(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Show each member's published id: the first non-null id from A, B and C."""
    return match_identity_c(spark, data_dir, thresholds).select(
        *_SOURCE_ID_COLUMNS, member_id()
    )


def tag_source(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Show which source each member's published id comes from."""
    return match_identity_c(spark, data_dir, thresholds).select(
        *_SOURCE_ID_COLUMNS, member_source()
    )


def fill_defaults(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Show each member's ``preferred`` and ``own_or_rent`` codes, with defaults applied for missing sources."""
    return shape_output(spark, data_dir, thresholds).select(
        "id", "source", "preferred", "own_or_rent"
    )


def shape_output(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Preview the audience in its twelve-column output schema, without writing anything."""
    return Audience(StoredTables(spark, data_dir), thresholds).members
