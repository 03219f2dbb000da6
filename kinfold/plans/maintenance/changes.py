"""Detect the changes that deliveries introduce, so that only deltas need to be sent downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import (
    ADDRESS_COLUMNS,
    IDENTITY_COLUMNS,
    NAME_COLUMNS,
    exact_identity_columns,
    concat_matching_names,
)
from kinfold.functions.nulls import all_not_null
from kinfold.functions.numbers import sum_or_zero
from kinfold.operators.frames import (
    max_row_per_key,
    select_without_pushdown,
    union_by_name,
)
from kinfold.operators.joins import lookup_join, upsert_by_key
from kinfold.plans.audience.selection import Audience
from kinfold.plans.audience.tallies import count_member_rows
from kinfold.plans.ledger.entries import account_spend, entries
from kinfold.settings import Thresholds
from kinfold.sources.layouts import CUSTOMER_FEEDS, Layout
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize


def customer_changes(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return customers whose latest delivered record is 'new' or 'changed', meaning it matches none of their stored rows.

    ``changed_columns`` lists the columns whose delivered value appears in none of those rows.
    """
    order_cols = ["received_on", "line_id"]
    latest_df = max_row_per_key(
        delivered_df.select("custid", *order_cols, *IDENTITY_COLUMNS),
        ["custid"],
        order_cols,
    ).drop(*order_cols)
    joined_df = lookup_join(
        stored_df.select("custid", F.struct(*exact_identity_columns()).alias("stored")),
        latest_df,
        ["custid"],
    )
    diff_df = joined_df.groupBy("custid").agg(
        F.bool_or(F.col("stored") == F.struct(*IDENTITY_COLUMNS)).alias("unchanged"),
        concat_matching_names(
            {
                name: ~F.bool_or(F.col("stored")[name].eqNullSafe(F.col(name)))
                for name in IDENTITY_COLUMNS
            }
        ).alias("changed_columns"),
    )
    change_kind = F.when(F.isnull("unchanged"), "new").when(
        ~F.col("unchanged"), "changed"
    )
    return (
        latest_df.join(diff_df, "custid", "left")
        .select(
            "custid",
            change_kind.alias("change_kind"),
            "changed_columns",
            *IDENTITY_COLUMNS,
        )
        .filter(F.isnotnull("change_kind"))
    )


def audience_delta(
    stored_tables: Tables, delivered_tables: Tables, thresholds: Thresholds
) -> DataFrame:
    """Return the audience members who have 'entered', 'left' or 'changed' after the deliveries are applied.

    Delivered ledger rows are appended and delivered customer rows are upserted by customer ID. The stored
    ledgers are scanned once and reused for both audiences.
    """
    old_spend_df = materialize(account_spend(entries(stored_tables)))
    new_spend_df = account_spend(
        union_by_name(
            [
                old_spend_df.withColumnRenamed("spend", "amount"),
                entries(delivered_tables),
            ]
        )
    )
    old_tables = {
        layout.table: _hash_customer_identities(stored_tables, layout)
        for layout in CUSTOMER_FEEDS
    }
    new_tables = {
        layout.table: upsert_by_key(
            old_tables[layout.table],
            _hash_customer_identities(delivered_tables, layout),
            layout.columns[:1],
        )
        for layout in CUSTOMER_FEEDS
    }
    audiences = {
        "before": Audience(old_tables, thresholds, old_spend_df),
        "after": Audience(new_tables, thresholds, new_spend_df),
    }
    members_df = union_by_name(
        count_member_rows(audience).select(
            "source", "id", F.struct("rows", "purchases", "est_income").alias(snapshot)
        )
        for snapshot, audience in audiences.items()
    )
    summary_df = members_df.groupBy("source", "id").agg(
        *(
            sum_or_zero(f"{snapshot}.rows").alias(f"rows_{snapshot}")
            for snapshot in audiences
        ),
        *(
            F.max(f"{snapshot}.purchases").alias(f"purchases_{snapshot}")
            for snapshot in audiences
        ),
        *(
            F.max(f"{snapshot}.est_income").alias(f"income_{snapshot}")
            for snapshot in audiences
        ),
    )
    before, after = (
        F.struct(f"rows_{snapshot}", f"purchases_{snapshot}", f"income_{snapshot}")
        for snapshot in audiences
    )
    change_kind = (
        F.when(F.col("rows_before") == 0, "entered")
        .when(F.col("rows_after") == 0, "left")
        .otherwise("changed")
    )
    return summary_df.filter(before != after).select(
        "source", "id", change_kind.alias("change_kind"), *summary_df.columns[2:]
    )


def _hash_customer_identities(tables: Tables, layout: Layout) -> DataFrame:
    """Replace each customer's name and address with two 64-bit hashes. Rows match as before but are much smaller."""
    hash_cols = {
        name: F.when(
            all_not_null(IDENTITY_COLUMNS),
            F.hex(F.xxhash64(F.lit(name), *exact_identity_columns())),
        )
        for name in NAME_COLUMNS
    }
    hashed_df = (
        tables[layout.table]
        .select(*layout.columns)
        .withColumns(hash_cols)
        .drop(*ADDRESS_COLUMNS)
    )
    return select_without_pushdown(hashed_df, "*").withColumns(
        dict.fromkeys(ADDRESS_COLUMNS, F.lit(""))
    )
