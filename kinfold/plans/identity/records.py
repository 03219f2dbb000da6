"""Customer records from all three sources in one table. An *account* is a (``source``, ``id``) pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, normalized_identity_columns
from kinfold.functions.nulls import all_not_null
from kinfold.operators.frames import select_without_pushdown, union_by_name
from kinfold.sources import layouts
from kinfold.sources.tables import Tables

SOURCE_LAYOUTS = {
    "A": layouts.A_CUSTOMERS,
    "B": layouts.B_CUSTOMERS,
    "C": layouts.CUST_INFO,
}

_REVIEW_ID_COLUMNS = {"A": "a_custid", "B": "b_custid", "C": "c_id"}


def union_customer_records(tables: Tables) -> DataFrame:
    """Union the stored customer rows with ``source`` and ``id``. Columns missing from a source are null."""
    return union_by_name(
        tables[layout.table]
        .withColumnRenamed(layout.columns[0], "id")
        .withColumn("source", F.lit(source))
        for source, layout in SOURCE_LAYOUTS.items()
    )


def clean_customer_records(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return ``source``, ``id``, the normalized identity columns and any ``extra_columns`` for every customer row."""
    return select_without_pushdown(
        union_customer_records(tables),
        "source",
        "id",
        *normalized_identity_columns(),
        *extra_columns
    )


def is_complete() -> Column:
    """Return whether all name and address columns of a cleaned record are non-null."""
    return all_not_null(IDENTITY_COLUMNS)


def account() -> Column:
    """Return a record's account as a struct that sorts by source, then by id."""
    return F.struct("source", "id").alias("account")


def reviewed_accounts() -> Column:
    """Return the accounts referenced by a ``match_reviews`` row as an array ordered by source."""
    accounts = [
        F.when(
            F.isnotnull(column),
            F.struct(F.lit(source).alias("source"), F.col(column).alias("id")),
        )
        for source, column in _REVIEW_ID_COLUMNS.items()
    ]
    return F.array_compact(F.array(*accounts))
