"""Initial load and incremental merge logic for each maintained table.

Delivered rows carry the lineage columns ``file_name``, ``line_id`` and ``received_on``. Each table retains enough
lineage to resolve later conflicts, so deliveries can be applied in any order. A merge looks up and rewrites only
the rows for the delivered keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.dates import iso_day
from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.numbers import MONEY_TYPE, total
from kinfold.operators.frames import (
    max_row_per_key,
    union_by_name,
    uppercase_string_columns,
)
from kinfold.operators.joins import has_hot_key
from kinfold.plans.ledger.entries import (
    ACCOUNT_KEY,
    LEDGER_TABLES,
    TRANSACTION_FIELDS,
    account_spend,
    entries,
    normalize_shop_rows,
)
from kinfold.sources.layouts import CUST_INFO
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion
from kinfold.workspace import materialize

_TRANSACTION_KEY = ("source", "transid")
_ESTIMATE_COLUMNS = ("est_income", "own_or_rent")

# Approximate size of a ledger row in Parquet.
_TRANSACTION_BYTES = 16


def start_customers(draft: DraftVersion, stored: Tables) -> None:
    """Initialize the merge target from shop A's stored customers."""
    customers = stored["a_customers"].select(
        "custid",
        *exact_identity_columns(),
        F.upper("preferred").alias("preferred"),
        F.lit("kept").alias("merge_action"),
        F.lit(None).cast("date").alias("updated_on"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    draft.upsert("rows", customers, ["custid"])


def merge_customers(draft: DraftVersion, delivered: Tables) -> None:
    """Upsert the latest record for each delivered ``custid``, replacing all existing rows for that key."""
    was_stored = F.bool_or(F.col("merge_action") != "inserted")
    latest = (
        _union_existing_rows(
            draft,
            delivered["a_customers"].withColumnRenamed("received_on", "updated_on"),
        )
        .groupBy("custid")
        .agg(
            F.max(
                F.struct(
                    "updated_on",
                    "line_id",
                    F.struct(*IDENTITY_COLUMNS, "preferred").alias("line"),
                )
            ).alias("winner"),
            F.when(was_stored, "replaced").otherwise("inserted").alias("merge_action"),
        )
        .select(
            "custid",
            "winner.line.*",
            "merge_action",
            "winner.updated_on",
            "winner.line_id",
        )
    )
    draft.upsert("rows", latest, ["custid"])


def start_ledger(draft: DraftVersion, stored: Tables) -> None:
    """Initialize the merge target from both stored ledgers, deduplicated by transaction key."""
    ledgers = {
        ledger: stored[ledger].withColumn("line_id", F.lit(None).cast("bigint"))
        for ledger in LEDGER_TABLES.values()
    }
    _upsert_transactions(draft, uppercase_string_columns(_transactions(ledgers)))


def merge_ledger(draft: DraftVersion, delivered: Tables) -> None:
    """Upsert the delivered transactions, keeping the most recently received version of each."""
    _upsert_transactions(draft, _transactions(delivered))


def start_totals(draft: DraftVersion, stored: Tables) -> None:
    """Initialize each account's totals from its stored spend, with ``spend_added`` set to zero."""
    initial_spend = account_spend(entries(stored)).withColumnRenamed(
        "spend", "spend_before"
    )
    draft.upsert(
        "rows",
        initial_spend.withColumn("spend_added", F.lit(0).cast(MONEY_TYPE)),
        ACCOUNT_KEY,
    )


def merge_totals(draft: DraftVersion, delivered: Tables) -> None:
    """Add delivered entries to the totals. This is not idempotent, so the caller must pass each file only once."""
    added_spend = materialize(
        account_spend(entries(delivered)).withColumnRenamed("spend", "spend_added")
    )
    sums = (total(name).alias(name) for name in ("spend_before", "spend_added"))
    draft.upsert(
        "rows",
        _union_existing_rows(draft, added_spend).groupBy(*ACCOUNT_KEY).agg(*sums),
        ACCOUNT_KEY,
    )


def with_threshold_crossings(totals: DataFrame, threshold: int) -> DataFrame:
    """Add ``spend_after`` and the direction of any threshold ``crossing``: 'up', 'down' or 'none'."""
    was_above = F.col("spend_before") > threshold
    is_above = F.col("spend_after") > threshold
    return totals.withColumn(
        "spend_after", F.col("spend_before") + F.col("spend_added")
    ).withColumn(
        "crossing",
        F.when(is_above & ~was_above, "up")
        .when(was_above & ~is_above, "down")
        .otherwise("none"),
    )


def start_history(draft: DraftVersion, stored: Tables) -> None:
    """Initialize the history with one estimate per id and day, flagging those that start a new version."""
    draft.append("set_aside", _filter_undated(stored["cust_info"]))
    draft.upsert("rows", _build_timeline(_filter_dated(stored["cust_info"])), ["id"])


def merge_history(draft: DraftVersion, delivered: Tables) -> None:
    """Merge estimates by date. Unchanged days are retained because a late-arriving estimate may fall between them."""
    draft.append("set_aside", _filter_undated(delivered["cust_info"]))
    draft.upsert(
        "rows",
        _build_timeline(
            _union_existing_rows(draft, _filter_dated(delivered["cust_info"]))
        ),
        ["id"],
    )


def build_scd2_history(timeline: DataFrame) -> DataFrame:
    """Return one row per period of unchanged income and tenure, from ``valid_from`` to ``valid_to`` (exclusive)."""
    return timeline.filter("starts_version").select(
        "id",
        F.col("day").alias("valid_from"),
        "valid_to",
        *_ESTIMATE_COLUMNS,
        F.isnull("valid_to").alias("is_current"),
    )


def _union_existing_rows(draft: DraftVersion, changes: DataFrame) -> DataFrame:
    return union_by_name([draft.lookup("rows", changes), changes])


def _filter_undated(estimates: DataFrame) -> DataFrame:
    return estimates.select(*CUST_INFO.columns).filter(
        iso_day(F.col("info_date")).isNull()
    )


def _transactions(ledgers: Tables) -> DataFrame:
    rows = union_by_name(
        normalize_shop_rows(ledgers[ledger], source)
        for source, ledger in LEDGER_TABLES.items()
    )
    return rows.select(*_TRANSACTION_KEY, *TRANSACTION_FIELDS, "received_on", "line_id")


def _upsert_transactions(draft: DraftVersion, rows: DataFrame) -> None:
    """Upsert transactions, using a single shuffle to both pick the latest versions and partition the table."""
    if has_hot_key(rows, F.xxhash64(*_TRANSACTION_KEY)):
        rows = materialize(_get_latest_versions(rows, _TRANSACTION_KEY))
    versions = _union_existing_rows(draft, rows) if "rows" in draft.tables else rows
    draft.upsert(
        "rows",
        versions,
        _TRANSACTION_KEY,
        size=rows.count() * _TRANSACTION_BYTES,
        settle=_get_latest_versions,
    )


def _get_latest_versions(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return max_row_per_key(rows, by, ["received_on", "line_id", *TRANSACTION_FIELDS])


def _filter_dated(estimates: DataFrame) -> DataFrame:
    parsed = estimates.select(
        "id",
        iso_day(F.col("info_date")).alias("day"),
        "est_income",
        F.upper("own_or_rent").alias("own_or_rent"),
    )
    return parsed.filter(F.isnotnull("day"))


def _build_timeline(estimates: DataFrame) -> DataFrame:
    # Deduplicate to one row per calendar day to bound the window size, however many estimates an id has.
    daily = max_row_per_key(
        estimates.select("id", "day", *_ESTIMATE_COLUMNS),
        ["id", "day"],
        _ESTIMATE_COLUMNS,
    )
    day_window = Window.partitionBy("id").orderBy("day")
    later_days_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = F.struct(*_ESTIMATE_COLUMNS)
    flagged = daily.withColumn(
        "starts_version", ~values.eqNullSafe(F.lag(values).over(day_window))
    )
    return flagged.withColumn(
        "valid_to",
        F.min(F.when(F.col("starts_version"), F.col("day"))).over(later_days_window),
    )
