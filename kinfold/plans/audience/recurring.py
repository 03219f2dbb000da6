"""Scheduled audience job that incrementally applies deliveries to the tables, membership history and export."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.plans.audience.selection import Audience
from kinfold.plans.audience.stays import (
    OUTSET,
    build_membership_periods,
    build_record_log,
    build_spend_log,
    spending_from,
    compact_spend_log,
)
from kinfold.plans.maintenance.table import MaintainedTable, find_unmerged_files
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources import layouts
from kinfold.sources.archive import archive_files, list_archived_files
from kinfold.sources.export import write_export
from kinfold.sources.tables import CUSTOMER_BYTES, SCHEMAS, Tables
from kinfold.sources.versions import DraftVersion, Version, Versions
from kinfold.workspace import materialize, short_lived_tables, run_concurrently


def run_deliveries(
    spark: SparkSession,
    input_dir: str,
    output: str,
    thresholds: Thresholds = DEFAULTS,
    *,
    stored: Tables | None = None,
    until: date | None = None,
    strict: bool = False,
    newline_column: bool = False,
    record_length: int = layouts.RECORD_LENGTH,
) -> DataFrame:
    """Apply new deliveries, export the latest audience, and return the membership history.

    Ledger rows are appended without deduplication. Customer and income rows are upserted: all of an id's rows from
    one day replace its earlier rows. A file redelivered with the same name and content is applied only once, on its
    first delivery day. The result does not depend on how files are batched into runs, even if a file arrives after
    later days were applied. An interrupted run is safe to retry. Earlier ledger rows are never reread: balances are
    derived from each account's total and its daily sums since the first new delivery. Archived records from before
    that day are not read either.

    Args:
        spark: the Spark session.
        input_dir: directory with one folder per day, such as ``2024-01-31``, containing files of any of the five feeds.
        output: directory for the ``archive``, the ``export`` and ``tables`` (the five tables, quarantine and history).
        thresholds: the thresholds for qualifying for the audience. In the history, changes take effect on the day
            before the first new delivery.
        stored: optional snapshot of the five tables before any delivery. Only read on the first run.
        until: last delivery date to process. Later files are left for a subsequent run.
        strict: fail on a bad record instead of quarantining it. On failure, tables, history and export are unchanged.
        newline_column: add the thirteenth field that legacy readers expect.
        record_length: bytes per income record, including any trailing line break.
    """
    line_break_bytes = record_length - layouts.RECORD_LENGTH
    archive = archive_files(
        spark,
        input_dir,
        f"{output}/archive",
        line_break_bytes,
        until=until,
        strict=strict,
    )
    version_store = Versions(spark, f"{output}/tables")
    files = list_archived_files(spark, f"{output}/archive")
    first_day, last_day = (
        find_unmerged_files(version_store, files)
        .agg(F.min(_arrival_day()), F.max(_arrival_day()))
        .first()
    )
    # Compare the raw column with a date so that Parquet predicate pushdown skips records from earlier runs.
    is_recent = F.col("received_on") >= F.date_from_unix_date(F.lit(first_day))
    recent_records = {
        layout.feed: archive[layout.feed].filter(is_recent) for layout in layouts.FEEDS
    }
    table = MaintainedTable(
        layouts.FEEDS,
        partial(_initialize_from_stored, stored),
        partial(_merge_deliveries, thresholds, last_day),
    )
    table.catch_up(version_store, recent_records, files)
    if "history" not in version_store.current().tables:
        with short_lived_tables(), version_store.draft() as draft:
            _write_history(draft, thresholds, OUTSET)

    version = version_store.current()
    spend = version.read("totals").selectExpr(
        "source", "id AS custid", "amount AS spend"
    )
    audience = Audience(read_current_tables(version), thresholds, spend)
    write_export(audience.members, f"{output}/export", newline_column=newline_column)
    return version.read("history")


def read_current_tables(version: Version) -> Tables:
    """Read the five tables of a version published by :func:`run_deliveries`, in the format all plans accept."""
    return {
        layout.table: version.read(layout.table).drop("day") for layout in layouts.FEEDS
    }


def _initialize_from_stored(
    stored: Tables | None, draft: DraftVersion, _: Tables
) -> None:
    if stored is None:
        stored = {
            layout.table: draft.spark.createDataFrame([], SCHEMAS[layout.table])
            for layout in layouts.FEEDS
        }
    _apply_increment(draft, stored, F.lit(OUTSET), OUTSET)


def _merge_deliveries(
    thresholds: Thresholds, last_day: int, draft: DraftVersion, delivered: Tables
) -> None:
    log_increments = _apply_increment(draft, delivered, _arrival_day(), last_day)
    (first_day,) = (
        union_by_name(df.select("day") for df in log_increments)
        .agg(F.min("day"))
        .first()
    )
    if first_day is not None:
        # Also recompute the previous day: a late-arriving file can close a membership period whose stored
        # values come from a later day.
        _write_history(
            draft, thresholds, first_day - 1 if "history" in draft.tables else OUTSET
        )


def _write_history(draft: DraftVersion, thresholds: Thresholds, start: int) -> None:
    if start == OUTSET:
        existing_history = None
        spending = draft.read("spending")
    else:
        existing_history = draft.read("history")
        spending = spending_from(
            start,
            draft.read("totals"),
            draft.read("spending", since=_format_day_key(start + 1)),
        )
    draft.write(
        "history",
        build_membership_periods(
            draft.read("records"), spending, thresholds, start, existing_history
        ),
    )


def _arrival_day() -> Column:
    return F.unix_date("received_on")


def _format_day_key(day: int) -> str:
    """Format a day as a zero-padded string that sorts chronologically."""
    return f"{day - OUTSET:010d}"


def _apply_increment(
    draft: DraftVersion, rows: Tables, day: Column, last_day: int
) -> list[DataFrame]:
    """Apply rows dated up to ``last_day`` to the five tables, the logs and the totals; return the new log rows."""

    def upsert_customers(layout: layouts.Layout) -> None:
        key_columns = layout.columns[:1]
        updates = rows[layout.table].select(*layout.columns, day.alias("day"))
        row_count, first_day = updates.agg(F.count("*"), F.min("day")).first()
        if layout.table in draft.tables:
            # Matching rows older than the first delivered day are always replaced, so Parquet can skip them.
            existing_rows = materialize(
                draft.lookup(layout.table, updates).filter(F.col("day") >= first_day)
            )
            updates = union_by_name([updates, existing_rows])
            updates = lookup_join(
                updates,
                updates.groupBy(*key_columns).agg(F.max("day").alias("day")),
                [*key_columns, "day"],
                "semi",
            )
        draft.upsert(
            layout.table,
            updates.select(*layout.columns, "day"),
            key_columns,
            size=row_count * CUSTOMER_BYTES,
        )

    def append_transactions(layout: layouts.Layout) -> None:
        draft.append(
            layout.table, rows[layout.table].select(*layout.columns, "received_on")
        )

    def update_spending() -> DataFrame:
        new_spend = draft.append(
            "spending", build_spend_log(rows, day), until=_format_day_key(last_day)
        )
        draft.write(
            "totals",
            compact_spend_log(
                union_by_name([draft.read("totals"), new_spend])
                if "totals" in draft.tables
                else new_spend
            ),
        )
        return new_spend

    write_tasks = [
        partial(draft.append, "records", build_record_log(rows, day)),
        update_spending,
        *(partial(upsert_customers, layout) for layout in layouts.CUSTOMER_FEEDS),
        *(partial(append_transactions, layout) for layout in layouts.LEDGER_FEEDS),
    ]
    return run_concurrently(draft.spark, lambda task: task(), write_tasks)[:2]
