"""Jobs that incrementally apply archived deliveries to the stored tables.

When rerun with the same ``output``, a job resumes from the last committed version of its table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from kinfold.plans.maintenance import changes, merges, person_ids
from kinfold.plans.maintenance.table import MaintainedTable
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources import layouts
from kinfold.sources.layouts import RECORD_LENGTH, Layout, with_record_length
from kinfold.sources.staging import stage_feeds
from kinfold.sources.tables import StoredTables, Tables, write_table
from kinfold.sources.versions import Versions
from kinfold.workspace import resolve_output_folder


def upsert_a_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert shop A's delivered customers into its customer table, keeping the latest record per customer."""
    table = MaintainedTable(
        [layouts.A_CUSTOMERS], merges.start_customers, merges.merge_customers
    )
    return table.update(
        _open_version_store(spark, output, "customers"), StoredTables(spark, data_dir)
    ).drop("line_id")


def merge_ledger_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered ledger files into one ledger that holds each transaction's latest version."""
    table = MaintainedTable(
        layouts.LEDGER_FEEDS, merges.start_ledger, merges.merge_ledger
    )
    return table.update(
        _open_version_store(spark, output, "ledger"), StoredTables(spark, data_dir)
    ).drop("line_id")


def refresh_spend_totals(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Add unprocessed ledger files to the account totals and flag accounts that cross the spend threshold."""
    table = MaintainedTable(
        layouts.LEDGER_FEEDS, merges.start_totals, merges.merge_totals
    )
    totals = table.update(
        _open_version_store(spark, output, "spend_totals"),
        StoredTables(spark, data_dir),
    )
    return merges.with_threshold_crossings(totals, thresholds.transaction_threshold)


def income_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each person's income and tenure, storing undated estimates separately."""
    feeds = with_record_length(record_length, [layouts.CUST_INFO])
    table = MaintainedTable(feeds, merges.start_history, merges.merge_history)
    history = table.update(
        _open_version_store(spark, output, "income_history"),
        StoredTables(spark, data_dir),
    )
    return merges.build_scd2_history(history)


def stable_person_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Update the account-to-person mapping with all delivered records, keeping person ids stable."""
    feeds = with_record_length(record_length, layouts.CUSTOMER_FEEDS)
    table = MaintainedTable(feeds, person_ids.start_people, person_ids.merge_people)
    return table.update(
        _open_version_store(spark, output, "person_ids"), StoredTables(spark, data_dir)
    )


def b_customer_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report shop B's delivered customers who are new or whose name or address has changed."""
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "customer_changes")
    delivered = _stage_deliveries(spark, tables, [layouts.B_CUSTOMERS], folder)
    return changes.customer_changes(tables["b_customers"], delivered["b_customers"])


def audience_delta(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Write the audience additions, removals and updates caused by the deliveries."""
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "audience_delta")
    delivered = _stage_deliveries(
        spark, tables, with_record_length(record_length), folder
    )
    return write_table(
        changes.audience_delta(tables, delivered, thresholds), f"{folder}/differences"
    )


def _open_version_store(spark: SparkSession, output: str | None, name: str) -> Versions:
    return Versions(spark, resolve_output_folder(spark, output, name))


def _stage_deliveries(
    spark: SparkSession, tables: Tables, feeds: Collection[Layout], folder: str
) -> Tables:
    return stage_feeds(
        spark, {layout: tables[layout.feed] for layout in feeds}, f"{folder}/staged"
    )
