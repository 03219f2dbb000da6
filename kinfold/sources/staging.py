"""Load a feed's raw records into a staging table and a quarantine, in a single pass over the input."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources.layouts import Layout
from kinfold.sources.records import get_loaded_rows, parse_records, get_rejected_records
from kinfold.sources.tables import Tables, write_table
from kinfold.workspace import run_concurrently


class BadRecordError(ValueError):
    """Raised in strict mode when a feed contains a record that cannot be loaded."""


@dataclass(frozen=True)
class StagedFeed:
    """A staged feed. The ``outcome=loaded`` partition is the staging table and ``outcome=rejected`` the quarantine."""

    layout: Layout
    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid rows, with only the layout's columns."""
        return self.traced_rows.select(*self.layout.columns)

    @property
    def traced_rows(self) -> DataFrame:
        """The valid rows, with any lineage columns (file, line, received date) present in the input."""
        return get_loaded_rows(self.records)

    @property
    def quarantine(self) -> DataFrame:
        """The rejected records, with their rejection reason and raw bytes."""
        return get_rejected_records(self.records, self.layout)


def stage_feed(
    records: DataFrame, layout: Layout, folder: str, strict: bool = False
) -> StagedFeed:
    """Parse records and write them to ``<folder>/<table>``. In strict mode, a bad record raises before any write."""
    parsed_df = parse_records(records, layout)
    if strict:
        raise_if_rejected(get_rejected_records(parsed_df, layout))
    return StagedFeed(
        layout, write_table(parsed_df, f"{folder}/{layout.table}", "outcome")
    )


def stage_feeds(
    spark: SparkSession,
    records: Mapping[Layout, DataFrame],
    folder: str,
    strict: bool = False,
) -> Tables:
    """Stage several feeds concurrently and return their valid rows with lineage columns, keyed by table name."""
    staged_feeds = run_concurrently(
        spark,
        lambda layout: stage_feed(records[layout], layout, folder, strict),
        records,
    )
    return {feed.layout.table: feed.traced_rows for feed in staged_feeds}


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise :class:`BadRecordError` describing one of the rejected records, if there are any."""
    bad_record = rejected_df.select("feed", "file_name", "reason", "field_name").first()
    if bad_record is not None:
        field_detail = (
            f" in field {bad_record.field_name}" if bad_record.field_name else ""
        )
        raise BadRecordError(
            f"Bad record in feed {bad_record.feed}, file {bad_record.file_name}: {bad_record.reason}{field_detail}"
        )
