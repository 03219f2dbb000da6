"""Jobs on the archived feeds, which store every delivered record as raw bytes."""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators.frames import union_by_name, uppercase_string_columns
from kinfold.plans.ingest import inspection
from kinfold.plans.ingest.deliveries import DeliveryLoader
from kinfold.sources import layouts
from kinfold.sources.archive import archive_files, with_record_numbers
from kinfold.sources.files import read_feed, restore_feed
from kinfold.sources.layouts import RECORD_LENGTH, Layout
from kinfold.sources.records import parse_records, get_rejected_records
from kinfold.sources.staging import raise_if_rejected, stage_feed
from kinfold.sources.tables import StoredTables, write_table
from kinfold.workspace import (
    resolve_output_folder,
    run_concurrently,
    create_temp_folder,
)


def scan_fixed_width_customers(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage shop A's fixed-width ISO-8859-2 customer files as trimmed, upper-cased rows."""
    return _restage_from_archive(spark, data_dir, layouts.A_CUSTOMERS, output, strict)


def scan_fixed_width_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage shop A's fixed-width ledger files as typed rows."""
    return _restage_from_archive(
        spark, data_dir, layouts.A_TRANSACTIONS, output, strict
    )


def scan_pipe_customers(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage shop B's pipe-delimited Windows-1250 customer files as upper-cased, untrimmed rows."""
    return _restage_from_archive(spark, data_dir, layouts.B_CUSTOMERS, output, strict)


def scan_csv_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage shop B's comma-delimited ledger files as typed rows."""
    return _restage_from_archive(
        spark, data_dir, layouts.B_TRANSACTIONS, output, strict
    )


def scan_ebcdic_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Stage the income source's fixed-length, undelimited EBCDIC records as trimmed, upper-cased rows."""
    return _restage_from_archive(
        spark,
        data_dir,
        replace(layouts.CUST_INFO, record_length=record_length),
        output,
        strict,
    )


def archive_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the feeds to files, re-archive them in ``archive``, and return the records numbered per file."""
    tables = StoredTables(spark, data_dir)
    input_dir = create_temp_folder(spark, "restored")
    run_concurrently(
        spark,
        lambda layout: restore_feed(tables[layout.feed], input_dir, layout, dated=True),
        layouts.FEEDS,
    )
    archive = archive_files(
        spark, input_dir, resolve_output_folder(spark, output, "archive")
    )
    return union_by_name(
        with_record_numbers(archive[layout.feed]).withColumn("feed", F.lit(layout.feed))
        for layout in layouts.FEEDS
    ).select(
        "feed",
        "file_name",
        "record_no",
        "received_on",
        F.hex("raw_bytes").alias("raw_hex"),
    )


def quarantine_bad_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Write rejected records and their raw bytes to a quarantine table, and return the rejection reasons."""
    tables = StoredTables(spark, data_dir)
    feeds = layouts.with_record_length(record_length)
    rejected_records = union_by_name(
        get_rejected_records(parse_records(tables[layout.feed], layout), layout)
        for layout in feeds
    )
    quarantine = write_table(
        rejected_records, resolve_output_folder(spark, output, "quarantine")
    )
    if strict:
        raise_if_rejected(quarantine)
    return quarantine.select("feed", "line_id", "file_name", "reason", "field_name")


def resumable_delivery_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trial_files: int = 2,
    record_length: int = RECORD_LENGTH,
) -> DataFrame:
    """Load the files that are not in the manifest yet, and return the manifest.

    Each feed loads a small trial batch first, so that a misconfiguration fails before the bulk of the data is
    read. A new loader then resumes using only the manifest, as it would after any other interruption.
    """
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "deliveries")

    def load_feed(layout: Layout) -> DataFrame:
        DeliveryLoader(spark, folder, layout).load(
            tables[layout.feed], max_files=trial_files
        )
        resumed_loader = DeliveryLoader(spark, folder, layout)
        resumed_loader.load(tables[layout.feed])
        return resumed_loader.manifest

    return union_by_name(
        run_concurrently(spark, load_feed, layouts.with_record_length(record_length))
    )


def transcode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every record of all five feeds to Unicode, preserving character offsets."""
    return _inspect_feeds(spark, data_dir, layouts.FEEDS, inspection.decoded_records)


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fixed-width feeds into cells and strip their padding, including tabs and no-break spaces."""
    return _inspect_feeds(
        spark, data_dir, layouts.FIXED_WIDTH_FEEDS, inspection.trimmed_cells
    )


def classify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each cell in the fixed-width feeds, to find cells that do not match the layout."""
    return _inspect_feeds(
        spark, data_dir, layouts.FIXED_WIDTH_FEEDS, inspection.classified_cells
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each non-empty numeric cell in the feeds, or null if parsing fails."""
    return _inspect_feeds(spark, data_dir, layouts.FEEDS, inspection.numeric_cells)


def uppercase_strings(
    spark: SparkSession, data_dir: str, table: str = "b_customers"
) -> DataFrame:
    """Upper-case all string columns of a stored table, so that it can be compared with the upper-case sources."""
    return uppercase_string_columns(StoredTables(spark, data_dir)[table])


def repair_wrong_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer lines encoded in UTF-8 or in the other shop's charset, and decode them correctly."""
    return _inspect_feeds(
        spark,
        data_dir,
        (layouts.A_CUSTOMERS, layouts.B_CUSTOMERS),
        inspection.wrong_charset_lines,
    )


def _restage_from_archive(
    spark: SparkSession, data_dir: str, layout: Layout, output: str | None, strict: bool
) -> DataFrame:
    """Restore a feed's files from the archive and stage them the same way as new deliveries."""
    input_dir = create_temp_folder(spark, "restored")
    restore_feed(StoredTables(spark, data_dir)[layout.feed], input_dir, layout)
    records = read_feed(spark, input_dir, layout)
    return stage_feed(
        records, layout, resolve_output_folder(spark, output, "staged"), strict
    ).rows


def _inspect_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Layout],
    inspect_fn: Callable[[DataFrame, Layout], DataFrame],
) -> DataFrame:
    tables = StoredTables(spark, data_dir)
    return union_by_name(
        inspect_fn(tables[layout.feed], layout).select(
            F.lit(layout.feed).alias("feed"), "*"
        )
        for layout in feeds
    )
