"""The raw archive, which stores every record of every delivered file as bytes, in one table per feed."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.sources import layouts
from kinfold.sources.files import BYTES_PER_RANGE, split_into_ranges, read_ranges
from kinfold.sources.filesystem import list_names, make_folder, rename
from kinfold.sources.layouts import Layout
from kinfold.sources.offers import (
    FILE_DEDUP_KEY,
    deduplicate_incoming_files,
    list_incoming_parts,
)
from kinfold.sources.records import parse_records, get_rejected_records
from kinfold.sources.staging import raise_if_rejected
from kinfold.sources.tables import ARCHIVE_RUN_COLUMN, StoredTables
from kinfold.workspace import materialize, short_lived_tables, run_concurrently

# Each byte range reserves a block of this many line ids, so tasks can assign ids without waiting for others' row counts.
_IDS_PER_RANGE = BYTES_PER_RANGE

# Location of a run's file manifest. The leading underscore hides it from readers of the run's records.
_MANIFEST_PATH = "_manifest/files"
_MANIFEST_SCHEMA = "feed string, file_name string, sent_as string, digest string, received_on date, bytes bigint, last_block bigint"

_LINEAGE_COLUMNS = ("received_on", "file_name")


@short_lived_tables()
def archive_files(
    spark: SparkSession,
    input_dir: str,
    archive_dir: str,
    line_break: int = 0,
    range_bytes: int = BYTES_PER_RANGE,
    *,
    until: date | None = None,
    strict: bool = False,
) -> StoredTables:
    """Ingest the delivered files that are not yet archived and return the archive's tables.

    A file is identified by its name and content. New content under an existing name is archived as
    ``<name>~<day>~<digest prefix>``, so file names stay unique for downstream loaders and merges.

    A run's records are written to a staging folder that is then renamed into their table, so an interrupted run
    leaves no partial data and is safe to retry. Concurrent writes to the same archive are not supported.

    Args:
        spark: the Spark session.
        input_dir: directory of deliveries for any of the five feeds, named by feed prefix, optionally in dated folders.
        archive_dir: directory with one table per feed, in the format that the loaders and merges read.
        line_break: length in bytes of the line terminator after each income record, if any. It is stripped.
        range_bytes: approximate size in bytes of each file split.
        until: inclusive cutoff date. Files received later are left for a future run.
        strict: fail on any invalid record, without archiving anything.
    """
    table_dirs = {
        layout: make_folder(spark, f"{archive_dir}/{layout.feed}.parquet")
        for layout in layouts.FEEDS
    }
    archived_files = list_archived_files(spark, archive_dir)
    parts = materialize(list_incoming_parts(spark, input_dir, layouts.FEEDS))
    new_files = materialize(
        _find_new_files(
            deduplicate_incoming_files(parts).filter(
                F.col("received_on") <= (until or date.max)
            ),
            archived_files,
        )
    )
    feeds = {row.feed for row in new_files.select("feed").distinct().collect()}
    strides = {
        layout: layout.record_length and layout.record_length + line_break
        for layout in table_dirs
        if layout.feed in feeds
    }
    if not strides:
        return StoredTables(spark, archive_dir)

    new_parts = parts.select("delivery", "path", "length").join(new_files, "delivery")
    range_size = min(range_bytes, _IDS_PER_RANGE)
    ranges = union_by_name(
        split_into_ranges(
            new_parts.filter(F.col("feed") == layout.feed),
            stride,
            range_size,
            _LINEAGE_COLUMNS if stride else (),
        ).select(F.lit(layout.feed).alias("feed"), *_LINEAGE_COLUMNS, "pieces")
        for layout, stride in strides.items()
    )
    block_offset = archived_files.agg(F.max("last_block")).first()[0] or 0
    # The unpartitioned window processes only one row per range.
    block_id = (
        F.row_number().over(Window.orderBy(*_LINEAGE_COLUMNS, "pieces")).cast("long")
        + block_offset
    )
    ranges = materialize(ranges.withColumn("block", block_id))
    manifest = new_files.drop("delivery").withColumn(
        "last_block", F.lit(block_offset + ranges.count()).cast("long")
    )

    def read_feed(layout: Layout) -> DataFrame:
        raw_bytes = (
            F.substring("raw_bytes", 1, layout.record_length)
            if layout.record_length
            else F.col("raw_bytes")
        )
        line_id = (F.col("block") * _IDS_PER_RANGE + F.col("place")).alias("line_id")
        records = read_ranges(
            ranges.filter(F.col("feed") == layout.feed).drop("feed"), strides[layout]
        )
        return records.select(
            line_id, "file_name", "received_on", raw_bytes.alias("raw_bytes")
        )

    def write_feed(layout: Layout) -> None:
        staging_dir = f"{table_dirs[layout]}/_{uuid.uuid4().hex}"
        read_feed(layout).write.parquet(staging_dir)
        manifest.filter(F.col("feed") == layout.feed).write.parquet(
            f"{staging_dir}/{_MANIFEST_PATH}"
        )
        rename(
            spark,
            staging_dir,
            f"{table_dirs[layout]}/{ARCHIVE_RUN_COLUMN}={block_offset + 1}",
        )

    if strict:
        raise_if_rejected(
            union_by_name(
                get_rejected_records(parse_records(read_feed(layout), layout), layout)
                for layout in strides
            )
        )
    run_concurrently(spark, write_feed, strides)
    return StoredTables(spark, archive_dir)


def list_archived_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each archived file's ``feed``, ``file_name``, original name (``sent_as``), ``digest``, date and size."""
    table_dirs = (f"{archive_dir}/{layout.feed}.parquet" for layout in layouts.FEEDS)
    run_dirs = [
        f"{table_dir}/{name}"
        for table_dir in table_dirs
        for name in list_names(spark, table_dir)
        if name.startswith(ARCHIVE_RUN_COLUMN)
    ]
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        *(f"{run_dir}/{_MANIFEST_PATH}" for run_dir in run_dirs)
    )


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no``, each record's 1-based position in its file, to a table written by :func:`archive_files`."""
    with_block = records.withColumn("block", F.expr(f"line_id div {_IDS_PER_RANGE}"))
    record_offset = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("count")
    offsets = (
        with_block.groupBy("file_name", "block")
        .count()
        .select("block", record_offset.alias("before"))
    )
    record_no = F.col("before") + F.col("line_id") % _IDS_PER_RANGE + 1
    return lookup_join(with_block, offsets, ["block"]).select(
        *records.columns, record_no.alias("record_no")
    )


def _find_new_files(incoming_files: DataFrame, archived_files: DataFrame) -> DataFrame:
    """Return the incoming files that are not yet archived, assigning each a unique ``file_name``."""
    files = union_by_name(
        [
            archived_files.select("feed", "sent_as"),
            incoming_files.join(archived_files, FILE_DEDUP_KEY, "anti"),
        ]
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("feed", "sent_as").orderBy("received_on", "digest")
        )
        == 1
    )
    suffixed_name = F.concat_ws(
        "~", "sent_as", "received_on", F.substring("digest", 1, 16)
    )
    return files.withColumn(
        "file_name", F.when(is_first, F.col("sent_as")).otherwise(suffixed_name)
    ).dropna(subset="digest")
