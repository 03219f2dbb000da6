"""Discover incoming deliveries and identify them by content digest, so that file names can be reused.

A feed's files are located directly in the input directory or in date subdirectories such as ``2024-01-31`` or
``received_on=2024-01-31``. A delivery is a single file or a ``file_name=<name>`` directory of part files. Its received
date comes from the innermost enclosing date directory, falling back to the file modification date.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.text import empty_to_null
from kinfold.operators.frames import union_by_name
from kinfold.sources.files import (
    HIVE_DEFAULT_PARTITION,
    compute_content_digests,
    list_feed_paths,
)
from kinfold.sources.filesystem import list_names
from kinfold.sources.layouts import Layout

_DATED_FOLDER_PATTERN = r"(?:received_on=)?(\d{4}-\d\d-\d\d)"

# Incoming files that match on these columns are duplicates.
FILE_DEDUP_KEY = ["feed", "sent_as", "digest"]


def list_incoming_parts(
    spark: SparkSession, input_dir: str, feeds: Iterable[Layout]
) -> DataFrame:
    """List the non-empty files with their ``feed``, ``delivery``, original name (``sent_as``) and received date."""
    date_dirs = [
        f"{input_dir}/{name}"
        for name in list_names(spark, input_dir)
        if re.fullmatch(_DATED_FOLDER_PATTERN, name)
    ]

    def list_feed_files(layout: Layout) -> DataFrame:
        paths = [
            path
            for folder in (input_dir, *date_dirs)
            for path in list_feed_paths(spark, folder, layout)
        ]
        files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
        return files.filter(F.col("length") > 0).withColumn("feed", F.lit(layout.feed))

    delivery_dir, escaped_name = (
        empty_to_null(F.regexp_extract("path", "^(.*/file_name=([^/]+))/[^/]+$", n))
        for n in (1, 2)
    )
    decoded_name = F.when(escaped_name == HIVE_DEFAULT_PARTITION, "").otherwise(
        F.try_url_decode(F.replace(escaped_name, F.lit("+"), F.lit("%2B")))
    )
    path_date = empty_to_null(
        F.regexp_extract("path", f"^.*/{_DATED_FOLDER_PATTERN}/", 1)
    ).cast("date")
    return union_by_name(map(list_feed_files, feeds)).select(
        "feed",
        "path",
        "length",
        F.coalesce(delivery_dir, "path").alias("delivery"),
        F.coalesce(
            decoded_name, escaped_name, F.substring_index("path", "/", -1)
        ).alias("sent_as"),
        F.coalesce(path_date, F.col("modificationTime").cast("date")).alias(
            "received_on"
        ),
    )


def deduplicate_incoming_files(parts: DataFrame) -> DataFrame:
    """Return the earliest ``delivery`` per feed, name and content ``digest``, with its received date and ``bytes``."""
    deliveries = parts.groupBy("delivery", "feed", "sent_as").agg(
        F.max("received_on").alias("received_on"), F.sum("length").alias("bytes")
    )
    earliest = F.min(F.struct("received_on", "delivery", "bytes")).alias("first")
    deduped = (
        deliveries.join(compute_content_digests(parts, "delivery"), "delivery")
        .groupBy(*FILE_DEDUP_KEY)
        .agg(earliest)
    )
    return deduped.select(*FILE_DEDUP_KEY, "first.*")
