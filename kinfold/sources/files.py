"""Read input files as raw records (``file_name``, ``received_on``, ``raw_bytes``) and restore them from the archive.

A delivery is either a single file or, to allow parallel writes, a ``file_name=<name>`` directory of part files
ordered by name. Its received date comes from the enclosing ``received_on=<day>`` partition directory, falling back
to the file modification date.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinfold.operators.frames import select_without_pushdown
from kinfold.operators.joins import lookup_join
from kinfold.sources.filesystem import (
    resolve_arrow_path,
    list_names,
    make_folder,
    file_starts_with,
)
from kinfold.sources.layouts import Layout
from kinfold.workspace import materialize

BYTES_PER_RANGE = 32 * 1024 * 1024
_RANGES_PER_TASK = 4
# Changing this size invalidates stored digests.
_DIGEST_RANGE_BYTES = 32 * 1024 * 1024
# Up to this many files, checking for a byte order mark on the driver is faster than launching tasks.
_FEW_FILES_THRESHOLD = 200

_GLOB_METACHARS = re.compile(r"[*?\[\]{}\\]")
_LINE_END = re.compile(rb"[\r\n]")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Spark's partition directory name for an empty value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A part file with this suffix contains exactly one record, regardless of its length.
_SINGLE_RECORD_SUFFIX = ".one-record"
_LINEAGE_COLUMNS = ("file_name", "received_on")


def read_feed(spark: SparkSession, input_dir: str, layout: Layout) -> DataFrame:
    """Read the raw records of all of a feed's deliveries in ``input_dir``. Raise if there are no deliveries."""
    paths = list_feed_paths(spark, input_dir, layout)
    if not paths:
        raise FileNotFoundError(
            f"{input_dir} holds no delivery named {layout.file_prefix}*"
        )
    if layout.record_length:
        return read_fixed_records(spark, paths, layout.record_length)
    return read_lines(spark, paths)


def list_feed_paths(spark: SparkSession, input_dir: str, layout: Layout) -> list[str]:
    """Return the glob-escaped paths of the files and directories in ``input_dir`` that have the feed's prefix."""
    names = [
        name
        for name in list_names(spark, input_dir)
        if name.startswith(layout.file_prefix)
    ]
    return [_GLOB_METACHARS.sub(r"\\\g<0>", f"{input_dir}/{name}") for name in names]


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines in any single-byte charset as raw bytes.

    Spark's text reader splits large files and preserves the bytes, except that it strips a leading byte order
    mark (BOM). Files that start with a BOM are therefore read by byte range instead.
    """
    text_df = _open(spark, "text", paths)
    lines = text_df.select(
        *_LINEAGE_COLUMNS, "uri", F.col("value").cast("binary").alias("raw_bytes")
    )
    uris = text_df.inputFiles()
    if len(uris) <= _FEW_FILES_THRESHOLD and not any(
        file_starts_with(spark, unquote(uri), _BYTE_ORDER_MARK) for uri in uris
    ):
        return lines.drop("uri")
    files = list_files(spark, paths)
    bom_files = materialize(files.mapInArrow(_find_files_with_bom, files.schema))
    if bom_files.isEmpty():
        return lines.drop("uri")
    non_bom_lines = lookup_join(lines, bom_files.select("uri"), ["uri"], "anti").drop(
        "uri"
    )
    return non_bom_lines.unionByName(
        read_ranges(split_into_ranges(bom_files)).drop("place")
    )


def read_fixed_records(
    spark: SparkSession,
    paths: str | list[str],
    record_length: int,
    bytes_per_range: int = BYTES_PER_RANGE,
) -> DataFrame:
    """Read fixed-length records. A truncated record at the end of a file or part file is returned as a short record.

    Spark's built-in readers either load each file whole or fail on a truncated record.
    """
    ranges = split_into_ranges(list_files(spark, paths), record_length, bytes_per_range)
    return read_ranges(ranges, record_length).drop("place")


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List the non-empty files with their lineage columns, ``uri``, ``path`` and ``length``."""
    return (
        _open(spark, "binaryFile", paths)
        .filter(F.col("length") > 0)
        .select(*_LINEAGE_COLUMNS, "uri", "path", "length")
    )


def split_into_ranges(
    files: DataFrame,
    record_length: int | None = None,
    size: int = BYTES_PER_RANGE,
    parts_of: Sequence[str] = (),
) -> DataFrame:
    """Split files into byte ranges that tasks can read independently, each an array of file slices (``pieces``).

    Files with the same values in the ``parts_of`` columns are concatenated into one logical file, and each range
    includes its ``offset`` within that file.
    """
    step = F.lit(
        max(size // record_length, 1) * record_length if record_length else size
    )
    part_offset = F.lit(0)
    is_one_record = F.col("path").endswith(_SINGLE_RECORD_SUFFIX)
    if parts_of:
        part_offset = (
            F.sum("length").over(Window.partitionBy(*parts_of).orderBy("path"))
            - files.length
        )
        is_one_record = F.lit(False)
    step = F.when(is_one_record, F.col("length")).otherwise(step)
    first_offset = F.col("before") - F.col("before") % step
    splits = files.withColumn("before", part_offset.cast("long")).withColumn(
        "offset",
        F.explode(
            F.sequence(first_offset, F.col("before") + F.col("length") - 1, step)
        ),
    )
    start = F.col("offset") - F.col("before")
    bounds = F.greatest(start, F.lit(0)).alias("start"), F.least(
        start + step, "length"
    ).alias("end")
    piece = F.struct("path", *bounds, is_one_record.alias("is_one_record"))
    if parts_of:
        return splits.groupBy(*parts_of, "offset").agg(
            F.sort_array(F.collect_list(piece)).alias("pieces")
        )
    return splits.select(*_LINEAGE_COLUMNS, F.array(piece).alias("pieces"))


def compute_content_digests(files: DataFrame, group_col: str) -> DataFrame:
    """Compute a 256-bit content ``digest`` per ``group_col`` value, independent of part file boundaries.

    Byte ranges are hashed in parallel together with their offsets, and the hashes are combined with XOR.
    """
    ranges = _repartition_ranges(
        split_into_ranges(files, size=_DIGEST_RANGE_BYTES, parts_of=[group_col])
    )
    hashes = ranges.mapInArrow(
        _hash_ranges,
        StructType(ranges.drop("pieces").schema.fields).add("sha256", "string"),
    )
    hash_words = (
        F.conv(F.substring("sha256", start, 16), 16, -10).cast("long")
        for start in range(1, 64, 16)
    )
    digest = F.concat(*(F.lpad(F.hex(F.bit_xor(word)), 16, "0") for word in hash_words))
    return hashes.groupBy(group_col).agg(F.lower(digest).alias("digest"))


def read_ranges(ranges: DataFrame, record_length: int | None = None) -> DataFrame:
    """Read the records that start in each byte range, with their zero-based index in the range as ``place``.

    Without ``record_length``, records are lines terminated by CRLF, LF or CR. Each range's other columns are
    copied to all of its records.
    """
    schema = (
        StructType(ranges.drop("pieces").schema.fields)
        .add("place", "long")
        .add("raw_bytes", "binary")
    )
    return _repartition_ranges(ranges).mapInArrow(
        partial(_read_range_batches, record_length), schema
    )


def restore_feed(
    archive: DataFrame,
    input_dir: str,
    layout: Layout,
    dated: bool = False,
    as_name: str | None = None,
) -> None:
    """Rebuild a feed's original deliveries from its archived records, in a form that :func:`read_feed` can read.

    If ``dated`` is set, deliveries are partitioned by their latest ``received_on`` date. If ``as_name`` is given,
    every delivery is written under that file name, each in a separate directory.
    """
    feed_dir = f"{input_dir}/{layout.file_prefix}"
    partition_cols = ["received_on"] * dated + ["file_name"]
    records = archive.select("file_name", "line_id", "raw_bytes")
    if dated:
        latest_dates = archive.groupBy("file_name").agg(
            F.max("received_on").cast("string").alias("received_on")
        )
        records = lookup_join(records, latest_dates, ["file_name"])
    records = records.repartitionByRange("file_name", "line_id")
    if as_name:
        partition_cols.insert(-1, "archived_as")
        records = records.withColumns(
            {"archived_as": F.col("file_name"), "file_name": F.lit(as_name)}
        )
        # Stop the optimizer from dropping the constant file name from the sort, which would make the writer re-sort.
        records = select_without_pushdown(records, "*")
    sorted_df = records.sortWithinPartitions(*partition_cols, "line_id")
    if layout.record_length:
        write_parts = partial(
            _write_records,
            make_folder(archive.sparkSession, feed_dir),
            layout.record_length,
        )
        parts = sorted_df.select(*partition_cols, "raw_bytes").mapInArrow(
            write_parts, "part string"
        )
        parts.write.format("noop").mode("append").save()
    else:
        lines = sorted_df.select(*partition_cols, F.col("raw_bytes").cast("string"))
        lines.write.partitionBy(*partition_cols).text(feed_dir, lineSep=layout.line_end)


def _open(spark: SparkSession, file_format: str, paths: str | list[str]) -> DataFrame:
    """Load files in a Spark format, adding their ``uri`` and their delivery's ``file_name`` and ``received_on``."""
    df = spark.read.format(file_format).load(paths)
    if dict(df.dtypes).get("file_name", "string") != "string":
        schema = StructType(df.drop("file_name").schema.fields).add(
            "file_name", "string"
        )
        df = spark.read.format(file_format).schema(schema).load(paths)
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    date_col = (
        "received_on"
        if "received_on" in df.columns
        else "_metadata.file_modification_time"
    )
    return df.withColumns(
        {
            "uri": F.col("_metadata.file_path"),
            "file_name": (
                F.coalesce("file_name", F.lit(""))
                if "file_name" in df.columns
                else decoded_name
            ),
            "received_on": F.col(date_col).cast("date"),
        }
    )


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition with an explicit count, since Spark would otherwise coalesce this tiny DataFrame into one task."""
    num_ranges = max(ranges.count(), 1)
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(
        max(num_ranges // _RANGES_PER_TASK, min(num_ranges, parallelism))
    )


def _open_file(location: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(location)
    return fs.open_input_file(path)


def _find_files_with_bom(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            with _open_file(path) as file:
                if file.read(len(_BYTE_ORDER_MARK)) == _BYTE_ORDER_MARK:
                    yield batch.slice(index, 1)


def _read_range_batches(
    record_length: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, pieces in enumerate(batch["pieces"].to_pylist()):
            data = b"".join(
                _read_piece(piece, whole_lines=not record_length) for piece in pieces
            )
            if record_length:
                step = len(data) if pieces[0]["is_one_record"] else record_length
                offsets = np.append(np.arange(0, len(data), step), len(data)).astype(
                    np.int32
                )
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
                records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            else:
                records = pa.array(data.splitlines(), pa.binary())
            lineage = batch.drop_columns("pieces").take(np.full(len(records), index))
            yield lineage.append_column(
                "place", pa.array(np.arange(len(records)))
            ).append_column("raw_bytes", records)


def _hash_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_range(offset: int, pieces: list[dict]) -> str:
        digest = hashlib.sha256(offset.to_bytes(8))
        for piece in pieces:
            digest.update(_read_piece(piece, whole_lines=False))
        return digest.hexdigest()

    for batch in batches:
        hashes = map(
            hash_range, batch["offset"].to_pylist(), batch["pieces"].to_pylist()
        )
        yield batch.drop_columns("pieces").append_column(
            "sha256", pa.array(hashes, pa.string())
        )


def _read_piece(piece: dict, whole_lines: bool) -> bytes:
    start, end = piece["start"], piece["end"]
    with _open_file(piece["path"]) as file:
        if whole_lines:
            start, end = _find_next_line_start(file, start), _find_next_line_start(
                file, end
            )
        return file.read_at(end - start, start)


def _find_next_line_start(
    file: pa.NativeFile, position: int, buffer_size: int = 1 << 16
) -> int:
    """Return the offset of the first line that starts at or after ``position``, or the file size if none does."""
    if not position:
        return 0
    for start in range(position - 1, file.size(), buffer_size):
        if match := _LINE_END.search(file.read_at(buffer_size, start)):
            line_end = start + match.start()
            return line_end + (2 if file.read_at(2, line_end) == b"\r\n" else 1)
    return file.size()


def _write_records(
    folder: str, record_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each part file to a hidden temporary path and then rename it, so that task retries are idempotent."""
    fs, root = resolve_arrow_path(folder)
    for (partition_dir, part_name), chunks in groupby(
        _assign_parts(batches, record_length), key=itemgetter(0)
    ):
        fs.create_dir(f"{root}/{partition_dir}")
        temp_path = f"{root}/{partition_dir}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as file:
            for _, chunk in chunks:
                file.write(chunk)
        fs.move(temp_path, f"{root}/{partition_dir}/{part_name}")
        yield pa.record_batch({"part": [part_name]})


def _assign_parts(
    batches: Iterable[pa.RecordBatch], record_length: int
) -> Iterator[tuple[tuple[str, str], pa.Buffer]]:
    """Group consecutive records into chunks, each keyed by its partition directory and part file name.

    A short record ends its part file, so that it cannot misalign the records after it. An oversized record would be
    read back as a valid record plus a short one, so it gets its own part file, which is read as a single record.
    """
    partition_id = TaskContext.get().partitionId()
    part_index = 0
    for batch in filter(len, batches):
        records = batch["raw_bytes"]
        keys = pc.binary_join_element_wise(
            *batch.drop_columns("raw_bytes").columns, "/"
        )
        lengths = pc.binary_length(records).to_numpy()
        has_bad_length = (lengths != record_length) & (lengths > 0)
        is_oversized = lengths > record_length
        is_boundary = (
            pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            | has_bad_length[:-1]
            | is_oversized[1:]
        )
        offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]])).astype(
            np.int32
        )
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, records), b"")
        for (start, end), chunk in zip(pairwise(offsets), chunks):
            (partition_spec,) = (
                batch.drop_columns("raw_bytes").slice(start, 1).to_pylist()
            )
            partition_dir = "/".join(
                f"{name}={_escape_partition_value(value)}"
                for name, value in partition_spec.items()
            )
            yield (
                partition_dir,
                f"part-{partition_id:07d}-{part_index:09d}{_SINGLE_RECORD_SUFFIX * int(is_oversized[start])}",
            ), chunk.as_buffer()
            part_index += has_bad_length[end - 1]


def _escape_partition_value(value: str) -> str:
    return (
        "".join(quote(char, safe="") if char.isascii() else char for char in value)
        or HIVE_DEFAULT_PARTITION
    )
