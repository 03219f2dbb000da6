"""Read and write WARC 1.1 web archives, with one gzip member per record to allow random access by offset.

Tasks read and write the files directly through PyArrow, so the folder must be accessible to PyArrow.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.sources.filesystem import (
    resolve_arrow_path,
    list_names,
    make_folder,
    rename,
)
from kinfold.workspace import materialize

# Standard WARC profile for a revisit whose payload is identical to that of the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 15
_BATCH_BYTES = 1 << 23
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGE_ID_PATTERN = r"^<urn:page:(-?\d+):"

_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_warc(pages: DataFrame, folder: str, gzip_level: int = 3) -> None:
    """Write rows of ``page_id``, ``url``, ``html`` and ``captured_at`` as WARC files in a new or empty folder.

    Payloads are deduplicated: among pages with the same payload, the one with the largest ID (nulls lowest) becomes
    the response record and the others become revisits of it. Rows tied on that ID are all responses, and duplicate
    rows share a record ID. A null ``html`` becomes an empty payload, a null timestamp becomes the Unix epoch, and a
    null ``url`` is omitted. Spaces and control characters in URLs are percent-encoded. Pages are never truncated.
    Other columns are ignored, and empty input produces no files.

    Files are written to a staging directory, which is then renamed to the ``archives`` subfolder. Readers therefore
    never see partial output, and an interrupted run can be safely retried.
    """
    spark = pages.sparkSession
    if any(not name.startswith("_") for name in list_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty.")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    capture = F.struct(
        "page_id",
        "url",
        F.coalesce(F.unix_seconds("captured_at"), F.lit(0)).alias("second"),
    )
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    captures = captures.withColumns(
        {"size": F.length("payload"), "page": F.array("capture.page_id")}
    )
    # Revisits need no payload and responses are joined by page, so duplicate payloads do not skew a single join key.
    metadata = materialize(captures.drop("payload"))
    originals = materialize(
        metadata.groupBy("sha1").agg(F.max("capture").alias("original"))
    )
    response_keys = originals.select("sha1", F.array("original.page_id").alias("page"))
    revisits = lookup_join(metadata, originals, ["sha1"]).where(
        F.col("page") != F.array("original.page_id")
    )
    records = union_by_name(
        [
            captures.join(response_keys, ["sha1", "page"], "semi"),
            revisits.hint("rebalance"),
        ]
    ).drop("page")

    staging_dir = make_folder(spark, f"{folder}/_{uuid.uuid4().hex}")
    written_files = records.mapInArrow(
        partial(_write_archive, staging_dir, gzip_level), "archive string"
    )
    written_files.write.format("noop").mode("append").save()
    rename(spark, staging_dir, f"{folder}/archives")


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read ``*.warc.gz`` files into one row per record, with ``archive``, ``offset`` and ``length``.

    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` describe the full payload, even for a revisit, whose own
    ``payload`` is null. ``page_id`` and a revisit's ``refers_to`` are null unless :func:`write_warc` generated the
    record IDs. A truncated file or a payload digest mismatch fails the job.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    records = files.select("path").mapInArrow(
        partial(_read_archives, with_payloads), from_arrow_schema(_RECORD_SCHEMA)
    )
    id_columns = {"page_id": "record_id", "refers_to": "original_id"}
    records = records.withColumns(
        {
            name: F.regexp_extract(source, _PAGE_ID_PATTERN, 1).try_cast("long")
            for name, source in id_columns.items()
        }
    ).withColumn("captured_at", F.col("captured_at").try_cast("timestamp"))
    return records if with_payloads else records.drop("payload")


def _write_archive(
    folder: str, gzip_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's archive to a hidden temporary file and then rename it, so that a task retry overwrites it."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = resolve_arrow_path(folder)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    filename = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for batch in chain([first_batch], batches):
            for row in batch.to_pylist():
                file.write(
                    zlib.compress(_format_record(**row), gzip_level, _GZIP_WBITS)
                )
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"archive": [filename]})


def _format_record(
    capture: dict, original: dict, sha1: str, size: int, payload: bytes | None
) -> bytes:
    record_id, url, date = _build_record_identity(sha1, **capture)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(payload or b""),
    }
    if payload is None:
        fields.update(
            {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE}
        )
        reference_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields.update(zip(reference_fields, _build_record_identity(sha1, **original)))
    return b"".join(
        [_format_headers("WARC/1.1", fields), http_headers, payload or b"", _BLANK_LINE]
    )


def _build_record_identity(
    sha1: str, page_id: int | None, url: str | None, second: int
) -> tuple[str, str | None, str]:
    """Return the record ID, target URI and date. These are deterministic, so a revisit can derive its response's."""
    fingerprint = hashlib.sha1(f"{sha1} {second} {url}".encode()).hexdigest()[:16]
    target_uri = url and _INVALID_HEADER_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url
    )
    date = datetime.fromtimestamp(second, UTC).isoformat().replace("+00:00", "Z")
    return (
        f"<urn:page:{'' if page_id is None else page_id}:{fingerprint}>",
        target_uri,
        date,
    )


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _read_archives(
    with_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        rows, buffered_bytes = [], 0
        for offset, length, record in _iter_gzip_members(archive):
            row = {
                **_parse_record(record),
                "archive": archive,
                "offset": offset,
                "length": length,
            }
            rows.append(row if with_payloads else {**row, "payload": None})
            if (buffered_bytes := buffered_bytes + len(record)) > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    fs, path = resolve_arrow_path(archive)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 22) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (compressed := pending or file.read(_READ_BYTES)):
                    raise ValueError(
                        f"{archive} breaks off in the record at byte {offset}."
                    )
                chunks.append(decompressor.decompress(compressed))
                pending = decompressor.unused_data
                length += len(compressed) - len(pending)
            yield offset, length, b"".join(chunks)
            offset += length


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    if (
        not record.startswith(b"WARC/")
        or body[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError(
            f"A gzip member must hold exactly one WARC record, and this does not: {record[:200]!r}"
        )
    http_headers = {}
    payload = body[: -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = declared_digest if algorithm == "sha1" else None
    if fields["warc-type"] == "revisit":
        payload = None
        size = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
    else:
        actual_digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        size = len(payload)
        if digest not in (None, actual_digest):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} contradicts its digest."
            )
        digest = actual_digest
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body
