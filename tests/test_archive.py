"""Archiving preserves raw bytes and ingests each feed file exactly once. All test files are synthetic."""

from datetime import date
from unittest import mock

import pytest

from kinfold import StoredTables
from kinfold.plans.ingest.jobs import resumable_delivery_load
from kinfold.sources import archive, files
from kinfold.sources.archive import (
    archive_files,
    list_archived_files,
    with_record_numbers,
)
from tests.support import get_file_mtimes


def write_feed_file(folder, name, content):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)


def collect_records(df):
    rows = with_record_numbers(df).orderBy("line_id").collect()
    assert len({row.line_id for row in rows}) == len(rows)
    return [(row.file_name, row.record_no, row.raw_bytes) for row in rows]


@pytest.mark.parametrize("range_bytes", [1, 7])
def test_preserves_line_order_and_bytes_across_split_boundaries(
    spark, tmp_path, range_bytes
):
    long_line = b"\x00\x85\x0b" + b"x" * 30
    write_feed_file(
        tmp_path,
        "a-customers.txt",
        b"\xef\xbb\xbfone\r\n\r\ntwo\rtwo\n\n\r" + long_line + b"\r\nlast",
    )
    write_feed_file(tmp_path, "b-customers.txt", b"only\r\n")
    tables = archive_files(
        spark, str(tmp_path), str(tmp_path / "archive"), range_bytes=range_bytes
    )
    expected_lines = [
        b"\xef\xbb\xbfone",
        b"",
        b"two",
        b"two",
        b"",
        b"",
        long_line,
        b"last",
    ]
    assert collect_records(tables["a_customer_lines"]) == [
        ("a-customers.txt", *numbered_line)
        for numbered_line in enumerate(expected_lines, 1)
    ]
    assert collect_records(tables["b_customer_lines"]) == [
        ("b-customers.txt", 1, b"only")
    ]
    assert tables["cust_info_records"].isEmpty()


def test_reads_fixed_length_records_across_part_files_and_strips_line_breaks(
    spark, tmp_path
):
    records = [bytes([i]) * 307 for i in range(5)] + [b"rest"]
    content = b"\r\n".join(records)
    for part_index, part in enumerate([content[:100], content[100:110], content[110:]]):
        write_feed_file(
            tmp_path,
            f"cust-info/received_on=2024-02-29/file_name=007/{part_index}",
            part,
        )
    tables = archive_files(
        spark, str(tmp_path), str(tmp_path / "archive"), line_break=2, range_bytes=700
    )
    assert collect_records(tables["cust_info_records"]) == [
        ("007", *numbered_record) for numbered_record in enumerate(records, 1)
    ]
    assert tables["cust_info_records"].first().received_on == date(2024, 2, 29)


def test_archiving_is_idempotent_across_failures_and_reruns(spark, tmp_path):
    folders = str(tmp_path), str(tmp_path / "archive")
    write_feed_file(tmp_path, "a-customers-2", b"a\nb\n")
    archive_files(spark, *folders)
    write_feed_file(tmp_path, "a-customers-1", b"c\n")
    with mock.patch.object(
        archive, "rename", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        archive_files(spark, *folders)
    assert StoredTables(spark, folders[1])["a_customer_lines"].count() == 2
    archive_files(spark, *folders)
    mtimes_before = get_file_mtimes(tmp_path)
    lines = archive_files(spark, *folders)["a_customer_lines"]
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_records(lines) == [
        ("a-customers-2", 1, b"a"),
        ("a-customers-2", 2, b"b"),
        ("a-customers-1", 1, b"c"),
    ]


def test_redelivered_file_is_loaded_only_if_content_is_new(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_DIGEST_RANGE_BYTES", 25)
    folders = str(tmp_path), str(tmp_path / "archive")
    line1, line2, line3 = (
        b"%d,P1,9.50,1,2024-01-01,7\n" % transid for transid in (1, 2, 3)
    )
    write_feed_file(tmp_path, "2024-01-02/b-transactions.dat", line1 + line2)
    archive_files(spark, *folders)
    write_feed_file(tmp_path, "2024-01-02/b-transactions.dat", line3)
    # Deliver the same byte ranges in a different order, then the original content split into different part files.
    write_feed_file(tmp_path, "2024-01-04/b-transactions.dat", line2 + line1)
    write_feed_file(tmp_path, "2024-01-03/b-transactions.dat", line2 + line1)
    for part_index, part in enumerate([line1[:7], line1[7:] + line2]):
        write_feed_file(
            tmp_path,
            f"received_on=2024-01-05/b-transactions/file_name=b-transactions.dat/{part_index}",
            part,
        )
    lines = collect_records(archive_files(spark, *folders)["b_transaction_lines"])
    assert [(name[:29], *rest) for name, *rest in lines] == [
        ("b-transactions.dat", 1, line1[:-1]),
        ("b-transactions.dat", 2, line2[:-1]),
        ("b-transactions.dat~2024-01-02", 1, line3[:-1]),
        ("b-transactions.dat~2024-01-03", 1, line2[:-1]),
        ("b-transactions.dat~2024-01-03", 2, line1[:-1]),
    ]
    manifest = list_archived_files(spark, folders[1]).orderBy("file_name").collect()
    assert [(row.sent_as, row.received_on.day, row.bytes) for row in manifest] == [
        ("b-transactions.dat", *day_and_size)
        for day_and_size in [(2, 50), (2, 25), (3, 50)]
    ]
    assert sorted(
        row.loaded for row in resumable_delivery_load(spark, folders[1]).collect()
    ) == [1, 2, 2]
