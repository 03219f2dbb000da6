"""Byte-level tests for the pipe-delimited export format."""

from decimal import Decimal

import pytest

from kinfold.sources.export import read_export, read_export_records, write_export
from tests.support import to_multiset

EXPECTED_RECORDS = {
    (1, " Łódź\t", Decimal("150")): "1| Łódź\t|150.00",
    (2, 'a|"b"', Decimal("-0.5")): '2|"a|""b"""|-0.50',
    (3, "x\r\ny\n", Decimal("1e30")): '3|"x\r\ny\n"|1' + "0" * 30 + ".00",
    (4, "\r", Decimal(0)): '4|"\r"|0.00',
    (5, "#\\\x00\x85", None): "5|#\\\x00\x85|",
    (6, "", None): "6||",
    (7, None, None): "7||",
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        list(EXPECTED_RECORDS), "id bigint, text string, amount decimal(38,2)"
    ).coalesce(1)


def written(export_dir):
    return b"".join(
        part.read_bytes() for part in sorted(export_dir.glob("part-*"))
    ).decode()


def test_quotes_only_fields_with_delimiters_quotes_or_line_breaks(
    spark, rows, tmp_path
):
    write_export(rows, str(tmp_path))
    assert written(tmp_path) == "".join(
        f"{record}\n" for record in EXPECTED_RECORDS.values()
    )
    assert to_multiset(read_export_records(spark, str(tmp_path))) == to_multiset(
        (record,) for record in EXPECTED_RECORDS.values()
    )
    assert to_multiset(read_export(spark, str(tmp_path), rows.schema)) == to_multiset(
        rows.replace("", None)
    )


def test_legacy_newline_column_is_a_quoted_line_feed(spark, rows, tmp_path):
    write_export(rows, str(tmp_path), newline_column=True)
    assert written(tmp_path) == "".join(
        f'{record}|"\n"\n' for record in EXPECTED_RECORDS.values()
    )
    assert read_export(spark, str(tmp_path), rows.schema).count() == len(
        EXPECTED_RECORDS
    )


def test_overwrite_removes_stale_partitions(spark, rows, tmp_path):
    write_export(rows, str(tmp_path), split_by="id")
    write_export(rows.filter("id = 1"), str(tmp_path), split_by="id")
    assert [partition_dir.name for partition_dir in tmp_path.glob("id=*")] == ["id=1"]
    assert written(tmp_path / "id=1") == " Łódź\t|150.00\n"
