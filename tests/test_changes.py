"""Audience deltas from deliveries are correct, and a hot identity key does not multiply their cost."""

from unittest import mock

from kinfold.plans.maintenance import jobs
from kinfold.sources import layouts
from tests.support import (
    make_a_transaction,
    make_archive_rows,
    assert_matches_definition,
    get_file_mtimes,
    format_fixed_width,
    person,
    count_parquet_rows,
    write_tables,
)


def test_only_hot_key_rows_are_split_into_ranges(spark, tmp_path):
    names = [f"N{i}" for i in range(9_000)] + ["Placeholder"] * 1_000
    lines = [
        format_fixed_width(
            layouts.A_TRANSACTIONS, *make_a_transaction(custid, 400_000)
        ).encode()
        for custid in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        a_customers=[(1, *person("N0"), "1"), (2, *person("Placeholder"), "1")],
        cust_info=[
            (custid, *person(name), 60_000, "O", "")
            for custid, name in enumerate(names)
        ],
        a_transaction_lines=make_archive_rows(lines),
    )
    with mock.patch(
        "kinfold.workspace.shared_folder", return_value=str(tmp_path / "shared")
    ):
        delta = jobs.audience_delta(spark, data_dir, output=str(tmp_path / "output"))
    assert_matches_definition(delta, data_dir, "audience_delta")
    assert delta.count() == 1_003
    assert count_parquet_rows(get_file_mtimes(tmp_path / "shared")) < 2.5 * len(names)
