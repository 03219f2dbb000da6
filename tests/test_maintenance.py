"""Maintained tables end up the same whatever the order, repetition or interruption of their merges."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from kinfold.plans.maintenance import jobs
from kinfold.sources import layouts, versions
from kinfold.sources.versions import Versions
from tests.support import (
    make_a_transaction,
    make_archive_rows,
    assert_matches_definition,
    to_multiset,
    encode_ebcdic,
    get_file_mtimes,
    format_fixed_width,
    run_parallel_subtests,
    person,
    count_parquet_rows,
    stop_before_publishing,
    write_rows,
    write_tables,
)

MERGE_JOBS = [
    jobs.upsert_a_customers,
    jobs.merge_ledger_deliveries,
    jobs.refresh_spend_totals,
    jobs.income_history,
    jobs.stable_person_ids,
]


@pytest.fixture(scope="module")
def later_files_only(awkward_data, tmp_path_factory):
    folder = shutil.copytree(
        awkward_data, tmp_path_factory.mktemp("later"), dirs_exist_ok=True
    )
    for layout in layouts.FEEDS:
        later = pq.read_table(
            f"{awkward_data}/{layout.feed}.parquet",
            filters=[("received_on", ">", date(2024, 1, 1))],
        )
        pq.write_table(later, folder / f"{layout.feed}.parquet")
    return str(folder)


@pytest.mark.parametrize("merge", MERGE_JOBS, ids=lambda merge: merge.__name__)
def test_later_files_first_then_a_stop_then_all_files(
    spark, awkward_data, later_files_only, tmp_path, merge
):
    merge(spark, later_files_only, output=str(tmp_path))
    (folder,) = tmp_path.iterdir()
    table = Versions(spark, str(folder))
    before = to_multiset(table.read("rows"))
    with stop_before_publishing():
        merge(spark, awkward_data, output=str(tmp_path))
    assert to_multiset(table.read("rows")) == before
    assert_matches_definition(
        merge(spark, awkward_data, output=str(tmp_path)), awkward_data, merge.__name__
    )


def test_a_delivery_writes_only_its_own_keys_and_a_rerun_writes_nothing(
    spark, subtests, tmp_path
):
    stored = {
        "a_customers": [(number, *person(f"N{number}"), "1") for number in range(500)],
        "a_transactions": [
            make_a_transaction(number, 5, transid=number) for number in range(500)
        ],
        "cust_info": [
            (number, *person(f"N{number}"), 9, "O", "2020-01-01")
            for number in range(500)
        ],
    }
    lines = {
        layouts.A_CUSTOMERS: format_fixed_width(
            layouts.A_CUSTOMERS, 7, *person("N8"), "2"
        ).encode("iso-8859-2"),
        layouts.A_TRANSACTIONS: format_fixed_width(
            layouts.A_TRANSACTIONS, *make_a_transaction(7, 6, transid=7)
        ).encode(),
        layouts.CUST_INFO: encode_ebcdic(
            format_fixed_width(
                layouts.CUST_INFO, 7, *person("N7"), 10, "O", "2021-01-01"
            )
        ),
    }
    earlier = write_tables(tmp_path / "earlier", **stored)
    later = write_tables(
        tmp_path / "later",
        **stored,
        **{feed.feed: make_archive_rows([raw]) for feed, raw in lines.items()},
    )

    def check(name):
        merge = getattr(jobs, name)
        output = str(tmp_path / name)
        merge(spark, earlier, output=output)
        before = get_file_mtimes(output)
        assert_matches_definition(merge(spark, later, output=output), later, name)
        after = get_file_mtimes(output)
        assert before.items() <= after.items()
        assert count_parquet_rows(after.keys() - before) < 20
        merge(spark, later, output=output)
        assert get_file_mtimes(output) == after

    run_parallel_subtests(subtests, check, [merge.__name__ for merge in MERGE_JOBS])


@pytest.mark.parametrize("copies", [2, 2_000])
def test_a_large_ledger_is_written_once_straight_into_its_buckets(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(versions, "BUCKET_BYTES", 8_000)
    stored = [
        make_a_transaction(number, number, transid=number) for number in range(3_000)
    ]
    stored += [make_a_transaction(1, price, transid=9) for price in range(copies)]
    lines = [
        format_fixed_width(
            layouts.A_TRANSACTIONS, *make_a_transaction(7, 6, transid=one)
        ).encode()
        for one in (7, 2_999, 3_000)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        a_transactions=stored,
        a_transaction_lines=make_archive_rows(lines),
    )
    ledger = jobs.merge_ledger_deliveries(spark, data_dir, str(tmp_path))
    assert_matches_definition(ledger, data_dir, "merge_ledger_deliveries")
    assert (
        Versions(spark, f"{tmp_path}/ledger").current().tables["rows"].layers[0].buckets
        > 1
    )
    assert count_parquet_rows(
        get_file_mtimes(tmp_path / "ledger" / "rows")
    ) == 3_000 + len(lines)


def test_refreshing_totals_does_not_read_the_stored_ledgers_again(
    spark, awkward_data, later_files_only, tmp_path
):
    jobs.refresh_spend_totals(spark, later_files_only, output=str(tmp_path / "totals"))
    feeds_only = shutil.copytree(awkward_data, tmp_path / "feeds")
    for layout in layouts.LEDGER_FEEDS:
        write_rows(feeds_only / f"{layout.table}.parquet", layout.table, [])
    totals = jobs.refresh_spend_totals(
        spark, str(feeds_only), output=str(tmp_path / "totals")
    )
    assert_matches_definition(totals, awkward_data, "refresh_spend_totals")


def test_over_all_runs_each_line_is_staged_or_quarantined_once(
    spark, awkward_data, later_files_only, tmp_path
):
    for data_dir in (later_files_only, awkward_data, awkward_data):
        customers = jobs.upsert_a_customers(spark, data_dir, str(tmp_path))
    assert_matches_definition(customers, awkward_data, "upsert_a_customers")
    staged = Versions(spark, f"{tmp_path}/customers").read("a_customer_lines").collect()
    archive = pq.read_table(f"{awkward_data}/a_customer_lines.parquet")
    assert sorted(row.line_id for row in staged) == list(range(len(archive)))


def test_a_late_estimate_splits_a_version(spark, tmp_path):
    def estimate(income, day):
        return 1, *person("Wąs"), income, "O", day

    late = [
        encode_ebcdic(format_fixed_width(layouts.CUST_INFO, *estimate(None, day)))
        for day in ("2021-01-01", "2021-13-01")
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        cust_info=[
            estimate(500, "2020-01-01"),
            estimate(500, "2022-01-01"),
            estimate(500, "2023-01-01"),
        ],
        cust_info_records=make_archive_rows(late),
    )
    assert to_multiset(
        jobs.income_history(spark, data_dir, str(tmp_path))
    ) == to_multiset(
        [
            (1, date(2020, 1, 1), date(2021, 1, 1), 500, "O", False),
            (1, date(2021, 1, 1), date(2022, 1, 1), None, "O", False),
            (1, date(2022, 1, 1), None, 500, "O", True),
        ]
    )
    set_aside = Versions(spark, f"{tmp_path}/income_history").read("set_aside")
    assert [row.info_date for row in set_aside.collect()] == ["2021-13-01"]


def test_a_new_account_that_bridges_two_people_does_not_rename_them(spark, tmp_path):
    delivered = [(1, "One"), (1, "Two"), (2, "Stranger")]
    lines = [
        format_fixed_width(layouts.A_CUSTOMERS, number, *person(lname), "1")
        for number, lname in delivered
    ]
    data_dir = write_tables(
        tmp_path,
        b_customers=[(5, *person("One")), (6, *person("Two"))],
        a_customer_lines=make_archive_rows(line.encode("iso-8859-2") for line in lines),
    )
    assert to_multiset(jobs.stable_person_ids(spark, data_dir)) == to_multiset(
        [
            ("B", 5, "B", 5, "same"),
            ("B", 6, "B", 5, "merged"),
            ("A", 1, "B", 5, "joined"),
            ("A", 2, "A", 2, "new"),
        ]
    )
