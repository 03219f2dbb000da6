"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import os
import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from kinfold import StoredTables, Thresholds
from kinfold.settings import DEFAULTS
from kinfold.sources import versions
from kinfold.sources.tables import SCHEMAS
from kinfold.streaming import audience, jobs
from kinfold.streaming.audience import LiveAudience, TopEarners
from kinfold.streaming.totals import DailyTotals, NetSpend, ThresholdAlerts
from kinfold.streaming.transactions import (
    LedgerIngest,
    ReturnMatching,
    TransactionDedup,
)
from tests.support import (
    make_a_transaction,
    assert_matches_definition,
    make_b_transaction,
    to_multiset,
    run_sql_definition,
    get_file_mtimes,
    run_parallel_subtests,
    person,
    planned_scans,
    count_parquet_rows,
    stop_before_publishing,
    write_rows,
    write_tables,
)

TRANSACTION_THRESHOLD = DEFAULTS.transaction_threshold

STREAM_FACTORIES = {
    "stream_ledger_ingest": lambda spark, folder, _: LedgerIngest(spark, folder),
    "stream_dedup_transactions": lambda spark, folder, _: TransactionDedup(
        spark, folder
    ),
    "stream_return_matching": lambda spark, folder, _: ReturnMatching(spark, folder),
    "stream_net_spend": lambda spark, folder, _: NetSpend(
        spark, folder, TRANSACTION_THRESHOLD
    ),
    "stream_daily_totals": lambda spark, folder, _: DailyTotals(spark, folder),
    "stream_threshold_alerts": lambda spark, folder, _: ThresholdAlerts(
        spark, folder, TRANSACTION_THRESHOLD
    ),
    "stream_top_vips": lambda spark, folder, _: TopEarners(spark, folder, DEFAULTS),
    "stream_audience": lambda spark, folder, tables: LiveAudience(
        spark, folder, tables, DEFAULTS
    ),
}


class MicroBatchSource:
    """File-based streaming sources for tests. Each file written becomes one micro-batch."""

    def __init__(self, spark, folder, tables):
        self._folder, self._files = folder, 0
        self.streams = {}
        for table in tables:
            (folder / table).mkdir(parents=True)
            reader = spark.readStream.schema(SCHEMAS[table]).option(
                "maxFilesPerTrigger", 1
            )
            self.streams[table] = reader.parquet(str(folder / table))

    def drop(self, table, rows):
        self._files += 1
        path = self._folder / table / f"{self._files}.parquet"
        write_rows(path, table, rows)
        os.utime(path, (1e9 + self._files,) * 2)
        return self.streams


def delete_last_commits(folder):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def copy_truncated_dataset(data_dir, folder, fraction, in_order=True):
    """Copy a dataset, keeping only the first fraction of each streamed table, which leaves the last day incomplete."""
    shutil.copytree(data_dir, folder, copy_function=shutil.copyfile)
    for table in (
        "a_transactions",
        "b_transactions",
        "a_transaction_lines",
        "b_transaction_lines",
    ):
        rows = pq.read_table(folder / f"{table}.parquet")
        rows = rows.sort_by(
            [("received_on", "ascending" if in_order else "descending")]
        )
        pq.write_table(rows[: int(fraction * len(rows))], folder / f"{table}.parquet")
    return str(folder)


def test_late_arriving_rows_are_merged_into_output_table(
    spark, subtests, small_data, tmp_path
):
    partial_data_dir = copy_truncated_dataset(
        small_data, tmp_path / "some", 0.5, in_order=False
    )

    def check_job(name):
        job = getattr(jobs, f"stream_{name}")
        rows_before = to_multiset(job(spark, partial_data_dir, str(tmp_path)))
        assert to_multiset(job(spark, small_data, str(tmp_path))) != rows_before
        stored_df = versions.Versions(spark, f"{tmp_path}/{name}/tables").read("rows")
        assert_matches_definition(stored_df, small_data, f"stream_{name}")

    run_parallel_subtests(subtests, check_job, ["return_matching", "daily_totals"])


def test_purchase_arriving_a_year_late_matches_its_return_once(spark, tmp_path):
    job = ReturnMatching(spark, str(tmp_path / "job"))
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    purchase_date = date(2022, 3, 1)
    return_date = date(2022, 3, 31)
    purchase_row = make_a_transaction(1, 1, day=purchase_date)
    return_row = make_a_transaction(
        1, 1, kind="RET", transid=2, day=return_date, returnid=1
    )
    for rows in (
        [return_row],
        [make_a_transaction(1, 1, transid=3, day=date(2023, 4, 1))],
        [purchase_row],
        [return_row, purchase_row],
    ):
        source.drop("a_transactions", rows)
    job.catch_up(source.streams)
    assert to_multiset(job.result()) == to_multiset(
        [(2, 1, 1, purchase_date, return_date)]
    )


def test_single_row_batch_writes_few_rows_and_reads_no_customer_table(
    spark, subtests, tmp_path
):
    account_ids, day1, day2, day3 = range(400), *(
        date(2023, 1, day) for day in (1, 2, 3)
    )
    incomes = [
        (record_id, *person(f"C{record_id}"), 90_000 + record_id, "O", "2020-01-01")
        for record_id in account_ids
    ]
    customers = [(custid, *person(f"A{custid}"), "1") for custid in account_ids]
    tables = StoredTables(
        spark,
        write_tables(tmp_path / "tables", a_customers=customers, cust_info=incomes),
    )
    sales = [
        make_a_transaction(custid, 400_000, transid=custid, day=day1)
        for custid in account_ids
    ] + [make_a_transaction(1, 1, day=day2)]
    batches = {
        "a_transactions": (
            sales,
            [make_a_transaction(7, 200_000, kind="RET", day=day3, returnid=7)],
        ),
        "cust_info": (incomes, [(399, *person("C399"), 5, "O", "2021-01-01")]),
    }

    def check_job(name):
        folder = tmp_path / name / "job"
        job = STREAM_FACTORIES[name](spark, str(folder), tables)
        source = MicroBatchSource(spark, tmp_path / name / "inbox", job.inputs)
        table = job.inputs[0]
        job.catch_up(source.drop(table, batches[table][0]))
        files_before = get_file_mtimes(folder)
        rows_before = to_multiset(job.result())
        STREAM_FACTORIES[name](spark, str(folder), {}).catch_up(
            source.drop(table, batches[table][1])
        )
        assert count_parquet_rows(
            get_file_mtimes(folder).keys() - files_before
        ) <= 3 + DEFAULTS.max_reject * (name == "stream_top_vips")
        assert (
            to_multiset(job.result()) != rows_before
            or name == "stream_threshold_alerts"
        )

    names = ["audience", "threshold_alerts", "return_matching", "top_vips", "net_spend"]
    run_parallel_subtests(subtests, check_job, [f"stream_{name}" for name in names])


@pytest.mark.parametrize("periods_done", [0, 1])
def test_interrupted_backfill_resumes_with_new_rows_and_is_idempotent(
    spark, awkward_data, tmp_path, periods_done
):
    with stop_before_publishing(after=periods_done):
        jobs.stream_threshold_alerts(
            spark,
            copy_truncated_dataset(awkward_data, tmp_path / "earlier", 0.7),
            output=str(tmp_path),
        )
    for _ in range(2):
        alerts_df = jobs.stream_threshold_alerts(
            spark, awkward_data, output=str(tmp_path)
        )
        assert_matches_definition(alerts_df, awkward_data, "stream_threshold_alerts")


def test_side_outputs_contain_all_rows_excluded_from_main_outputs(
    spark, awkward_data, tmp_path
):
    timely_count = sum(
        row.entries
        for row in jobs.stream_daily_totals(
            spark, awkward_data, str(tmp_path)
        ).collect()
    )
    untimely_count = spark.read.parquet(f"{tmp_path}/daily_totals/untimely").count()
    assert timely_count + untimely_count == len(
        run_sql_definition(awkward_data, "ledger_entries")
    )

    jobs.stream_ledger_ingest(spark, awkward_data, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/ledger_ingest/quarantine")
    expected = [
        row
        for row in run_sql_definition(awkward_data, "quarantine_bad_records")
        if "transaction" in row[0]
    ]
    assert to_multiset(
        quarantine_df.select("feed", "line_id", "file_name", "reason", "field_name")
    ) == to_multiset(expected)


def test_alert_is_emitted_once_after_its_day_closes(spark, tmp_path):
    job = ThresholdAlerts(spark, str(tmp_path / "job"), threshold=100)
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    day1, day2, day3 = (date(2023, 1, day) for day in (1, 2, 3))
    job.catch_up(
        source.drop(
            "a_transactions",
            [
                make_a_transaction(1, 150, day=day1),
                make_a_transaction(2, 150, day=day1),
            ],
        )
    )
    assert job.result().isEmpty()
    returns = [
        make_a_transaction(1, 60, kind="RET", day=day1),
        make_a_transaction(2, 150, kind="RET", day=day2),
    ]
    job.catch_up(
        source.drop(
            "a_transactions",
            returns + [make_a_transaction(custid, 200, day=day3) for custid in (1, 2)],
        )
    )
    assert to_multiset(job.result()) == to_multiset([("A", 2, day1, 150)])
    job.close_day()
    assert to_multiset(job.result()) == to_multiset(
        [("A", 2, day1, 150), ("A", 1, day3, 290)]
    )


def test_output_table_matches_returned_alerts_after_close_day_and_late_rows(
    spark, tmp_path
):
    day1, day2, day3 = (date(2023, 1, day) for day in (1, 2, 3))
    sales = [
        make_a_transaction(*sale, day=day)
        for *sale, day in [(1, 150, day1), (2, 60, day2), (3, 150, day2)]
    ]
    sales.append(make_a_transaction(4, 150, day=day3))
    late_rows = [
        make_a_transaction(1, 5, day=day2),
        make_a_transaction(2, 50, day=day1),
        make_a_transaction(3, 90, kind="RET", day=day1),
    ]
    store = versions.Versions(spark, f"{tmp_path}/threshold_alerts/tables")

    def run_alerts(rows, **options):
        data_dir = write_tables(tmp_path / f"tables-{len(rows)}", a_transactions=rows)
        return to_multiset(
            jobs.stream_threshold_alerts(
                spark, data_dir, Thresholds(0, 100), str(tmp_path), **options
            )
        )

    unchanged_alerts = [("A", 1, day1, 150), ("A", 4, day3, 150)]
    assert (
        run_alerts(sales, close_day=True)
        == to_multiset(store.read("rows"))
        == to_multiset([*unchanged_alerts, ("A", 3, day2, 150)])
    )
    files_before = get_file_mtimes(f"{store.folder}/rows")
    with mock.patch.object(versions, "MERGE_WIDTH", 9):
        assert (
            run_alerts(sales + late_rows)
            == to_multiset(store.read("rows"))
            == to_multiset([*unchanged_alerts, ("A", 2, day2, 110)])
        )
    assert (
        count_parquet_rows(
            get_file_mtimes(f"{store.folder}/rows").keys() - files_before
        )
        == 2
    )


def test_batch_scans_daily_totals_at_most_five_times(spark, tmp_path):
    job = ThresholdAlerts(spark, str(tmp_path / "job"), threshold=100)
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(60)]
    sales = [
        make_a_transaction(custid, 2, day=day) for day in days for custid in range(10)
    ]
    job.catch_up(source.drop("a_transactions", sales[:20]))
    with planned_scans() as scans:
        job.catch_up(source.drop("a_transactions", sales[20:]))
    assert to_multiset(job.result()) == to_multiset(
        ("A", custid, days[50], 102) for custid in range(10)
    )
    assert 0 < sum(row_count > 500 for _, row_count in scans) <= 5


def test_alerts_count_duplicates_and_skip_empty_batches_and_null_days_or_accounts(
    spark, tmp_path
):
    job = ThresholdAlerts(spark, str(tmp_path / "job"), threshold=100)
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    day1, day2, day3 = (date(2023, 1, day) for day in (1, 2, 3))
    source.drop("a_transactions", [])
    source.drop("b_transactions", [(*make_b_transaction(1, 500)[:-1], None)])
    source.drop(
        "a_transactions",
        [
            make_a_transaction(1, 60, day=day2),
            make_a_transaction(2, 5, day=day3),
            (*make_a_transaction(3, 500)[:-1], None),
        ],
    )
    source.drop(
        "b_transactions",
        [make_b_transaction(1, 60, day=day1), make_b_transaction(None, 500, day=day3)],
    )
    source.drop(
        "a_transactions",
        [
            make_a_transaction(1, 30, day=day1),
            make_a_transaction(1, 30, day=day1),
            make_a_transaction(1, 900, None, day=day2),
        ],
    )
    source.drop("b_transactions", [make_b_transaction(1, 60, day=day1)])
    job.catch_up(source.streams)
    assert to_multiset(job.result()) == to_multiset([("A", 1, day2, 120)])
    assert to_multiset(job.expected_alerts()) == to_multiset(
        [("A", 1, day2, 120), ("B", 1, day1, 120)]
    )


def test_top_earners_reads_candidates_only_when_runner_up_buffer_is_exhausted(
    spark, tmp_path
):
    job = TopEarners(
        spark,
        str(tmp_path / "job"),
        Thresholds(vip_income=10, max_reject=2),
        runners_up=1,
    )
    source, incomes = MicroBatchSource(spark, tmp_path / "inbox", job.inputs), {}
    batches = [
        ({1: 90, 2: 80, 3: 70, 5: 60, 6: 60, 7: 50, 8: 5}, True),
        ({7: 59, 8: 60}, False),
        ({1: 20, 4: 60}, False),
        ({2: 3, 3: 55}, True),
        ({record_id: 100 + record_id for record_id in range(10, 15)}, False),
        ({14: 0, 13: 61}, True),
    ]
    for day, (changes, expect_refill) in enumerate(batches, 1):
        incomes |= changes
        rows = [
            (record_id, *person("Earner"), income, "O", f"2023-01-0{day}")
            for record_id, income in changes.items()
        ]
        with mock.patch.object(
            versions.Version, "read", autospec=True, side_effect=versions.Version.read
        ) as read_spy:
            job.catch_up(source.drop("cust_info", rows))
        assert (
            any(call.args[1] == "candidates" for call in read_spy.call_args_list)
            == expect_refill
        )
        top_ids = sorted(
            incomes, key=lambda record_id: (-incomes[record_id], record_id)
        )[:2]
        assert to_multiset(job.result().select("vip_rank", "id")) == to_multiset(
            enumerate(top_ids, 1)
        )


def test_lookup_of_ten_scattered_accounts_prunes_most_customer_files(spark, tmp_path):
    customers = [
        (custid, *person(f"{custid**9:x}", f"{custid**8:x}"), "1")
        for custid in range(10_000)
    ]
    tables = StoredTables(
        spark, write_tables(tmp_path / "tables", a_customers=customers)
    )
    job = LiveAudience(spark, str(tmp_path / "job"), tables, DEFAULTS)
    input_files = {}
    original_lookup = versions.Version.lookup
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    with mock.patch.object(versions, "BUCKET_BYTES", 8_000):
        job.catch_up(source.streams)

    def lookup_spy(version, name, keys_df):
        input_files[name] = original_lookup(version, name, keys_df).inputFiles()
        return original_lookup(version, name, keys_df)

    with mock.patch.object(versions.Version, "lookup", lookup_spy):
        job.catch_up(
            source.drop(
                "a_transactions",
                [
                    make_a_transaction(custid, 400_000)
                    for custid in range(0, 10_000, 1_000)
                ],
            )
        )
    assert sorted(row.id for row in job.result().collect()) == list(
        range(0, 10_000, 1_000)
    )
    assert (
        sum("/records/" in path for path in input_files["records"])
        <= len(job.versions.read("records").inputFiles()) / 10
    )


def test_returns_match_purchases_at_window_boundaries_in_any_arrival_order(
    spark, tmp_path
):
    job = ReturnMatching(spark, str(tmp_path / "job"))
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    window_start = date(2023, 3, 1)
    window_end = date(2023, 3, 31)
    after_window = date(2023, 4, 1)
    last_arrival = date(2023, 4, 30)

    def make_return(transid, purchase_id, day, received, custid=1):
        return make_a_transaction(
            custid,
            1,
            kind="RET",
            transid=transid,
            day=day,
            received=received,
            returnid=purchase_id,
        )

    batches = [
        [
            make_a_transaction(1, 1, transid=1, day=window_start),
            make_return(20, 2, window_end, window_end),
        ],
        [make_return(20, 2, window_end, window_end)],
        [
            make_a_transaction(1, 1, transid=2, day=window_start, received=window_end),
            make_a_transaction(1, 1, transid=3, day=last_arrival),
        ],
        [
            make_return(11, 1, after_window, last_arrival),
            make_return(12, 1, window_end, last_arrival, custid=2),
        ],
        [make_return(10, 1, window_end, last_arrival)],
    ]
    for rows in batches:
        source.drop("a_transactions", rows)
    job.catch_up(source.streams)
    assert to_multiset(job.result()) == to_multiset(
        [(10, 1, 1, window_start, window_end), (20, 2, 1, window_start, window_end)]
    )


def test_member_source_changes_and_reverts_as_spend_crosses_threshold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        a_customers=[(1, *person("Earner"), "1"), (2, *person("Spender"), "1")],
        b_customers=[(5, *person("Earner"))],
        cust_info=[(9, *person("Earner"), 2000, "O", "")],
    )
    job = LiveAudience(
        spark,
        str(tmp_path / "job"),
        StoredTables(spark, data_dir),
        Thresholds(1000, 100, 5000),
    )
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)

    def run_and_collect_members():
        job.catch_up(source.streams)
        return to_multiset(job.result().select("source", "id", "purchases"))

    assert run_and_collect_members() == to_multiset([("C", 9, None)])
    source.drop(
        "a_transactions", [make_a_transaction(1, 60), make_a_transaction(2, 101)]
    )
    source.drop("b_transactions", [make_b_transaction(5, 60)])
    assert run_and_collect_members() == to_multiset(
        [("A", 1, Decimal(120)), ("A", 2, Decimal(101))]
    )
    source.drop(
        "a_transactions",
        [make_a_transaction(1, 20, kind="RET"), make_a_transaction(2, 1, kind="RET")],
    )
    assert run_and_collect_members() == to_multiset([("C", 9, None)])


def test_matches_only_groups_where_an_account_exceeded_half_the_threshold(
    spark, tmp_path
):
    customers = [(custid, *person(f"N{custid}"), "1") for custid in range(500)]
    data_dir = write_tables(
        tmp_path / "tables", a_customers=customers, b_customers=[(5, *person("N0"))]
    )
    job = LiveAudience(
        spark,
        str(tmp_path / "job"),
        StoredTables(spark, data_dir),
        Thresholds(1000, 100, 5000),
    )
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    job.catch_up(
        source.drop(
            "a_transactions",
            [make_a_transaction(custid, 50 if custid else 51) for custid in range(500)],
        )
    )
    assert (
        count_parquet_rows(get_file_mtimes(tmp_path / "job" / "tables" / "rows")) == 1
    )
    job.catch_up(source.drop("b_transactions", [make_b_transaction(5, 50)]))
    assert to_multiset(job.result().select("source", "id", "purchases")) == to_multiset(
        [("A", 0, Decimal(101))]
    )


def test_audience_limits_scans_of_records_and_new_totals(spark, tmp_path):
    customers = [(custid, *person(f"N{custid}"), "1") for custid in range(500)]
    data_dir = write_tables(tmp_path / "shop tables 100%", a_customers=customers)
    job = LiveAudience(
        spark,
        str(tmp_path / "job"),
        StoredTables(spark, data_dir),
        Thresholds(1000, 100, 5000),
    )
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)

    def run_and_count_scans(table):
        with planned_scans() as scans:
            job.catch_up(source.streams)
        return sum(
            any(f"/tables/{table}/" in str(path) for path in paths)
            for paths, _ in scans
        )

    with mock.patch.object(versions, "BUCKET_BYTES", 8_000):
        scan_counts = [run_and_count_scans("records")]
    for _ in range(2):
        source.drop(
            "a_transactions", [make_a_transaction(1, 60), make_a_transaction(2, 10)]
        )
        scan_counts.append(run_and_count_scans("totals"))
    assert scan_counts == [2, 2, 7]
    assert to_multiset(job.result().select("source", "id", "purchases")) == to_multiset(
        [("A", 1, 120)]
    )


def test_matching_inputs_are_partitioned_by_source(spark, tmp_path):
    customer_tables = {
        "a_customers": [(1, *person("Both"), "1")],
        "b_customers": [(5, *person("Both"))],
    }
    data_dir = write_tables(
        tmp_path / "tables",
        cust_info=[(9, *person("Both"), 2000, "O", "")],
        **customer_tables,
    )
    job = LiveAudience(
        spark,
        str(tmp_path / "job"),
        StoredTables(spark, data_dir),
        Thresholds(1000, 100, 5000),
    )
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    source.drop("a_transactions", [make_a_transaction(1, 60)])
    with mock.patch.object(
        audience, "Audience", wraps=audience.Audience
    ) as audience_spy:
        job.catch_up(source.drop("b_transactions", [make_b_transaction(5, 60)]))
    tables, _, totals_df, _ = audience_spy.call_args.args
    partition_dirs = [
        {Path(urlparse(uri).path).parent for uri in df.inputFiles()}
        for df in (tables["cust_info"], totals_df)
    ]
    assert [
        sorted(folder.name for folder in folders) for folders in partition_dirs
    ] == [
        ["source=A", "source=B", "source=C"],
        ["source=A", "source=B"],
    ]
    assert not any(folder.exists() for folders in partition_dirs for folder in folders)


def test_audience_preserves_duplicates_and_nulls_across_empty_batches_and_decreasing_totals(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "tables",
        a_customers=[
            *[(1, *person("Twice"), "1")] * 2,
            (None, *person("Twice"), "1"),
            (2, *person(None), "1"),
        ],
        b_customers=[(5, *person("Twice"))],
        cust_info=[
            (9, *person(None), 2000, "O", ""),
            (None, *person("Twice"), 2000, "O", ""),
        ],
    )
    job = LiveAudience(
        spark,
        str(tmp_path / "job"),
        StoredTables(spark, data_dir),
        Thresholds(1000, 100, 5000),
    )
    source = MicroBatchSource(spark, tmp_path / "inbox", job.inputs)
    source.drop(
        "a_transactions",
        [
            make_a_transaction(1, 95),
            make_a_transaction(2, 101),
            make_a_transaction(3, 500),
            make_a_transaction(None, 500),
        ],
    )
    source.drop(
        "b_transactions",
        [
            make_b_transaction(5, 10),
            make_b_transaction(5, 10),
            make_b_transaction(6, 200),
            make_b_transaction(None, 500),
        ],
    )
    source.drop("a_transactions", [])
    source.drop(
        "a_transactions",
        [make_a_transaction(1, 5, kind="RET"), make_a_transaction(2, 100, kind="RET")],
    )
    job.catch_up(source.streams)
    expected = [("A", 1, 110), ("A", 1, 110), ("B", 6, 200), ("C", 9, None)]
    assert to_multiset(job.result().select("source", "id", "purchases")) == to_multiset(
        expected
    )
