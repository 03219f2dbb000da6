"""Tests that deliveries reusing file names produce the same history however they are run. All data is synthetic."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinfold import StoredTables, Thresholds
from kinfold.cli import main
from kinfold.plans.audience import recurring
from kinfold.plans.audience.recurring import read_current_tables, run_deliveries
from kinfold.plans.audience.stays import (
    OUTSET,
    build_membership_periods,
    build_record_log,
    spending_from,
    compact_spend_log,
)
from kinfold.sources import layouts
from kinfold.sources.export import read_export_records
from kinfold.sources.staging import BadRecordError
from kinfold.sources.versions import DraftVersion, Versions
from tests.support import (
    make_a_transaction,
    make_b_transaction,
    to_multiset,
    encode_ebcdic,
    get_file_mtimes,
    format_fixed_width,
    person,
    count_parquet_rows,
    stop_before_publishing,
    write_tables,
)
from tests.test_archive import write_feed_file

THRESHOLDS = Thresholds(
    income_threshold=1000, transaction_threshold=100, vip_income=5000, max_reject=1
)
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 9))


def make_a_transaction_line(transtype, custid, price):
    return (
        format_fixed_width(
            layouts.A_TRANSACTIONS,
            1,
            transtype,
            "240101",
            custid,
            "P1",
            1,
            price,
            "",
            None,
            "",
        ).encode()
        + b"\n"
    )


def estimate(record_id, name, income):
    return encode_ebcdic(
        format_fixed_width(
            layouts.CUST_INFO, record_id, *person(name), income, "O", "2024-01-01"
        )
    )


DELIVERIES = {
    FIRST: {
        "a-transactions.dat": make_a_transaction_line("PUR", 1, 30),
        "b-transactions.dat": b"2,P1,101,1,2024-01-01,6\r\nbad\r\n",
    },
    SECOND: {
        "a-transactions.dat": make_a_transaction_line("RET", 1, 20)
        + make_a_transaction_line("RET", 2, 100),
        "cust-info.dat": estimate(8, "Rich", 2000) + estimate(8, "Rich", 3000),
    },
    THIRD: {
        "a-transactions.dat": make_a_transaction_line("PUR", 2, 70),
        "b-transactions.dat": b"2,P1,101,1,2024-01-01,6\r\nbad\r\n",
        "b-customers.dat": "|".join(["6", *person("Spender")]).encode("cp1250"),
    },
}

EXPECTED_HISTORY = [
    # Combined spend across both shops goes 90, 120, 100, so the earner qualifies as a buyer for one day.
    ("C", 9, 1, None, FIRST, None, 2000),
    ("A", 1, 1, FIRST, SECOND, Decimal(120), 2000),
    ("C", 9, 2, SECOND, None, None, 2000),
    # Drops out after a return, then requalifies and is matched to a B account whose customer record arrives late.
    ("A", 2, 1, None, SECOND, Decimal(150), None),
    ("B", 6, 1, FIRST, THIRD, Decimal(101), None),
    ("A", 2, 2, THIRD, None, Decimal(221), None),
    # The top earner's income estimate drops, so the next highest earner is excluded as a VIP instead.
    ("C", 7, 1, None, SECOND, None, 6000),
    ("C", 8, 1, SECOND, None, None, 3000),
]


@pytest.fixture
def run(spark, tmp_path):
    incomes = {7: ("Second", 6000), 8: ("Rich", 9000), 9: ("Earner", 2000)}
    data_dir = write_tables(
        tmp_path / "stored",
        a_customers=[(1, *person("Earner"), "1"), (2, *person("Spender"), "1")],
        a_transactions=[make_a_transaction(1, 50), make_a_transaction(2, 150)],
        b_customers=[(5, *person("Earner"))],
        b_transactions=[make_b_transaction(5, 40)],
        cust_info=[
            (record_id, *person(name), income, "O", "")
            for record_id, (name, income) in incomes.items()
        ],
    )

    def deliver_and_run(*days):
        for day in days:
            for name, content in DELIVERIES[day].items():
                write_feed_file(tmp_path, f"in/{day}/{name}", content)
        return run_deliveries(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            THRESHOLDS,
            stored=StoredTables(spark, data_dir),
        )

    return deliver_and_run


def read_exported_ids(spark, tmp_path):
    return sorted(
        row.record_text[:3]
        for row in read_export_records(spark, f"{tmp_path}/out/export").collect()
    )


def test_history_tables_and_export_are_correct_after_interruption_and_late_delivery(
    spark, tmp_path, run
):
    with stop_before_publishing(after=1):
        run(FIRST)
    run(THIRD)
    assert read_exported_ids(spark, tmp_path) == ["1|A", "2|A", "7|C"]
    with mock.patch.object(
        recurring, "spending_from", wraps=spending_from
    ) as spending_from_spy:
        assert to_multiset(run(SECOND)) == to_multiset(EXPECTED_HISTORY)
    *_, spend_log_df = spending_from_spy.call_args.args
    assert OUTSET not in {row.day for row in spend_log_df.collect()}
    assert read_exported_ids(spark, tmp_path) == ["2|A", "8|C", "8|C", "9|C"]

    mtimes_before = get_file_mtimes(tmp_path / "out" / "tables")
    assert to_multiset(run()) == to_multiset(EXPECTED_HISTORY)
    assert get_file_mtimes(tmp_path / "out" / "tables") == mtimes_before
    version = Versions(spark, f"{tmp_path}/out/tables").current()
    row_counts = {name: df.count() for name, df in read_current_tables(version).items()}
    assert row_counts == {
        "a_customers": 2,
        "b_customers": 2,
        "cust_info": 4,
        "a_transactions": 6,
        "b_transactions": 2,
    }
    assert to_multiset(
        version.read("quarantine").select("received_on", "raw_bytes")
    ) == to_multiset([(FIRST, b"bad")])


def corrupt_parquet_data(path):
    """Simulate corruption by zeroing a Parquet file's data pages. The footer stays valid, but reading rows fails."""
    content = path.read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        content[:4] + bytes(len(content) - 4 - footer_size) + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink()


def test_incremental_run_handles_duplicate_late_and_incomplete_rows_without_rereading_old_records(
    spark, tmp_path
):
    def deliver_and_run(*files):
        for day, name, content in files:
            write_feed_file(tmp_path, f"in/{day}/{name}.dat", content)
        return run_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out", THRESHOLDS)

    deliver_and_run(
        (FIRST, "b-transactions", b"1,P1,101,1,2024-01-01,1\n2,P1,500,1,2024-01-01,\n"),
        (FIRST, "b-customers", b"1|Replaced\n"),
        (SECOND, "b-customers", b"2|Joined\n"),
        (THIRD, "b-customers", b"3|Newer\n"),
    )
    for path in tmp_path.glob("out/archive/b_transaction_lines.parquet/*/part-*"):
        corrupt_parquet_data(path)
    with mock.patch.object(
        DraftVersion, "upsert", autospec=True, side_effect=DraftVersion.upsert
    ) as upsert_spy:
        history_df = deliver_and_run(
            (SECOND, "b-customers-2", b"1|Twice\n1|Twice\n2|\n3|Late\n|No id\n\n"),
            (
                THIRD,
                "b-transactions",
                b"3,P1,101,1,2024-01-09,3\n3,P1,,1,2024-01-09,3\n",
            ),
        )
    assert to_multiset(history_df) == to_multiset(
        [("B", 1, 1, FIRST, None, 101, None), ("B", 3, 1, THIRD, None, 101, None)]
    )
    customers_df = read_current_tables(
        Versions(spark, f"{tmp_path}/out/tables").current()
    )["b_customers"]
    expected = [(1, "TWICE"), (1, "TWICE"), (2, "JOINED"), (2, None), (3, "NEWER")]
    assert to_multiset(customers_df.select("custid", "fname")) == to_multiset(expected)
    # Stored customers are looked up once up front, not on each side of the join that selects the latest rows.
    (upserted_df,) = (
        call.args[2]
        for call in upsert_spy.call_args_list
        if call.args[1] == "b_customers"
    )
    assert not any("/tables/b_customers/" in path for path in upserted_df.inputFiles())


def test_opening_balances_are_derived_from_totals_only_for_accounts_with_prior_spend(
    spark,
):
    daily_spend = [
        (1, OUTSET, 50),
        (1, 4, 7),
        (1, 5, 1),
        (1, 6, 30),
        (2, 3, 9),
        (2, 4, -9),
        (3, 6, 20),
        (3, 8, -5),
    ]
    rows = [
        ("A", account_id, day, Decimal(amount))
        for account_id, day, amount in daily_spend
    ]
    spend_log_df = spark.createDataFrame(
        rows, "source string, id long, day int, amount decimal(38,2)"
    )
    result_df = spending_from(
        5, compact_spend_log(spend_log_df), spend_log_df.filter("day > 3")
    ).drop("source")
    assert to_multiset(result_df) == to_multiset(
        [(1, OUTSET, 58), (1, 6, 30), (2, 3, 0), (3, 6, 20), (3, 8, -5)]
    )


def test_strict_mode_ingests_nothing_until_bad_file_is_fixed(spark, tmp_path):
    folders = f"{tmp_path}/in", f"{tmp_path}/out"
    write_feed_file(
        tmp_path,
        f"in/{FIRST}/b-transactions.dat",
        DELIVERIES[FIRST]["b-transactions.dat"],
    )
    with pytest.raises(BadRecordError, match="b-transactions.dat: bad_number"):
        run_deliveries(spark, *folders, strict=True)
    assert not list(tmp_path.glob("out/**/part-*"))
    write_feed_file(
        tmp_path, f"in/{FIRST}/b-transactions.dat", b"2,P1,101,1,2024-01-01,6\r\n"
    )
    write_feed_file(
        tmp_path, f"in/{SECOND}/b-transactions.dat", b"3,P1,101,1,2024-01-01,4\r\n"
    )
    main(
        [
            "update",
            *folders,
            "--strict",
            "--transaction-threshold",
            "100",
            "--until",
            str(FIRST),
        ]
    )
    assert read_exported_ids(spark, tmp_path) == ["6|B"]


def test_only_intervals_of_skewed_identity_are_rematerialized(spark, tmp_path):
    names = [f"N{i}" for i in range(9_000)] + ["Placeholder"] * 1_000
    incomes = [
        (record_id, *person(name), 2_000, "O", "")
        for record_id, name in enumerate(names)
    ]
    buyers = [(1, *person("N0"), "1"), (2, *person("Placeholder"), "1")]
    tables = StoredTables(
        spark, write_tables(tmp_path / "tables", a_customers=buyers, cust_info=incomes)
    )
    spend_log_df = spark.range(1, 3).selectExpr(
        "'A' AS source", "id", "1 AS day", "CAST(101 AS decimal(38,2)) AS amount"
    )
    with mock.patch(
        "kinfold.workspace.shared_folder", return_value=str(tmp_path / "shared")
    ):
        periods = to_multiset(
            build_membership_periods(
                build_record_log(tables, F.lit(OUTSET)), spend_log_df, THRESHOLDS
            )
        )
    day = date(1970, 1, 2)
    earner_periods = [
        ("C", record_id, 1, None, None if 0 < record_id < 9_000 else day, None, 2_000)
        for record_id in range(10_000)
    ]
    assert periods == to_multiset(
        [
            *earner_periods,
            *(("A", custid, 1, day, None, 101, 2_000) for custid in (1, 2)),
        ]
    )
    # Materialized rows: all intervals, then the skewed key's hash, its intervals and their split segments.
    assert (
        count_parquet_rows(get_file_mtimes(tmp_path / "shared"))
        == 10_002 + 1 + 1_001 + 2_001
    )
