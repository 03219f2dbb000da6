"""Tests for the audience rules against hand-computed results. Each synthetic surname names the scenario it covers."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kinfold import StoredTables, Thresholds
from kinfold.cli import main
from kinfold.operators.ranking import SMALL_ROW_THRESHOLD
from kinfold.plans.audience import campaigns, income, jobs, steps
from kinfold.plans.audience.selection import Audience
from kinfold.plans.ingest.jobs import resumable_delivery_load
from kinfold.sources import layouts
from kinfold.sources.export import read_export, read_export_records
from kinfold.workspace import shared_folder
from tests.support import (
    make_a_transaction,
    assert_matches_definition,
    make_b_transaction,
    to_multiset,
    encode_ebcdic,
    get_file_mtimes,
    format_fixed_width,
    person,
    count_parquet_rows,
    write_tables,
)

THRESHOLDS = Thresholds(
    income_threshold=1000, transaction_threshold=100, vip_income=5000, max_reject=2
)

TABLES = {
    "a_customers": [
        (1, *person("Combined"), "1"),
        (2, *person("Defaults"), ""),
        (3, *person("AtTheLimit"), "1"),
        (5, *person("LowSpender"), "1"),
        (6, *person("VipWhoSpends"), "1"),
        (9, *person("OnlyAdjusted"), "1"),
        (10, *person("Returner"), "1"),
        (13, *person("NoStreet", street=""), "1"),
        (14, *person("Twice"), "1"),
        (15, *person("Twice"), "1"),
    ],
    "a_transactions": [
        make_a_transaction(1, 40, 2),
        make_a_transaction(1, 20, kind="RET"),
        make_a_transaction(2, 50, 3),
        make_a_transaction(3, 100),
        make_a_transaction(5, 10),
        make_a_transaction(6, 500),
        make_a_transaction(9, 999, kind="ADJ"),
        make_a_transaction(10, 50, kind="RET"),
        make_a_transaction(11, 900),
        make_a_transaction(13, 150),
        make_a_transaction(14, 10),
        make_a_transaction(15, 20),
    ],
    "b_customers": [
        (101, *person("combined")),
        (104, *person("onlyb", postcode="950")),
        (109, *person("onlyadjusted")),
        (110, *person("returner")),
        (113, *person("nostreet", street=None)),
        (114, *person("twice")),
    ],
    "b_transactions": [
        make_b_transaction(101, "50.50"),
        make_b_transaction(104, 70, 2),
        make_b_transaction(109, 200),
        make_b_transaction(110, 120),
        make_b_transaction(112, 300),
        make_b_transaction(113, 160),
        make_b_transaction(114, 200),
        make_b_transaction(None, 999),
    ],
    "cust_info": [
        (201, *person("Combined"), 2000, "O", "2020-01-01"),
        (203, *person("AtTheLimit"), 1000, "R", "2020-01-01"),
        (205, *person("LowSpender"), 3000, "", "2020-01-01"),
        (206, *person("VipWhoSpends"), 9000, "O", "2020-01-01"),
        (207, *person("Vip"), 8000, "O", "2020-01-01"),
        (208, *person("BeyondTheCap"), 8000, "R", "2020-01-01"),
        (213, *person("NoStreet", street=""), 4000, "R", "2020-01-01"),
    ],
}


def make_audience_row(
    customer_id, source, identity, preferred, est_income, own_or_rent, purchases
):
    upper_identity = [value and value.upper() for value in identity]
    return (
        customer_id,
        source,
        *upper_identity,
        preferred,
        est_income,
        own_or_rent,
        purchases and Decimal(purchases),
    )


EXPECTED_AUDIENCE = [
    make_audience_row(1, "A", person("Combined"), "1", 2000, "O", "110.50"),
    make_audience_row(2, "A", person("Defaults"), "2", None, "U", "150.00"),
    make_audience_row(
        104, "B", person("OnlyB", postcode="00950"), "2", None, "U", "140.00"
    ),
    make_audience_row(205, "C", person("LowSpender"), "2", 3000, "", None),
    make_audience_row(6, "A", person("VipWhoSpends"), "1", None, "U", "500.00"),
    make_audience_row(208, "C", person("BeyondTheCap"), "2", 8000, "R", None),
    make_audience_row(109, "B", person("OnlyAdjusted"), "2", None, "U", "200.00"),
    make_audience_row(112, "B", [None] * 6, "2", None, "U", "300.00"),
    make_audience_row(13, "A", person("NoStreet", street=""), "1", 4000, "R", "150.00"),
    make_audience_row(
        113, "B", person("NoStreet", street=None), "2", None, "U", "160.00"
    ),
    make_audience_row(14, "A", person("Twice"), "1", None, "U", "210.00"),
    make_audience_row(15, "A", person("Twice"), "1", None, "U", "220.00"),
]


def joined(values, separator):
    return separator.join("" if value is None else str(value) for value in values)


@pytest.fixture
def input_dir(tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    for layout in layouts.FEEDS:
        rows = [row[: len(layout.fields)] for row in TABLES[layout.table]]
        records = [
            (
                joined(row, layout.separator)
                if layout.separator
                else format_fixed_width(layout, *row)
            )
            for row in rows
        ]
        content = (
            encode_ebcdic("".join(records))
            if layout.record_length
            else "\n".join(records).encode(layout.charset.codec)
        )
        (folder / f"{layout.file_prefix}.dat").write_bytes(content)
    return folder


def test_audience_matches_expected_and_overwrites_only_previous_output(spark, tmp_path):
    data_dir = output = write_tables(tmp_path, **TABLES)
    jobs.customer_audience(spark, data_dir, Thresholds(0, 0, 0, 0), output)
    assert to_multiset(
        jobs.customer_audience(spark, data_dir, THRESHOLDS, output)
    ) == to_multiset(EXPECTED_AUDIENCE)


def test_cli_export_end_to_end(spark, input_dir, tmp_path):
    threshold_args = "--income-threshold 1000 --transaction-threshold 100 --vip-income 5000 --max-reject 2".split()
    command = ["export", str(input_dir), str(tmp_path / "output"), *threshold_args]
    expected = to_multiset((joined(row, "|"),) for row in EXPECTED_AUDIENCE)
    main([*command, "--strict"])
    assert (
        to_multiset(read_export_records(spark, str(tmp_path / "output/export")))
        == expected
    )

    (input_dir / "b-transactions-late[1].dat").write_bytes(b"TRAILER,1\n")
    with pytest.raises(SystemExit, match=r"b-transactions-late\[1\].dat: bad_number"):
        main([*command, "--strict"])
    assert (
        to_multiset(read_export_records(spark, str(tmp_path / "output/export")))
        == expected
    )
    main(command)
    assert (
        to_multiset(read_export_records(spark, str(tmp_path / "output/export")))
        == expected
    )


def test_answer_questions_reads_raw_files_and_stages_reusable_tables(
    spark, input_dir, tmp_path
):
    content = (input_dir / "cust-info.dat").read_bytes()
    terminated_records = (
        content[start : start + 307] + b"\x25" for start in range(0, len(content), 307)
    )
    (input_dir / "cust-info.dat").write_bytes(b"".join(terminated_records))
    answers = jobs.answer_questions(
        spark,
        str(input_dir),
        str(tmp_path),
        THRESHOLDS,
        newline_column=True,
        record_length=308,
    )
    counts = {
        "a_inner_rows": 3,
        "a_outer_rows": 10,
        "b_inner_rows": 6,
        "b_outer_rows": 7,
        "vip_rows": 2,
    }
    assert to_multiset(answers) == to_multiset(
        [
            ("top_income", 8000, "C", 208, "ŁUCJA", "BEYONDTHECAP"),
            ("top_spender", 500, "A", 6, "ŁUCJA", "VIPWHOSPENDS"),
            *(
                (question, count, *[None] * 4)
                for question, count in {**counts, "audience_rows": 12}.items()
            ),
        ]
    )
    assert dict(answers.dtypes)["answer"] == "decimal(38,2)"
    exported = read_export_records(spark, f"{tmp_path}/export")
    assert to_multiset(exported) == to_multiset(
        (joined([*row, '"\n"'], "|"),) for row in EXPECTED_AUDIENCE
    )
    assert steps.top_income(spark, f"{tmp_path}/staged", THRESHOLDS).first().id == 208
    assert steps.top_spender(spark, f"{tmp_path}/staged", THRESHOLDS).first().a_id == 6


def test_loader_ingests_files_archived_by_cli(spark, input_dir, tmp_path):
    main(["archive", str(input_dir), str(tmp_path / "archive")])
    manifest = resumable_delivery_load(spark, str(tmp_path / "archive")).select(
        "file_name", "loaded", "control_total"
    )
    assert to_multiset(manifest) == to_multiset(
        [
            ("a-customers.dat", 10, None),
            ("a-transactions.dat", 12, 2989),
            ("b-customers.dat", 6, None),
            ("b-transactions.dat", 8, Decimal("2169.50")),
            ("cust-info.dat", 7, 35_000),
        ]
    )


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    assert "customer_audience" in capsys.readouterr().out
    data_dir = write_tables(tmp_path / "tables", **TABLES)
    main(
        [
            "run",
            "filter_spend_a",
            data_dir,
            "--transaction-threshold",
            "400",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert [
        row.custid for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == [6]
    with pytest.raises(SystemExit, match="takes no strict"):
        main(["run", "net_spend", data_dir, "--strict"])


def test_placeholder_identity_is_detected_as_hot_key_and_keeps_join_fanout(
    spark, tmp_path
):
    placeholder = person("Brak")
    data_dir = write_tables(
        tmp_path,
        a_customers=TABLES["a_customers"]
        + [(i % 700, *placeholder, "1") for i in range(2000)],
        a_transactions=[
            make_a_transaction(custid, 500 * custid) for custid in range(700)
        ],
        b_customers=[(custid, *placeholder) for custid in range(3)],
        b_transactions=[
            make_b_transaction(custid, 100_000 * custid) for custid in range(6)
        ],
        cust_info=[(custid, *placeholder, 60_000, "O", "") for custid in range(2)],
    )
    audience = Audience(StoredTables(spark, data_dir))
    assert audience.crowds.tiled.count() == 1
    assert_matches_definition(audience.members, data_dir, "customer_audience")


@pytest.mark.parametrize("partners", [0, 1])
def test_materializes_only_hot_key_rows_with_join_matches(spark, tmp_path, partners):
    regular_ids = range(10_000, 30_000)
    hot_key_ids = range(1500)
    names = dict.fromkeys(hot_key_ids, "Brak") | {
        custid: f"N{custid}" for custid in regular_ids
    }
    data_dir = write_tables(
        tmp_path,
        a_customers=[(custid, *person(name), "") for custid, name in names.items()],
        a_transactions=[make_a_transaction(custid, 300_001) for custid in names],
        b_customers=[(custid, *[None] * 6) for custid in hot_key_ids]
        + [(-1, *person("Brak"))] * partners,
        b_transactions=[make_b_transaction(-1, 1)],
    )
    mtimes_before = get_file_mtimes(shared_folder(spark))
    audience = Audience(StoredTables(spark, data_dir))
    assert audience.members.count() == len(hot_key_ids) + len(regular_ids)
    assert (audience.crowds.tiled is not None) == bool(partners)
    # The hot key's rows pass through two joins.
    assert (
        count_parquet_rows(get_file_mtimes(shared_folder(spark)).keys() - mtimes_before)
        < 2 * len(hot_key_ids) * partners + 10
    )


def test_reports_count_a_trillion_rows_without_materializing_them(spark, tmp_path):
    placeholder = person("Brak")
    accounts = range(1, 20_001)
    data_dir = write_tables(
        tmp_path,
        a_customers=[(custid, *placeholder, "1") for custid in accounts],
        a_transactions=[make_a_transaction(custid, custid) for custid in accounts],
        b_customers=[(custid, *placeholder) for custid in accounts],
        b_transactions=[make_b_transaction(custid, custid) for custid in accounts],
        cust_info=[(1, *placeholder, 60_000, "O", "")] * 5000,
    )
    thresholds = Thresholds(transaction_threshold=len(accounts))
    # Shop A's account n exceeds the spend threshold when paired with any of shop B's top n spenders.
    stage_counts = dict(jobs.audience_funnel(spark, data_dir, thresholds).collect())
    assert (stage_counts["matched"], stage_counts["spenders"]) == (
        len(accounts) ** 2,
        sum(accounts),
    )
    assert stage_counts["audience"] == 5000 * sum(accounts) > 10**12
    top_spenders_df = jobs.top_spenders_by_region(
        spark, data_dir, thresholds, count=3
    ).select("spend_rank", "a_id", "b_id")
    assert to_multiset(top_spenders_df) == to_multiset(
        [(1, 20_000, 20_000), (2, 19_999, 20_000), (3, 20_000, 19_999)]
    )


def test_top_earners_is_correct_when_cap_is_too_large_to_broadcast(spark):
    rows = [(i % 9000, i * 7919 % 500) for i in range(2 * SMALL_ROW_THRESHOLD)]
    cap = SMALL_ROW_THRESHOLD + 17
    expected = {}
    for rank, (custid, est_income) in enumerate(
        sorted(rows, key=lambda row: (-row[1], row[0]))[:cap], start=1
    ):
        expected.setdefault(custid, (custid, rank, est_income))
    cust_info = spark.createDataFrame(rows, "id bigint, est_income bigint")
    assert to_multiset(income.top_earners(cust_info, 0, cap)) == to_multiset(
        expected.values()
    )


def test_export_is_partitioned_by_campaign(spark, awkward_data, tmp_path):
    members = jobs.campaign_audiences(spark, awkward_data, str(tmp_path)).replace(
        "", None
    )
    for campaign_id in (3, 4):
        campaign_df = members.filter(F.col("campaign_id") == campaign_id).drop(
            "campaign_id"
        )
        assert to_multiset(
            read_export(
                spark,
                f"{tmp_path}/campaigns/campaign_id={campaign_id}",
                campaign_df.schema,
            )
        ) == to_multiset(campaign_df)


def test_evaluates_many_campaigns_in_one_run(spark, tmp_path):
    settings = [
        (campaign_id, "", 1000, 100, 5000, 2) for campaign_id in range(10_000)
    ] + [(-1, "", 8000, 499, 9000, 2)]
    members = campaigns.campaign_audiences(
        StoredTables(spark, write_tables(tmp_path, **TABLES, campaigns=settings))
    )
    ids_by_campaign = members.groupBy("campaign_id").agg(
        F.sort_array(F.collect_list("id"))
    )
    assert dict(ids_by_campaign.collect()) == dict.fromkeys(
        range(10_000), sorted(row[0] for row in EXPECTED_AUDIENCE)
    ) | {-1: [6]}


def test_control_group_job_holds_out_one_member_per_small_source(spark, tmp_path):
    assignments = jobs.audience_control_group(
        spark, write_tables(tmp_path, **TABLES), THRESHOLDS
    ).collect()
    assert to_multiset(
        (row.id, row.source, row.audience_rows) for row in assignments
    ) == to_multiset((*row[:2], 1) for row in EXPECTED_AUDIENCE)
    assert sorted(row.source for row in assignments if row.arm == "control") == [
        "A",
        "B",
        "C",
    ]


def test_mailed_and_excluded_row_counts_reconcile_with_audience(
    spark, awkward_data, tmp_path
):
    deduplicated_df = jobs.deduplicated_audience(
        spark, awkward_data, output=str(tmp_path)
    )
    assert to_multiset(
        read_export(spark, str(tmp_path / "mailing/list"), deduplicated_df.schema)
    ) == to_multiset(deduplicated_df)
    mailed_count = deduplicated_df.agg(F.sum("merged_rows")).first()[0]
    excluded_df = spark.read.parquet(f"{tmp_path}/mailing/set_aside")
    assert (
        mailed_count + excluded_df.count()
        == Audience(StoredTables(spark, awkward_data)).members.count()
    )


def test_control_group_is_exact_uniform_and_deterministic_ten_percent_sample(spark):
    sizes = {"A": 2001, "B": 10, "C": 1}
    rows = [
        (source, custid) for source, size in sizes.items() for custid in range(size)
    ] + [("A", 5)] * 900
    members = spark.createDataFrame(rows, "source string, id bigint").withColumn(
        "rows", F.lit(1)
    )
    assignments = campaigns.assign_control_group(members, seed=7).collect()
    assert sum(row.audience_rows for row in assignments) == len(rows)
    for source, size in sizes.items():
        control_ids = [
            row.id
            for row in assignments
            if row.source == source and row.arm == "control"
        ]
        assert len(control_ids) == math.ceil(size / 10)
        assert (
            abs(
                sum(custid < size // 2 for custid in control_ids) - len(control_ids) / 2
            )
            <= 1 + 2 * len(control_ids) ** 0.5
        )
    assert to_multiset(
        campaigns.assign_control_group(members.repartition(5), seed=7)
    ) == to_multiset(assignments)
    assert to_multiset(campaigns.assign_control_group(members, seed=8)) != to_multiset(
        assignments
    )
