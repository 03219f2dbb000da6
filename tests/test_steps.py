"""Tests for each pipeline step, from raw bytes to export, using the example audience and hand-written expected rows."""

from decimal import Decimal
from functools import partial

from kinfold.plans.audience import jobs, steps
from kinfold.plans.ingest import jobs as ingest
from tests.support import (
    make_archive_rows,
    to_multiset,
    run_parallel_subtests,
    write_tables,
)
from tests.test_audience import EXPECTED_AUDIENCE, TABLES, THRESHOLDS, joined

HALF = Decimal("0.50")

# Columns: IDs in A, B and C, last name, preferred flag, income, housing tenure and purchases.
QUALIFIED_ROWS = [
    (1, 101, 201, "COMBINED", "1", 2000, "O", 110 + HALF),
    (2, None, None, "DEFAULTS", "", None, None, 150),
    (None, 104, None, "ONLYB", None, None, None, 140),
    (None, None, 205, "LOWSPENDER", None, 3000, "", None),
    (6, None, None, "VIPWHOSPENDS", "1", None, None, 500),
    (None, None, 208, "BEYONDTHECAP", None, 8000, "R", None),
    (None, 109, None, "ONLYADJUSTED", None, None, None, 200),
    (None, 112, None, None, None, None, None, 300),
    (13, None, 213, "NOSTREET", "1", 4000, "R", 150),
    (None, 113, None, "NOSTREET", None, None, None, 160),
    (14, 114, None, "TWICE", "1", None, None, 210),
    (15, 114, None, "TWICE", "1", None, None, 220),
]
PURCHASE_ONLY_TOTALS = {2: 150, 3: 100, 5: 10, 6: 500, 11: 900, 13: 150, 14: 10, 15: 20}
B_TOTALS = {101: 50 + HALF, 104: 140, 109: 200, 110: 120, 112: 300, 113: 160, 114: 200}
B_NAMES = ["COMBINED", "ONLYB", "ONLYADJUSTED", "RETURNER", None, "NOSTREET", "TWICE"]


def with_thresholds(step):
    return partial(step, thresholds=THRESHOLDS)


def check_step_cases(spark, subtests, data_dir, cases):
    def check_case(name):
        job, columns, expected = cases[name]
        assert to_multiset(
            job(spark, data_dir).select(*columns.split())
        ) == to_multiset(expected)

    run_parallel_subtests(subtests, check_case, cases)


def test_spend_steps_return_expected_rows(spark, subtests, tmp_path):
    a_amounts = [(1, 80), (1, 20), (9, 999), (10, 50), *PURCHASE_ONLY_TOTALS.items()]
    amounts = [
        *(("A", *row) for row in a_amounts),
        *(("B", *row) for row in B_TOTALS.items()),
        ("B", None, 999),
    ]
    purchases_and_returns = [
        (1, "PUR"),
        (1, "RET"),
        (10, "RET"),
        *((custid, "PUR") for custid in PURCHASE_ONLY_TOTALS),
    ]
    a_customer_totals = [
        (1, "COMBINED", 60),
        (2, "DEFAULTS", 150),
        (3, "ATTHELIMIT", 100),
        (5, "LOWSPENDER", 10),
    ]
    a_customer_totals += [
        (6, "VIPWHOSPENDS", 500),
        (10, "RETURNER", -50),
        (13, "NOSTREET", 150),
    ]
    a_customer_totals += [(14, "TWICE", 10), (15, "TWICE", 20)]
    qualified_totals = [
        (a_id, b_id, purchases)
        for a_id, b_id, *_, purchases in QUALIFIED_ROWS
        if purchases
    ]
    combined_totals = [*qualified_totals, (3, None, 100), (5, None, 10), (10, 110, 70)]

    def make_purchase_return_totals(fill_value):
        return [
            (1, 80, 20),
            (10, fill_value, 50),
            *((*row, fill_value) for row in PURCHASE_ONLY_TOTALS.items()),
        ]

    cases = {
        "amounts": (steps.line_amount, "source custid amount", amounts),
        "types": (
            steps.filter_transaction_type,
            "custid transtype",
            purchases_and_returns,
        ),
        "both kinds": (
            steps.join_purchases_returns,
            "*",
            make_purchase_return_totals(None),
        ),
        "zeros": (steps.fill_zero, "*", make_purchase_return_totals(0)),
        "shop A": (steps.join_customers_a, "custid lname sum_a", a_customer_totals),
        "shop B": (
            steps.join_customers_b,
            "custid lname sum_b",
            zip(B_TOTALS, B_NAMES, B_TOTALS.values()),
        ),
        "combined": (steps.combined_purchases, "a_id b_id purchases", combined_totals),
        "spenders": (
            with_thresholds(steps.filter_combined_spend),
            "a_id b_id purchases",
            qualified_totals,
        ),
    }
    check_step_cases(spark, subtests, write_tables(tmp_path, **TABLES), cases)


def test_income_and_output_steps_return_expected_rows(spark, subtests, tmp_path):
    earners = [(201, 2000), (205, 3000), (213, 4000), (208, 8000)]
    vips = [(206, 9000), (207, 8000)]
    matched_columns = "a_id b_id c_id lname preferred est_income own_or_rent purchases"
    ids, sources = (
        [
            (*row[:3], member[index])
            for row, member in zip(QUALIFIED_ROWS, EXPECTED_AUDIENCE)
        ]
        for index in (0, 1)
    )
    cases = {
        "incomes": (
            with_thresholds(steps.filter_income),
            "id est_income",
            earners + vips,
        ),
        "candidates": (
            with_thresholds(steps.filter_vip_candidates),
            "id est_income",
            [*vips, (208, 8000)],
        ),
        "earners": (with_thresholds(steps.anti_join_vip), "id est_income", earners),
        "qualified": (
            with_thresholds(steps.match_identity_c),
            matched_columns,
            QUALIFIED_ROWS,
        ),
        "ids": (with_thresholds(steps.resolve_id), "*", ids),
        "sources": (with_thresholds(steps.tag_source), "*", sources),
        "defaults": (
            with_thresholds(steps.fill_defaults),
            "*",
            [(*row[:2], row[8], row[10]) for row in EXPECTED_AUDIENCE],
        ),
        "members": (with_thresholds(steps.shape_output), "*", EXPECTED_AUDIENCE),
        "export": (
            with_thresholds(jobs.sink_pipe_export),
            "*",
            [(joined(row, "|"),) for row in EXPECTED_AUDIENCE],
        ),
    }
    check_step_cases(spark, subtests, write_tables(tmp_path, **TABLES), cases)


def test_ingest_jobs_parse_raw_bytes(spark, subtests, tmp_path):
    # Synthetic records. The first name is ŁĄŚŹ in each feed's charset.
    a_customer = (
        b"      +7" + b" \xb3\xb1\xb6\xbc".ljust(20) + b"nowak".ljust(165) + b"  9501"
    )
    a_transaction = (
        b"000000042ret240229       7p1      -12  19.9 10%       41za du\xbfy"
    )
    income_record = (
        b"\x40" * 8
        + b"\xf9\xb1\xaa\x6a\x5f"
        + b"\x40" * 270
        + b"\x40\x40\xf9\xf5\xf0\xf1\xf2"
        + b"\x40" * 17
    )
    data_dir = write_tables(
        tmp_path,
        a_customer_lines=make_archive_rows([a_customer, b""]),
        a_transaction_lines=make_archive_rows([a_transaction]),
        b_customer_lines=make_archive_rows(
            [b'8|\xb3\xb9\x9c\x9f|"a|b"| rynek ||NA|950']
        ),
        b_transaction_lines=make_archive_rows([b"5,p2,0.5,3,2024-01-01,", b"x,,,,,"]),
        cust_info_records=make_archive_rows([income_record]),
        b_customers=[(1, "żaneta", "straße", " rynek ", None, "", "0-95a")],
    )
    decoded_prefixes = [
        "      +7 łąśź",
        "",
        "000000042ret2",
        '8|łąśź|"a|b"|',
        "5,p2,0.5,3,20",
        "x,,,,,",
        "        9ŁĄŚŹ",
    ]
    parsed_transaction = (
        42,
        "RET",
        "240229",
        7,
        "P1",
        -12,
        Decimal("19.90"),
        "10%",
        41,
        "ZA DU¿Y",
    )

    def get_decoded_prefixes(*args):
        return ingest.transcode_columns(*args).selectExpr("left(decoded, 13)")

    cases = {
        "A customers": (
            ingest.scan_fixed_width_customers,
            "*",
            [(7, "ŁĄŚŹ", "NOWAK", "", "", "", "00950", "1")],
        ),
        "A ledger": (ingest.scan_fixed_width_transactions, "*", [parsed_transaction]),
        "B customers": (
            ingest.scan_pipe_customers,
            "*",
            [(8, "ŁĄŚŹ", "A|B", " RYNEK ", None, "NA", "00950")],
        ),
        "B ledger": (
            ingest.scan_csv_transactions,
            "*",
            [(5, "P2", HALF, 3, "2024-01-01", None)],
        ),
        "incomes": (
            ingest.scan_ebcdic_records,
            "*",
            [(9, "ŁĄŚŹ", "", "", "", "", "00950", 12, "", "")],
        ),
        "charsets": (get_decoded_prefixes, "*", zip(decoded_prefixes)),
        "capitals": (
            ingest.uppercase_strings,
            "*",
            [(1, "ŻANETA", "STRASSE", " RYNEK ", None, "", "0-95A")],
        ),
    }
    check_step_cases(spark, subtests, data_dir, cases)
