"""Test jobs against hand-computed results on synthetic data, covering ties, nulls and boundary values."""

from datetime import date
from decimal import Decimal

import pytest

from kinfold.catalog import all_jobs
from kinfold.sources import layouts
from tests.support import (
    make_a_transaction,
    make_archive_rows,
    make_b_transaction,
    to_multiset,
    encode_ebcdic,
    format_fixed_width,
    run_parallel_subtests,
    person,
    write_tables,
)
from tests.test_audience import TABLES, THRESHOLDS

JOBS = all_jobs()
THRESHOLD_KWARGS = {"thresholds": THRESHOLDS}
JAN_1 = date(2023, 1, 1)
JAN_31 = date(2023, 1, 31)
FEB_1 = date(2023, 2, 1)


def upper(*args, **kwargs):
    return tuple(value and value.upper() for value in person(*args, **kwargs))


def replace_fields(row, **fields):
    """Return a copy of a shop A or shop B transaction row with the given fields replaced."""
    layout = layouts.A_TRANSACTIONS if len(row) > 7 else layouts.B_TRANSACTIONS
    return tuple(
        fields.get(name, value)
        for name, value in zip([*layout.columns, "received_on"], row, strict=True)
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        return to_multiset(
            JOBS[name](
                spark, write_tables(tmp_path / "tables", **tables), **(options or {})
            )
        )

    return run_job


def test_reports_match_expected_rows_for_sample_audience(spark, subtests, tmp_path):
    region_metrics = (11, 7, 2, 2, Decimal("1840.5"), 4250.0)
    expected = {
        "audit_join_a": [(10, 3, 1, 6, 10, False)],
        "audit_join_b": [(7, 6, 1, 1, 7, False)],
        "spend_reconciliation": [
            (1, "purchases", 4089.5, None),
            (2, "net_of_returns", 4019.5, -70),
            (3, "with_custid", 3020.5, -999),
            (4, "with_customer", 2120.5, -900),
            (5, "matched", 2320.5, 200),
            (6, "above_threshold", 2140.5, -180),
            (7, "audience", 2140.5, 0),
        ],
        "earner_decisions": [
            (201, 2000, "2020-01-01", "earner", True),
            (203, 1000, "2020-01-01", "below_threshold", False),
            (205, 3000, "2020-01-01", "earner", True),
            (206, 9000, "2020-01-01", "vip_removed", False),
            (207, 8000, "2020-01-01", "vip_removed", False),
            (208, 8000, "2020-01-01", "vip_beyond_cap", True),
            (213, 4000, "2020-01-01", "earner", True),
        ],
        "audience_by_region": [
            ("district", "ŁÓDZKIE", "ŁÓDŹ", *region_metrics),
            ("voivodship", "ŁÓDZKIE", "", *region_metrics),
            ("district", "", "", 1, 1, 0, 0, 300, None),
            ("voivodship", "", "", 1, 1, 0, 0, 300, None),
            ("total", "", "", 12, 8, 2, 2, 2140.5, 4250.0),
        ],
        "audience_threshold_grid": [
            (1000, 100, 12, 6, 4, 2),
            (1000, 200, 8, 3, 1, 4),
            (3000, 100, 11, 6, 4, 1),
            (3000, 200, 6, 3, 1, 2),
        ],
        "spend_by_income_band": [
            (1, 1, 1, 0, 1000, 1000, 100),
            (2, 1, 1, 1, 2000, 2000, 110.5),
            (4, 1, 1, 0, 3000, 3000, 10),
            (6, 2, 0, 0, 8000, 8000, 0),
            (9, 1, 1, 1, 9000, 9000, 500),
        ],
        "household_spend": [
            (*upper("")[2:], 10, 13, 1370.5, 9000, True),
            (*upper("", postcode="00950")[2:], 1, 1, 140, None, True),
        ],
    }
    expected_without_thresholds = {
        "sum_returns_a": [(1, 20), (10, 50)],
        "sum_purchases_b": [
            (101, 50.5),
            (104, 140),
            (109, 200),
            (110, 120),
            (112, 300),
            (113, 160),
            (114, 200),
        ],
        "source_overlap": [
            ("A", 1, 1),
            ("B", 1, 1),
            ("C", 2, 2),
            ("AB", 3, 7),
            ("AC", 3, 6),
            ("ABC", 1, 3),
        ],
        "identity_fanout": [(*upper("Twice"), 2, 1, 0, 2, False)],
        "address_completeness": [
            row
            for source, count in {"A": 10, "B": 6, "C": 7}.items()
            for row in [
                (source, "none", count - 1, count - 1, 1 - 1 / count),
                (source, "street_address", 1, 1, 1 / count),
            ]
        ],
    }
    options = dict.fromkeys(expected, THRESHOLD_KWARGS)
    options["audience_threshold_grid"] = {
        **THRESHOLD_KWARGS,
        "incomes": [1000, 3000],
        "spends": [100, 200],
    }
    data_dir, expected = (
        write_tables(tmp_path, **TABLES),
        expected | expected_without_thresholds,
    )

    def assert_job_output(name):
        assert to_multiset(
            JOBS[name](spark, data_dir, **options.get(name, {}))
        ) == to_multiset(expected[name])

    run_parallel_subtests(subtests, assert_job_output, expected)


def test_vip_cap_counts_rows_and_breaks_ties_by_lowest_id_then_identity(run):
    incomes = [
        (3, "B", 9000),
        (3, "A", 9000),
        (3, "C", 9000),
        (5, "Z", 9000),
        (5, "Y", 9000),
        (6, "X", 9000),
    ]
    rows = [
        (custid, *person(lname), income, "O", "")
        for custid, lname, income in [*incomes, (1, "N", None)]
    ]
    assert run("top_vips", THRESHOLD_KWARGS, cust_info=rows) == to_multiset(
        [(1, 3, *upper("A"), 9000), (2, 3, *upper("B"), 9000)]
    )
    assert run("top_income", THRESHOLD_KWARGS, cust_info=rows) == to_multiset(
        [(5, *upper("Y"), 9000)]
    )
    assert not run(
        "top_vips",
        THRESHOLD_KWARGS,
        cust_info=[(1, *person("AtTheLimit"), 5000, "O", "")],
    )
    assert not run(
        "top_income",
        THRESHOLD_KWARGS,
        cust_info=[(1, *person("AtTheLimit"), 1000, "O", "")],
    )


def test_top_spender_prefers_shop_a_on_ties_and_includes_orphan_accounts(run):
    customers = [(custid, *person(f"N{custid}"), "") for custid in (8, 9)]
    a_tables = {
        "a_customers": customers,
        "a_transactions": [make_a_transaction(9, 101), make_a_transaction(8, 101)],
    }
    assert run(
        "top_spender",
        THRESHOLD_KWARGS,
        **a_tables,
        b_transactions=[make_b_transaction(1, 101)],
    ) == to_multiset([(8, None, *upper("N8"), 101)])
    assert run(
        "top_spender",
        THRESHOLD_KWARGS,
        **a_tables,
        b_transactions=[make_b_transaction(1, 102)],
    ) == to_multiset([(None, 1, *[None] * 6, 102)])
    assert not run(
        "top_spender", THRESHOLD_KWARGS, b_transactions=[make_b_transaction(1, 100)]
    )


def test_aggregates_spend_per_shop_and_flags_customers_qualifying_only_on_combined_spend(
    run,
):
    tables = {
        "a_customers": [(1, *person("Both"), "")],
        "a_transactions": [
            make_a_transaction(1, 110),
            make_a_transaction(1, 10, kind="ret"),
            make_a_transaction(2, 5, kind="RET"),
            make_a_transaction(3, 9, None),
        ],
        "b_customers": [(7, *person("both"))],
        "b_transactions": [make_b_transaction(7, 100), make_b_transaction(8, "100.01")],
    }
    assert run("sum_purchases_a", **tables) == to_multiset([(1, 110), (3, 0)])
    assert run("net_spend", **tables) == to_multiset(
        [(1, 110, 10, 100), (2, 0, 5, -5), (3, 0, 0, 0)]
    )
    null_identity = [None] * 6
    qualifying_spend = Decimal("100.01")
    assert run("filter_spend_b", THRESHOLD_KWARGS, **tables) == to_multiset(
        [(8, *null_identity, qualifying_spend)]
    )
    assert run("match_identity_ab", THRESHOLD_KWARGS, **tables) == to_multiset(
        [
            (1, 7, *upper("Both"), 100, 100, 200, True),
            (None, 8, *null_identity, 0, qualifying_spend, qualifying_spend, False),
        ]
    )


def test_classifies_fields_by_content(run):
    line = format_fixed_width(
        layouts.A_CUSTOMERS, "+5", "ż", "-5", "9" * 19, "1 2", "12.5a", "00950"
    ).encode("iso-8859-2")
    expected = [
        ("integer", 5, None),
        ("invalid", None, "Ż"),
        ("text", None, "-5"),
        ("invalid", None, "9" * 19),
    ]
    expected += [
        ("invalid", None, "1 2"),
        ("text", None, "12.5A"),
        ("integer", 950, None),
        ("blank", None, ""),
    ]
    assert run(
        "classify_fields", a_customer_lines=make_archive_rows([line, b""])
    ) == to_multiset(
        ("a_customer_lines", 1, name, *classification)
        for name, classification in zip(layouts.A_CUSTOMERS.columns, expected)
    )


def test_unified_ledger_overwrites_previous_output(run, tmp_path):
    options = {"output": str(tmp_path)}
    run("unified_ledger", options, b_transactions=[make_b_transaction(1, 1)] * 3)
    a_rows = [
        make_a_transaction(None, 5, 2, kind="ret"),
        make_a_transaction(1, 5, kind="ADJ"),
    ]
    b_rows = [
        replace_fields(
            make_b_transaction(2, 3, None), prodid="", transdate="2023-02-29"
        )
    ]
    assert run(
        "unified_ledger", options, a_transactions=a_rows, b_transactions=b_rows
    ) == to_multiset(
        [
            ("A", 1, "RET", JAN_1, None, "P1", 2, 5, -10, JAN_1),
            ("B", 1, "PUR", None, 2, None, None, 3, 0, JAN_1),
        ]
    )


def test_transaction_received_after_month_end_is_late(run):
    rows = [
        make_a_transaction(1, 10, received=JAN_31),
        make_a_transaction(None, 3, kind="RET", day=JAN_31, received=FEB_1),
    ]
    rows.append(replace_fields(make_a_transaction(1, 99), transdate=""))
    future_dated_row = make_b_transaction(1, 7, day=FEB_1, received=JAN_1)
    assert run(
        "restate_late_months", a_transactions=rows, b_transactions=[future_dated_row]
    ) == to_multiset(
        [("A", JAN_1, 2, 1, 10, -3, 7, FEB_1), ("B", FEB_1, 1, 0, 7, 0, 7, JAN_1)]
    )


def test_only_shop_b_orphans_above_threshold_qualify_for_audience(run):
    b_rows = [
        make_b_transaction(1, 500),
        make_b_transaction(2, 100),
        replace_fields(make_b_transaction(3, 101), transdate=None),
        make_b_transaction(None, 500),
    ]
    a_rows = [
        make_a_transaction(1, 500),
        make_a_transaction(1, 1, kind="RET", day=FEB_1),
    ]
    orphans = run(
        "orphan_spend",
        THRESHOLD_KWARGS,
        a_transactions=a_rows,
        b_transactions=b_rows,
        b_customers=[(1, *person("B"))],
    )
    excluded_rows = [
        ("A", 1, 2, 499, JAN_1, FEB_1, False),
        ("B", 2, 1, 100, JAN_1, JAN_1, False),
    ]
    assert orphans == to_multiset([*excluded_rows, ("B", 3, 1, 101, None, None, True)])


def test_latest_received_duplicate_transaction_is_canonical(run):
    rows = [make_a_transaction(None, 5, kind=kind) for kind in ("RET", "ret")] + [
        make_a_transaction(1, 1, transid=3)
    ]
    rows += [
        make_a_transaction(1, 10, quantity, transid=2, received=day)
        for quantity, day in ((9, JAN_1), (1, FEB_1), (2, FEB_1))
    ]
    assert run(
        "repeated_transactions",
        a_transactions=rows,
        b_transactions=[make_b_transaction(1, 1, transid=3)],
    ) == to_multiset(
        [
            ("A", 1, 2, False, JAN_1, JAN_1, -10, -5),
            ("A", 2, 3, True, JAN_1, FEB_1, 120, 100),
        ]
    )


def test_flags_prices_above_ten_times_the_lower_median(run):
    a_rows = [make_a_transaction(1, price) for price in (0, 10, 30)]
    a_rows += [
        make_a_transaction(1, 1, kind="RET"),
        replace_fields(make_a_transaction(1, 1), prodid="p2"),
    ]
    b_rows = [
        make_b_transaction(1, 100),
        replace_fields(make_b_transaction(1, "10.25"), prodid="P2"),
        replace_fields(make_b_transaction(1, 1), prodid="P3"),
    ]
    assert run(
        "compare_source_prices", a_transactions=a_rows, b_transactions=b_rows
    ) == to_multiset(
        [("P1", 2, 1, 10, 100, 10.0, False), ("P2", 1, 1, 1, 10.25, 10.25, True)]
    )


def test_assigns_first_matching_status_to_each_return(run):
    purchases = [
        make_a_transaction(1, 1, 3, transid=1, day=JAN_31),
        make_a_transaction(1, 1, 5, transid=2),
    ]
    purchases.append(make_a_transaction(1, 1, 0, transid=2, received=FEB_1))
    expected = [
        (10, 1, None, "no_reference", None),
        (11, 1, 10, "unknown_purchase", None),
        (12, 2, 1, "other_customer", -30),
        (13, 1, 1, "before_purchase", -30),
        (14, None, 1, "ok", 0),
        (15, 1, 2, "over_returned", 30),
    ]
    returns = [
        make_a_transaction(
            custid,
            1,
            kind="RET",
            transid=transid,
            returnid=returnid,
            day=JAN_1 if transid < 14 else JAN_31,
        )
        for transid, custid, returnid, *_ in expected
    ]
    assert run(
        "match_returns_to_purchases", a_transactions=purchases + returns
    ) == to_multiset(expected)


def test_classifies_correction_chains_as_rooted_broken_or_cyclic(run):
    edges = [(1, None), (2, 1), (3, 2), (3, 9), (4, 99), (5, 4), (6, 6), (7, 6)]
    rows = [
        make_a_transaction(1, 1, kind="ADJ", transid=transid, returnid=parent_id)
        for transid, parent_id in edges
    ]
    acyclic_rows = [
        (2, "rooted", 1, 1),
        (3, "rooted", 1, 2),
        (4, "broken", 99, 1),
        (5, "broken", 99, 2),
    ]
    assert run("correction_chains", a_transactions=rows) == to_multiset(
        acyclic_rows + [(transid, "cycle", None, None) for transid in (6, 7)]
    )


def test_discounted_spend_rounds_away_from_zero_and_ignores_invalid_discounts(run):
    rows = [
        replace_fields(make_a_transaction(1, 200), discount="050"),
        replace_fields(make_a_transaction(2, "0.05", kind="RET"), discount="50"),
    ]
    rows += [
        replace_fields(make_a_transaction(3, 60), discount=invalid_discount)
        for invalid_discount in ("101", "+5")
    ]
    assert run(
        "discounted_net_spend", THRESHOLD_KWARGS, a_transactions=rows
    ) == to_multiset(
        [
            (1, 200, 100, True),
            (2, Decimal("-0.05"), Decimal("-0.03"), False),
            (3, 120, 120, False),
        ]
    )


def test_return_rate_is_null_without_sales_and_reason_ties_break_alphabetically(run):
    returns = [
        replace_fields(make_a_transaction(None, 1, kind="RET"), reason=reason)
        for reason in ("", "", "worn", "big")
    ]
    rows = [
        make_a_transaction(1, 2, 8),
        *returns,
        replace_fields(make_a_transaction(1, 3, None, kind="RET"), prodid=""),
    ]
    rates = run("product_return_rates", a_transactions=rows)
    assert rates == to_multiset(
        [("P1", 8, 4, 0.5, 12, "BIG"), ("", 0, 0, None, 0, None)]
    )


def test_trailing_year_window_spans_twelve_calendar_months(run):
    december = date(2023, 12, 1)
    next_january = date(2024, 1, 1)
    rows = [
        make_b_transaction(1, 100, day=JAN_31),
        make_b_transaction(1, 1, day=december),
        make_b_transaction(1, 2, day=next_january),
        make_b_transaction(None, 9),
    ]
    monthly_rows = [
        (JAN_1, 100, 100, 100, False),
        (december, 1, 101, 101, True),
        (next_january, 2, 3, 103, False),
    ]
    assert run(
        "trailing_year_spend", THRESHOLD_KWARGS, b_transactions=rows
    ) == to_multiset(("B", 1, *row) for row in monthly_rows)


def test_rfm_scores_are_equal_for_ties_and_exclude_reporting_date(run):
    rows = [
        make_a_transaction(1, 5),
        make_a_transaction(2, 5),
        make_a_transaction(3, 4),
        make_a_transaction(3, 1, day=date(2023, 12, 31)),
        make_a_transaction(3, 1, kind="RET"),
    ]
    rows += [
        make_a_transaction(4, 9, kind="RET"),
        make_a_transaction(5, 9, day=date(2024, 1, 1)),
    ]
    assert run("rfm_scores", a_transactions=rows) == to_multiset(
        [
            ("A", 1, 365, 1, 5, 1, 1, 2),
            ("A", 2, 365, 1, 5, 1, 1, 2),
            ("A", 3, 1, 2, 4, 4, 4, 1),
        ]
    )


def test_audience_delta_reports_entries_exits_and_source_changes(run):
    transactions = [
        make_a_transaction(5, 91),
        make_a_transaction(2, 50, kind="RET"),
        make_a_transaction(6, 1),
    ]
    income_record = format_fixed_width(
        layouts.CUST_INFO, 201, *person("Combined"), 1000, "O", ""
    )
    feeds = {
        "a_transaction_lines": make_archive_rows(
            format_fixed_width(layouts.A_TRANSACTIONS, *row).encode()
            for row in transactions
        ),
        "cust_info_records": make_archive_rows([encode_ebcdic(income_record)]),
    }
    assert run("audience_delta", THRESHOLD_KWARGS, **TABLES, **feeds) == to_multiset(
        [
            ("A", 5, "entered", 0, 1, None, 101, None, 3000),
            ("C", 205, "left", 1, 0, None, None, 3000, None),
            ("A", 2, "left", 1, 0, 150, None, None, None),
            ("A", 6, "changed", 1, 1, 500, 501, None, None),
            ("A", 1, "changed", 1, 1, 110.5, 110.5, 2000, None),
        ]
    )


def test_change_detection_compares_against_all_existing_rows_per_customer(run):
    null_address = [None] * 4
    existing_rows = [
        (1, "Jan", "Wąs", *null_address),
        (2, "Jan", "Kot", *null_address),
        (2, "Ewa", "Lis", *null_address),
        (3, "Jan", "Kot", *null_address),
    ]
    lines = make_archive_rows(
        line.encode("cp1250")
        for line in ["1|X|X", "1|JAN|wąs", "2|Jan|Lis", "3||Lis", "4|Ewa"]
    )
    assert run(
        "b_customer_changes", b_customers=existing_rows, b_customer_lines=lines
    ) == to_multiset(
        [
            (2, "changed", "", "JAN", "LIS", *null_address),
            (3, "changed", "fname,lname", None, "LIS", *null_address),
            (4, "new", None, "EWA", None, *null_address),
        ]
    )


def test_detects_charset_mismatches_and_prefers_feed_charset_on_ties(run):
    lines = make_archive_rows(
        [" Wąs".encode(codec) for codec in ("utf-8", "cp1250", "iso-8859-2")]
        + [b"\xb1\xb9", b"plain"]
    )
    mismatches = [
        ("a", 1, "UTF-8"),
        ("a", 2, "Windows-1250"),
        ("b", 1, "UTF-8"),
        ("b", 3, "ISO-8859-2"),
    ]
    assert run(
        "repair_wrong_charset", a_customer_lines=lines, b_customer_lines=lines
    ) == to_multiset(
        (f"{shop}_customer_lines", line_id, charset, " Wąs")
        for shop, line_id, charset in mismatches
    )


def test_incomplete_address_is_resolved_only_with_a_single_candidate(run):
    complete_identities = [
        person("One"),
        person(" one"),
        person("Two"),
        person("Two", "Wólka 9"),
        person("None", postcode="1"),
    ]
    rows = [(1, *identity) for identity in complete_identities] + [
        (2, *person(name, " ")) for name in ("One", "Two", "None")
    ] * 2
    assert run("match_incomplete_addresses", b_customers=rows) == to_multiset(
        [
            ("B", 2, *upper("One", None), 1, "resolved", *upper("One")[2:]),
            ("B", 2, *upper("Two", None), 2, "ambiguous", *[None] * 4),
            ("B", 2, *upper("None", None), 0, "unmatched", *[None] * 4),
        ]
    )


def test_golden_customers_uses_latest_income_estimate_and_quarantines_incomplete_records(
    spark, run, tmp_path
):
    estimates = [
        (9, 500, "O", "2020-01-01"),
        (8, 70, "r", "2021-01-01"),
        (9, None, "O", "2021-01-01"),
    ]
    estimates.append((9, 900, "O", ""))
    golden_records = run(
        "golden_customers",
        {"output": str(tmp_path)},
        a_customers=[(1, *person("Wąs", street=""), "1")],
        b_customers=[(5, *person(" wąs")), (4, *person("Wąs"))],
        cust_info=[
            (custid, *person("Wąs"), *estimate) for custid, *estimate in estimates
        ],
    )
    assert golden_records == to_multiset(
        [(*upper("Wąs"), 4, "B", None, 4, 8, "2", 70, "R", 6)]
    )
    incomplete_df = spark.read.parquet(f"{tmp_path}/golden_customers/incomplete")
    assert to_multiset(
        incomplete_df.select("source", "id", "street_address")
    ) == to_multiset([("A", 1, None)])


def test_column_profile_distinguishes_blank_padded_and_lowercase_values(run):
    rows = [(1, *person(lname)) for lname in (None, "", "\xa0", " WĄS", "Wąs", "Wąs")]
    profile = {row[:2]: row[2:] for row in run("profile_columns", b_customers=rows)}
    assert profile["b_customers", "lname"] == (6, 1, 4, 2, 1, 2, 4)
    assert profile["b_customers", "custid"] == (6, 0, 1, None, None, None, None)
    assert profile["cust_info", "lname"] == (0, 0, 0, 0, 0, 0, None)


def test_region_ties_break_alphabetically(run):
    regions = [
        ("B", "X", "1"),
        ("A", "Y", "00001"),
        (None, "Y", "1"),
        (None, "X", "1"),
        (None, None, "2"),
    ]
    rows = [
        (custid, "Jan", "Wąs", "", *region) for custid, region in enumerate(regions)
    ]
    findings = [
        (0, "B", "X", "conflict"),
        (2, None, "Y", "filled"),
        (3, None, "X", "conflict"),
    ]
    assert run("fill_region_from_postcode", b_customers=rows) == to_multiset(
        ("B", custid, "00001", *original_region, "A", "Y", 1, finding)
        for custid, *original_region, finding in findings
    )
