"""Approximate aggregates match the exact results within their error bounds."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS
from kinfold.plans.estimates import jobs, sketches
from tests.support import run_sql_definition, run_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir):
    buyers = defaultdict(list)
    for source, _, transaction_type, day, custid, *_ in run_sql_definition(
        data_dir, "unified_ledger"
    ):
        if transaction_type == "PUR" and day and custid is not None:
            buyers[source, day.replace(day=1)].append(custid)
    rows = jobs.approx_distinct_buyers(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(buyers)
    for row in rows:
        monthly_buyers = [
            ids
            for (source, month), ids in buyers.items()
            if source == row.source and month <= row.month_start
        ]
        assert row.purchase_rows == len(buyers[row[:2]])
        assert row.buyers == pytest.approx(len(set(buyers[row[:2]])), rel=0.03)
        assert row.buyers_to_date == pytest.approx(
            len(set().union(*monthly_buyers)), rel=0.03
        )


def test_percentiles_are_input_values_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for (income,) in run_sql(
        data_dir, "SELECT est_income FROM cust_info WHERE est_income IS NOT NULL"
    )[1]:
        values["income"].append(income)
    for source, _, spend in run_sql_definition(data_dir, "account_spend"):
        values[f"spend_{source.lower()}"].append(spend)
    rows = jobs.approx_threshold_quantiles(spark, data_dir).collect()
    assert len(rows) == 21
    for row in rows:
        sorted_values = sorted(values[row.measure])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, start=1)
            if value == row.estimate
        ]
        assert row.value_count == len(sorted_values)
        assert (
            min(abs(rank - len(sorted_values) * row.pct / 100) for rank in ranks)
            <= len(sorted_values) / 1000 + 1
        )


def test_heavy_hitter_accounts(spark, data_dir):
    heavy_hitters = {
        row[:2]: row for row in jobs.approx_heavy_accounts(spark, data_dir).collect()
    }
    for source in "AB":
        counts = dict(
            run_sql(
                data_dir,
                f"SELECT custid, count(custid) FROM {source}_transactions GROUP BY ALL",
            )[1]
        )
        total_rows = sum(counts.values())
        for custid, count in counts.items():
            if (source, custid) in heavy_hitters:
                assert (
                    count
                    >= 0.004 * total_rows
                    == 0.004 * heavy_hitters[source, custid].ledger_rows
                )
                assert (
                    0
                    <= count - heavy_hitters[source, custid].estimated_rows
                    <= 0.001 * total_rows
                )
            else:
                assert count < 0.005 * total_rows


def test_source_overlap_of_small_sources_is_exact(spark, data_dir):
    identities = defaultdict(set)
    for source, _, *identity, is_complete in run_sql_definition(
        data_dir, "clean_identities"
    ):
        if is_complete:
            identities[source].add(tuple(identity))
    assert [
        tuple(row) for row in jobs.approx_source_overlap(spark, data_dir).collect()
    ] == [
        (
            a,
            b,
            len(identities[a]),
            len(identities[b]),
            len(identities[a] | identities[b]),
            len(identities[a] & identities[b]),
        )
        for a, b in combinations("ABC", 2)
    ]


def test_source_overlap_is_within_tolerance_above_sketch_capacity(spark):
    def make_source_df(name, start, end):
        fields = (
            F.col("id").cast("string").alias(column) for column in IDENTITY_COLUMNS
        )
        return spark.range(start, end).select(F.lit(name).alias("source"), *fields)

    records = make_source_df("A", 0, 400_000).union(
        make_source_df("B", 300_000, 600_000)
    )
    a_and_b, a_and_c, _ = sketches.source_overlap(records).collect()
    assert a_and_b[2:] == pytest.approx((400_000, 300_000, 600_000, 100_000), rel=0.03)
    assert a_and_c[2:] == pytest.approx((400_000, 0, 400_000, 0), rel=0.03)
