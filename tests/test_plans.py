"""Tests for physical plan and shared folder properties that only matter on a cluster."""

import re
from pathlib import Path
from unittest import mock

import pytest

from kinfold import StoredTables
from kinfold.plans.audience import jobs, steps
from kinfold.session import temporary_settings
from kinfold.sources import layouts
from kinfold.sources.records import get_loaded_rows, parse_records
from kinfold.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    shared_folder,
    short_lived_tables,
)


@pytest.fixture
def final_plan(spark, capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, no_broadcast_conf):
        yield run_and_explain


def test_audience_scans_each_transaction_table_once_with_column_pruning(
    spark, small_data, final_plan
):
    plan = final_plan(steps.shape_output(spark, small_data))
    assert re.findall(
        r"(\w+_transactions)\.parquet.*ReadSchema: struct<(.*)>", plan
    ) == [
        (
            "a_transactions",
            "transtype:string,custid:bigint,quantity:int,price:decimal(18,2)",
        ),
        ("b_transactions", "price:decimal(18,2),quantity:int,custid:bigint"),
    ]
    assert plan.count("b_customers.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 8
    assert "GreaterThan(est_income,50000)" in plan
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=200")
        == 1
    )


def test_b_transactions_are_scanned_once_when_only_customers_can_be_broadcast(
    spark, medium_data, final_plan
):
    customers_size = Path(medium_data, "b_customers.parquet").stat().st_size
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(customers_size // 2)}
    ):
        assert (
            final_plan(steps.join_customers_b(spark, medium_data)).count(
                "b_transactions.parquet"
            )
            == 1
        )


def test_top_spenders_by_region_applies_limit_before_shuffle(
    spark, small_data, final_plan
):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        final_plan(jobs.top_spenders_by_region(spark, small_data)),
    )


@pytest.mark.parametrize(
    "layout", [layouts.A_CUSTOMERS, layouts.B_CUSTOMERS], ids=lambda layout: layout.feed
)
def test_records_are_decoded_once_in_the_jvm(spark, small_data, final_plan, layout):
    loaded_df = get_loaded_rows(
        parse_records(StoredTables(spark, small_data)[layout.feed], layout)
    )
    plan = final_plan(loaded_df.filter("custid > 0 AND fname <> ''"))
    assert plan.count(layout.charset.codec) == 1
    assert not re.search("Python|Exchange", plan)


def test_scratch_path_is_under_shared_folder(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_short_lived_tables_removes_only_tables_created_in_its_scope(spark):
    def list_intermediate_tables():
        return set(Path(shared_folder(spark)).glob("intermediate-*"))

    outer_df = materialize(spark.range(3))
    tables_before = list_intermediate_tables()
    with short_lived_tables():
        assert materialize(outer_df).count() == 3
        assert list_intermediate_tables() > tables_before
    assert list_intermediate_tables() == tables_before
    assert materialize(outer_df).count() == 3


def test_shared_folder_raises_when_not_configured_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
