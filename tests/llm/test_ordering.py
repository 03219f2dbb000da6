"""Tests that prefix sums are exact and rows with a skewed sort key are spread across tasks."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kinfold.llm.ordering import with_exclusive_prefix_sum
from kinfold.session import temporary_settings


def assert_running_totals(rows):
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (row.group, row.draw, row.before)),
        lambda row: row.group,
    ):
        total = 0
        for row in group_rows:
            assert row.before == total
            total += row.amount


@pytest.mark.parametrize("tied", [3, 20_000])
def test_tied_rows_get_exact_prefix_sums_without_partition_skew(spark, tied):
    key = F.greatest("id", F.lit(tied - 1))
    columns = {"group": key % 2, "draw": F.xxhash64(key), "amount": F.col("id") % 7 + 1}
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_exclusive_prefix_sum(spark.range(30_000).withColumns(columns))
        rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert result_df.columns == ["id", *columns, "before"]
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert_running_totals(rows)
    assert max(Counter(row.task for row in rows).values()) < 10_000
