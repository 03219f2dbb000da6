"""Tests that the Screen key filter splits rows with no false negatives."""

import pytest
from pyspark.sql import functions as F

from kinfold.operators import screens
from kinfold.operators.screens import Screen
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("max_pages", "most_passed"), [(screens.MAX_PAGES, 1_200), (1, 10_000)]
)
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, max_pages, most_passed
):
    monkeypatch.setattr(screens, "MAX_PAGES", max_pages)
    df = spark.range(10_000).withColumn("key", F.nullif("id", F.lit(0)).cast("string"))
    matching_df = df.filter("id % 10 = 0")
    key_filter = Screen.of(matching_df, ["key"])
    passed_rows = to_multiset(key_filter.passed(df))
    assert to_multiset(matching_df) <= passed_rows
    assert passed_rows.total() <= most_passed
    assert passed_rows + to_multiset(key_filter.stopped(df)) == to_multiset(df)
    assert Screen.of(matching_df.limit(0), ["key"]).passed(df).isEmpty()
