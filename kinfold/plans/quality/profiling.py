"""Data profiling of the stored tables, to detect likely match failures and join fan-out before matching."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import (
    IDENTITY_COLUMNS,
    exact_identity_columns,
    concat_matching_names,
)
from kinfold.functions.numbers import sum_or_zero
from kinfold.functions.text import trim
from kinfold.operators.frames import union_by_name
from kinfold.plans.identity.records import SOURCE_LAYOUTS


def column_profile(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus blank, padding, case and length metrics for strings.

    The table is scanned once. String metrics are computed per distinct value, after the values have been counted.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # One placeholder row per column keeps it in the profile of an empty table without affecting the counts.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )

    value = F.col("value")
    count = F.col("count")
    trimmed = trim("value")
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    string_metrics = {
        "blank_count": sum_or_zero(F.when(trimmed == "", count)),
        "padded_count": sum_or_zero(
            F.when((trimmed != "") & (trimmed != value), count)
        ),
        "lower_count": sum_or_zero(F.when(F.upper(value) != value, count)),
        "max_length": F.max(F.length(value)),
    }
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            *(
                F.when(is_string, metric).alias(name)
                for name, metric in string_metrics.items()
            ),
        )
    )


def address_completeness(records: DataFrame) -> DataFrame:
    """Return each combination of missing identity columns per source, with its share of that source's rows."""
    missing_columns = concat_matching_names(
        {name: F.coalesce(trim(name), F.lit("")) == "" for name in IDENTITY_COLUMNS}
    )
    patterns = (
        records.groupBy("source", missing_columns.alias("missing_columns"), "id")
        .count()
        .groupBy("source", "missing_columns")
        .agg(F.sum("count").alias("records"), F.count("*").alias("accounts"))
        .replace("", "none", "missing_columns")
    )
    # A source has at most 64 patterns, so the window partitions stay small.
    return patterns.withColumn(
        "share", F.expr("records / sum(records) OVER (PARTITION BY source)")
    )


def identity_fanout(records: DataFrame) -> DataFrame:
    """Return exact identities found in multiple sources and duplicated in at least one, with their maximum fan-out."""
    row_counts = {
        f"{source.lower()}_rows": F.count_if(F.col("source") == source)
        for source in SOURCE_LAYOUTS
    }
    source_count = sum((F.col(name) > 0).cast("int") for name in row_counts)
    return (
        records.dropna(subset=list(IDENTITY_COLUMNS))
        .groupBy(*exact_identity_columns())
        .agg(*(count.alias(name) for name, count in row_counts.items()))
        .filter((source_count > 1) & (F.greatest(*row_counts) > 1))
        .withColumn(
            "joined_rows", math.prod(F.greatest(name, F.lit(1)) for name in row_counts)
        )
        .withColumn("has_blank", F.array_contains(F.array(*IDENTITY_COLUMNS), ""))
    )
