"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.session import get_shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select``, but blocks predicate pushdown. Use it for expensive expressions that are filtered on later.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so they would be
    evaluated once per reference. It does not push a filter below the generator that produces its columns.
    """
    return df.select(*columns).select(F.inline(F.array(F.struct("*"))))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, ahead of a step that multiplies the row count.

    Without an explicit partition count, Spark coalesces small partitions regardless of their eventual output size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def uppercase_string_columns(df: DataFrame) -> DataFrame:
    """Convert every string column to uppercase, leaving other columns unchanged."""
    return df.withColumns(
        {name: F.upper(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by`` (nulls lowest), breaking ties on the remaining columns.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("winner")
    )
    return max_rows.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def most_frequent_per_key(
    counts: DataFrame, keys: Sequence[str], value_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the most frequent value per key from precomputed counts. Ties go to the lowest value."""
    sort_key = F.struct((-F.col(count_col)).alias("against"), *value_cols, count_col)
    return (
        counts.groupBy(*keys)
        .agg(F.min(sort_key).alias("winner"))
        .select(*keys, "winner.*")
        .drop("against")
    )
