"""Top-N rows, exact ranks and exact quantiles, computed without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.operators.windows import GroupAggregates
from kinfold.workspace import materialize

# Top-N results up to this size are merged in one task. Larger ones are ranked using range partitioning.
SMALL_ROW_THRESHOLD = 10_000


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based row number in ``rank_col``."""
    if n <= SMALL_ROW_THRESHOLD:
        top_df = df.orderBy(*order_by).limit(max(n, 0))
        return top_df.select(
            F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
        )
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    # This unpartitioned window only sees one row per range partition.
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_offsets = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_before"))
        .filter(F.col("_before") < n)
    )
    global_rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    ranked_df = partitioned_df.join(partition_offsets, "_range").select(
        global_rank.cast("int").alias(rank_col), *df.columns
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def rank_values(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute the exact ascending rank of each distinct ``order_by`` value within its non-null ``group_by`` group.

    Returns those columns plus ``rows`` (rows with the value), ``rows_before`` (rows with a lower value) and
    ``group_rows``. Equal values are aggregated first, so even a heavily skewed value is a single row to sort.
    """
    value_counts = df.groupBy(*group_by, *order_by).agg(F.count("*").alias("rows"))
    aggregates = GroupAggregates(
        group_by,
        order_by,
        running={"so_far": F.col("rows")},
        sums={"group_rows": F.col("rows")},
    )
    rows_before = (F.col("so_far") - F.col("rows")).alias("rows_before")
    return aggregates.over_ranges(value_counts).select(
        *group_by, *order_by, "rows", rows_before, "group_rows"
    )


def compute_quantile_boundaries(
    df: DataFrame, group_by: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Compute the exact quantile boundaries that split each group into ``parts`` equal-sized buckets.

    Returns the ``group_by`` columns, ``group_rows`` and the ascending array ``cuts``. Boundary ``i`` is the value
    at position ``ceil(i * group_rows / parts)``, so ``parts=2`` gives the lower median.
    """
    scaled_position = F.col("_part") * F.col("group_rows")
    return (
        rank_values(df, group_by, [value_col])
        .withColumn("_part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .filter(
            (F.col("rows_before") * parts < scaled_position)
            & (scaled_position <= (F.col("rows_before") + F.col("rows")) * parts)
        )
        .groupBy(*group_by, "group_rows")
        .agg(F.sort_array(F.collect_list(value_col)).alias("cuts"))
    )


def assign_quantile_bucket(value: Column, boundaries: Column | str) -> Column:
    """Return a value's 1-based bucket, given boundaries from :func:`compute_quantile_boundaries`. Ties share a bucket."""
    return F.size(F.filter(boundaries, lambda boundary: boundary < value)) + 1
