"""Detection of heavy hitters: values that account for a large share of a column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values found in at least ``share`` of the non-null rows, with counts ``rows`` and ``total_rows``.

    Counts are partially aggregated on the map side, so even the most frequent value is shuffled once per task.
    """
    non_null_df = df.select(column).dropna()
    value_counts = non_null_df.groupBy(column).agg(F.count("*").alias("rows"))
    counts_with_total = value_counts.withColumn(
        "total_rows", non_null_df.agg(F.count("*")).scalar()
    )
    return counts_with_total.filter(F.col("rows") / F.col("total_rows") >= share)
