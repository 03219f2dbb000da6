"""Window aggregates over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.workspace import materialize


@dataclass(frozen=True)
class GroupAggregates:
    """Per-group aggregates to add to every row, keyed by output column name.

    Attributes:
        by: the grouping columns, which must not be null.
        order: the columns to sort each group by, ascending.
        running: expressions to sum cumulatively, up to and including each row. They must not be null.
        sums: expressions to sum over the whole group.
        maxima: expressions to take the maximum of over the whole group.
    """

    by: Sequence[str]
    order: Sequence[str]
    running: Mapping[str, Column]
    sums: Mapping[str, Column] = field(default_factory=dict)
    maxima: Mapping[str, Column] = field(default_factory=dict)

    def over_windows(self, df: DataFrame) -> DataFrame:
        """Add the aggregates with a single shuffle, processing each group in one task."""
        ordered_window = Window.partitionBy(*self.by).orderBy(*self.order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            *(
                F.sum(value).over(running_window).alias(name)
                for name, value in self.running.items()
            ),
            *(
                F.sum(value).over(group_window).alias(name)
                for name, value in self.sums.items()
            ),
            *(
                F.max(value).over(group_window).alias(name)
                for name, value in self.maxima.items()
            ),
        )

    def over_ranges(self, df: DataFrame) -> DataFrame:
        """Add the same aggregates for groups of any size. Only rows that tie on ``order`` must share a task.

        The rows are range-partitioned evenly. Group aggregates are derived from one subtotal per partition, and
        the running total within a partition is offset by the subtotals of the preceding partitions.
        """
        subtotal_keys = [*self.by, "_range"]
        partitioned_df = df.repartitionByRange(*self.by, *self.order)
        partitioned_df = materialize(
            partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        subtotals = partitioned_df.groupBy(*subtotal_keys).agg(
            *(
                F.sum(value).alias(name)
                for name, value in {**self.running, **self.sums}.items()
            ),
            *(F.max(value).alias(name) for name, value in self.maxima.items()),
        )
        group_window = Window.partitionBy(*self.by)
        offsets = subtotals.select(
            *subtotal_keys,
            *(
                (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(
                    name
                )
                for name in self.running
            ),
            *(F.sum(name).over(group_window).alias(name) for name in self.sums),
            *(F.max(name).over(group_window).alias(name) for name in self.maxima),
        )
        running_window = (
            Window.partitionBy(*subtotal_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return partitioned_df.join(offsets, subtotal_keys).select(
            *df.columns,
            *(
                (F.col(name) + F.sum(value).over(running_window)).alias(name)
                for name, value in self.running.items()
            ),
            *self.sums,
            *self.maxima,
        )
