"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated down a hierarchy, such as domain, language and source, in proportion to sibling weights.
A node's shortfall is redistributed to its siblings, and to its parent's siblings only once those are exhausted too.
Each leaf then fills its budget epoch by epoch, where each epoch is a seeded shuffle of its documents.

Only keys and token counts are sorted. This yields a cutoff per leaf, which is applied to the documents in one pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.columns import pack_row, unpack_row
from kinfold.llm.ordering import with_exclusive_prefix_sum
from kinfold.operators.frames import select_without_pushdown, union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.workspace import materialize


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy: a column and the relative weights of its values.

    Null and unlisted values get the ``default`` weight. A weight of 0 excludes a branch, even if others are exhausted.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight_of(self, value: Column) -> Column:
        """Return the weight for a value of this level's column."""
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        return F.coalesce(
            weight_map.cast("map<string, double>")[value], F.lit(float(self.default))
        )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        levels: hierarchy levels, from top to leaf.
        total_tokens: total token budget; defaults to the token count of the corpus.
        max_epochs: maximum number of times a document may be sampled.
        seed: seed for the shuffle order of each epoch.
    """

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A recipe needs a level, at least one epoch and a budget that is not negative."
            )


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: str = "n_tokens", key: str = "doc_id"
) -> DataFrame:
    """Sample documents to the target mix, returning one row per occurrence with its zero-based ``epoch``.

    Documents are never split, so a leaf may exceed its budget by less than the size of its last document. If the
    budget exceeds total capacity, every document is used ``max_epochs`` times. Null is a regular level value.
    Documents with a null or non-positive token count are never sampled. Duplicate rows and rows with a null ``key``
    are treated as separate documents. The result is independent of partitioning, except that rows with the same
    leaf, key and token count are interchangeable. ``epoch`` overwrites an existing column of that name; other columns
    pass through, and empty input gives empty output. ``docs`` is scanned more than once, so persist token counts
    that are expensive to compute.
    """
    packed_df = pack_row(
        docs, group=_leaf_key(config), amount=F.col(tokens).cast("long"), key=F.col(key)
    )
    cutoffs_df = materialize(
        _compute_sampling_cutoffs(
            materialize(packed_df.drop("row")).filter(F.col("amount") > 0), config
        )
    )
    planned_df = _with_sampling_plan(
        select_without_pushdown(packed_df, "*").filter(F.col("amount") > 0),
        cutoffs_df,
        config,
    )
    flagged_df = planned_df.withColumn(
        "in_last_epoch", F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False))
    )
    if not cutoffs_df.filter(F.isnotnull("room")).isEmpty():
        is_tied_at_cutoff = F.isnotnull("room") & (F.col("draw") == F.col("cut"))
        tied_df = with_exclusive_prefix_sum(
            materialize(planned_df.filter(is_tied_at_cutoff))
        )
        flagged_df = union_by_name(
            [
                flagged_df.filter(~is_tied_at_cutoff),
                tied_df.withColumn("in_last_epoch", F.col("before") < F.col("room")),
            ]
        )
    num_epochs = (F.col("whole_epochs") + F.col("in_last_epoch").cast("int")).cast(
        "int"
    )
    epochs = F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))
    return unpack_row(
        flagged_df.select("row", F.explode(epochs).alias("epoch")), "epoch"
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixConfig, tokens: str = "n_tokens"
) -> DataFrame:
    """Return the token ``supply`` and the ``budget`` that :func:`mix_sources` targets per ``leaf`` (its path of level values)."""
    token_counts_df = docs.select(
        _leaf_key(config).alias("group"), F.col(tokens).cast("long").alias("amount")
    )
    return _allocate_budgets(
        token_counts_df.filter(F.col("amount") > 0), config
    ).withColumnRenamed("group", "leaf")


def _leaf_key(config: MixConfig) -> Column:
    return F.array(*(F.col(level.column).cast("string") for level in config.levels))


def _with_sampling_plan(
    df: DataFrame, plan_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Join each row to its leaf's plan and add ``draw``, its sort key in the last epoch. Earlier epochs include every document."""
    sort_hash = F.xxhash64(F.lit(config.seed), "whole_epochs", "key", "amount")
    return lookup_join(df, plan_df, ["group"]).withColumn("draw", sort_hash)


def _compute_sampling_cutoffs(
    token_counts_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and ``cut``, the highest ``draw`` included in its partial epoch, if any.

    If the budget runs out among rows tied at the cutoff, ``room`` is the number of tokens remaining for them.
    """
    plan_df = _allocate_budgets(token_counts_df, config).selectExpr(
        "group", "budget div supply AS whole_epochs", "budget % supply AS rest"
    )
    cumulative_df = with_exclusive_prefix_sum(
        _with_sampling_plan(token_counts_df, materialize(plan_df), config)
    )
    remaining_tokens = F.col("rest") - F.col("before")
    last_selected = F.max(
        F.when(remaining_tokens > 0, F.struct("draw", remaining_tokens.alias("room")))
    )
    cutoff_splits_tie = last_selected["draw"] == F.min(
        F.when(remaining_tokens <= 0, F.col("draw"))
    )
    return cumulative_df.groupBy("group", "whole_epochs").agg(
        last_selected["draw"].alias("cut"),
        F.when(cutoff_splits_tie, last_selected["room"]).alias("room"),
    )


def _allocate_budgets(token_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget level by level. Each node is identified by its path, an array of level values."""
    leaves_df = materialize(
        token_counts_df.groupBy("group").agg(F.sum("amount").alias("supply"))
    )
    weights = F.array(
        *(
            level.weight_of(F.col("group")[depth])
            for depth, level in enumerate(config.levels)
        )
    )
    eligible_df = leaves_df.filter(F.array_min(weights) > 0)

    total_budget = (
        F.sum("supply") if config.total_tokens is None else F.lit(config.total_tokens)
    )
    budgets_df = leaves_df.groupBy(F.slice("group", 1, 0).alias("node")).agg(
        total_budget.alias("budget")
    )
    for depth, level in enumerate(config.levels):
        nodes_df = eligible_df.groupBy(
            F.slice("group", 1, depth + 1).alias("node")
        ).agg(F.sum("supply").alias("supply"))
        children_df = nodes_df.select(
            "*",
            F.slice("node", 1, depth).alias("parent"),
            level.weight_of(F.col("node")[depth]).alias("weight"),
            (F.col("supply") * config.max_epochs).alias("capacity"),
        )
        budgets_df = _allocate_child_budgets(
            children_df.join(
                budgets_df.select(F.col("node").alias("parent"), "budget"), "parent"
            )
        )
    return budgets_df.select(
        F.col("node").alias("group"),
        "supply",
        F.round("budget").cast("long").alias("budget"),
    )


def _allocate_child_budgets(children_df: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each child, at the rate that uses up the parent's budget (water-filling).

    Children saturate in order of capacity per unit weight. Each child gives a candidate rate by assuming that all
    earlier children are saturated, and the highest candidate is the correct rate.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_per_weight = F.col("capacity") / F.col("weight")
    saturated_capacity = F.sum("capacity").over(
        sibling_window.orderBy(capacity_per_weight, "node")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(capacity_per_weight.desc(), F.desc("node"))
    )
    rates_df = children_df.withColumn(
        "rate", (F.col("budget") - saturated_capacity) / remaining_weight
    )
    allocation = F.least(
        "capacity", F.max("rate").over(sibling_window) * F.col("weight")
    )
    return rates_df.select("node", "supply", allocation.alias("budget"))
