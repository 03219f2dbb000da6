"""Skew-resistant equi-joins that stay balanced when a single key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.nulls import all_not_null
from kinfold.operators.frames import repartition_by_keys, union_by_name
from kinfold.session import get_shuffle_partitions
from kinfold.workspace import materialize

# Approximate number of rows that each side of a join contributes to one tile of a hot key.
ROWS_PER_TILE_SIDE = 100

# A key with ten tile sides' worth of rows has 20 expected sample hits, and gets fewer than 8 once in 1,000 runs.
_SAMPLES_PER_TILE_SIDE = 2
_HOT_KEY_MIN_HITS = 8

# Maximum number of one-sided hot keys inlined in a query plan, largest first. Any other holds under 0.1% of the rows.
_LONE_CROWDS = 1_000

_KEY_HASH_COLUMN = "_key_hash"

# Filters a DataFrame to the rows of a subset of keys.
RowFilter = Callable[[DataFrame], DataFrame]
# Performs an inner or full join of a left and a right DataFrame on the given columns.
JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]
# Transforms the rows of each key independently of other keys.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join to a lookup table with few rows per key. Join key types must match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle whose
    partitioning no later step relies on. A lookup table that was just grouped by the key does not qualify. Adding
    the key's hash to the join keys forces a dedicated shuffle, and lets the sort compare integers instead of
    strings. Spark still broadcasts a side that it measures to be small.
    """
    key_hash = F.hash(*on)
    joined_df = df.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        lookup_df.withColumn(_KEY_HASH_COLUMN, key_hash), [_KEY_HASH_COLUMN, *on], how
    )
    return joined_df.drop(_KEY_HASH_COLUMN)


def join_above_threshold(
    df: DataFrame, value_col: str, thresholds_df: DataFrame, threshold_col: str
) -> DataFrame:
    """Join each row to every row of ``thresholds_df`` where ``value_col`` exceeds ``threshold_col``.

    Values are assigned to bins that double in width, and each threshold is replicated to its own bin and all higher
    ones. This turns the range join into an equi-join, where the final filter only discards same-bin pairs.
    """
    max_bin = 64

    def bin_index(column: str) -> Column:
        return (
            F.signum(column)
            * F.least(F.ceil(F.log2(F.abs(F.col(column) * 1.0) + 1)), F.lit(max_bin))
        ).cast("int")

    # Materialize for accurate size statistics, so Spark broadcasts the table only if it really is small.
    binned_thresholds = materialize(
        thresholds_df.withColumn(
            "_band", F.explode(F.sequence(bin_index(threshold_col), F.lit(max_bin)))
        )
    )
    return (
        df.withColumn("_band", bin_index(value_col))
        .join(binned_thresholds, "_band")
        .filter(F.col(value_col) > F.col(threshold_col))
        .drop("_band")
    )


def has_hot_key(df: DataFrame, *keys: Column | str) -> bool:
    """Estimate from a sample whether any of the keys has a non-null value with about 1,000 rows or more.

    The result is only used to choose between plans that return the same rows.
    """
    return not _sample_hot_keys(df, keys, ROWS_PER_TILE_SIDE).isEmpty()


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    default_transform: DataFrameTransform,
    skew_transform: DataFrameTransform,
) -> DataFrame:
    """Apply ``skew_transform`` to the rows of hot keys and ``default_transform`` to all other rows.

    Both transforms must produce the same result. The default one may process a whole key in one task, as a window
    does, and therefore needs fewer shuffles. ``df`` is scanned several times.
    """
    hot_keys = _sample_hot_keys(df, [F.xxhash64(*keys)], ROWS_PER_TILE_SIDE).select(
        F.col("value").alias(_KEY_HASH_COLUMN)
    )
    if hot_keys.isEmpty():
        return default_transform(df)
    hashed_df, hot_keys = df.withColumn(
        _KEY_HASH_COLUMN, F.xxhash64(*keys)
    ), materialize(hot_keys)
    regular_df, skewed_df = (
        hashed_df.join(hot_keys, _KEY_HASH_COLUMN, how).drop(_KEY_HASH_COLUMN)
        for how in ("anti", "semi")
    )
    return union_by_name(
        [default_transform(regular_df), skew_transform(materialize(skewed_df))]
    )


@dataclass(frozen=True)
class Crowds:
    """The hot keys of a join: values with too many rows for one task. They affect the plan, never the result.

    Adaptive query execution never splits a full join, and it detects skew by input size, so it misses a key whose
    few thousand input rows explode into millions of output rows.

    Attributes:
        key: the join key columns. Rows with a null key match nothing, and are distributed by a hash of the whole row.
        tiled: the hashes of the hot keys that occur on several sides or consist of exact duplicates, if any.
        lone: the hashes of the remaining, one-sided hot keys. They also match nothing, and are distributed likewise.
        tile_side: the approximate number of rows from each side per tile.
    """

    key: Sequence[str]
    tiled: DataFrame | None = None
    lone: Sequence[int] = ()
    tile_side: int = ROWS_PER_TILE_SIDE

    @classmethod
    def find(
        cls,
        sides: Sequence[DataFrame],
        keys: Sequence[str],
        tile_side: int = ROWS_PER_TILE_SIDE,
    ) -> "Crowds":
        """Sample candidate hot keys and count them exactly. A side may be a superset of the rows joined later."""
        key_hash = F.xxhash64(*keys).alias(_KEY_HASH_COLUMN)
        hashes = union_by_name(
            side.select(
                key_hash,
                F.when(all_not_null(keys), side_index).alias("side"),
                F.xxhash64("*").alias("row"),
            )
            for side_index, side in enumerate(sides)
        )
        by_key = F.when(
            F.isnotnull("side"),
            F.struct(_KEY_HASH_COLUMN, F.lit(None).cast("long").alias("row")),
        )
        candidates = _sample_hot_keys(
            hashes, [by_key, F.struct(_KEY_HASH_COLUMN, "row")], tile_side
        ).select("value.*")
        if candidates.isEmpty():
            return cls(keys)
        candidates = materialize(candidates)
        needs_tiles = (F.count("row") > 0) | (F.min("side") < F.max("side"))
        key_counts = union_by_name(
            [
                hashes.groupBy(_KEY_HASH_COLUMN, "side")
                .count()
                .join(candidates, _KEY_HASH_COLUMN, "semi"),
                candidates,
            ]
        ).groupBy(_KEY_HASH_COLUMN)
        key_counts = materialize(
            key_counts.agg(
                F.sum("count").alias("rows"), needs_tiles.alias("needs_tiles")
            )
        )
        tiled_keys = key_counts.filter("needs_tiles").select(_KEY_HASH_COLUMN)
        one_sided_keys = (
            key_counts.filter("NOT needs_tiles")
            .orderBy(F.desc("rows"))
            .take(_LONE_CROWDS)
        )
        return cls(
            keys,
            None if tiled_keys.isEmpty() else tiled_keys,
            [row[_KEY_HASH_COLUMN] for row in one_sided_keys],
            tile_side,
        )

    def in_parts(
        self, build_plan: Callable[[RowFilter, JoinFunction], DataFrame]
    ) -> DataFrame:
        """Run a plan with tiled joins for the keys that need them and plain joins for the rest, and union the results."""
        if self.tiled is None:
            return build_plan(lambda df: df, self._plain_join)
        join_fns = {
            "anti": self._plain_join,
            "semi": partial(_tiled_join, tile_side=self.tile_side),
        }
        return union_by_name(
            build_plan(partial(self._keep, how), join_fn)
            for how, join_fn in join_fns.items()
        )

    def _keep(self, how: str, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*self.key))
            .join(self.tiled, _KEY_HASH_COLUMN, how)
            .drop(_KEY_HASH_COLUMN)
        )

    def _plain_join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        may_match = all_not_null(on) & ~F.xxhash64(*self.key).isin(*self.lone)
        return (
            _with_partition_hash(left, on, may_match)
            .join(
                _with_partition_hash(right, on, may_match), [_KEY_HASH_COLUMN, *on], how
            )
            .drop(_KEY_HASH_COLUMN)
        )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    crowded: bool = True,
    tile_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Perform a many-to-many inner or full join. Non-key column names must differ between the two sides.

    The cross product of each hot key is split into tiles of about ``tile_side`` squared pairs, distributed over all
    tasks. Detecting hot keys scans both sides several times; pass ``crowded=False`` to skip it if there are none.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    hot_keys = Crowds.find([left, right], on, tile_side) if crowded else Crowds(on)
    return hot_keys.in_parts(
        lambda row_filter, join_fn: join_fn(
            row_filter(left), row_filter(right), on, how
        )
    )


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing all target rows that have a matching key."""
    return lookup_join(
        target, changes.select(*keys).distinct(), keys, "anti"
    ).unionByName(changes)


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[Column | str], tile_side: int
) -> DataFrame:
    sample_df = df.sample(fraction=min(_SAMPLES_PER_TILE_SIDE / tile_side, 1.0), seed=1)
    hit_counts = (
        sample_df.select(F.explode(F.array(*keys)).alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy("value")
        .count()
    )
    return hit_counts.filter(F.col("count") >= _HOT_KEY_MIN_HITS)


def _with_partition_hash(
    df: DataFrame, on: Sequence[str], may_match: Column
) -> DataFrame:
    return df.withColumn(
        _KEY_HASH_COLUMN,
        F.when(may_match, F.xxhash64(*on)).otherwise(F.xxhash64(*df.columns)),
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, tile_side: int
) -> DataFrame:
    # Row IDs distinguish exact duplicates. Materialize them before use so they are stable across task retries.
    left = materialize(left.withColumn("_left_row", F.monotonically_increasing_id()))
    right = materialize(right.withColumn("_right_row", F.monotonically_increasing_id()))
    # A few strips (salt buckets) per partition balance the load; more would only replicate the other side further.
    grids = _compute_tile_grids(
        left,
        right,
        on,
        tile_side,
        max_strips=8 * get_shuffle_partitions(left.sparkSession),
    )
    join_keys = [_KEY_HASH_COLUMN, "_left_strip", "_right_strip", *on]

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_strips, other_strips = (
            F.coalesce(f"_{side}_strips", F.lit(1)) for side in (this_side, other_side)
        )
        salted_df = _with_partition_hash(
            lookup_join(df, grids, on, "left"), on, all_not_null(on)
        ).select(
            *df.columns,
            _KEY_HASH_COLUMN,
            F.col("_paired").alias(f"_{this_side}_paired"),
            F.pmod(F.xxhash64(f"_{this_side}_row"), this_strips).alias(
                f"_{this_side}_strip"
            ),
            F.explode(F.sequence(F.lit(0), other_strips - 1)).alias(
                f"_{other_side}_strip"
            ),
        )
        return repartition_by_keys(salted_df, *join_keys)

    # Force a sort-merge join: size estimates ignore the replicated rows and could wrongly trigger a broadcast.
    joined_df = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), join_keys, how
    )
    # A row whose key occurs on both sides has a match, even if one of its tiles happens to contain none.
    has_match = F.coalesce("_left_paired", "_right_paired", F.lit(False))
    helper_columns = [
        f"_{side}_{suffix}"
        for side in ("left", "right")
        for suffix in ("row", "paired", "strip")
    ]
    return joined_df.filter(
        all_not_null(["_left_row", "_right_row"]) | ~has_match
    ).drop(_KEY_HASH_COLUMN, *helper_columns)


def _compute_tile_grids(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_side: int,
    max_strips: int,
) -> DataFrame:
    """Return the number of strips (salt buckets) per side for each key that is too large for one tile."""

    def num_strips(this_count_col: str, other_count_col: str) -> Column:
        return _clamp(
            F.ceil(
                F.col(this_count_col)
                * _clamp(F.col(other_count_col), tile_side)
                / tile_side**2
            ),
            max_strips,
        )

    grids = (
        union_by_name([left.select(*on, "_left_row"), right.select(*on, "_right_row")])
        .filter(all_not_null(on))
        .groupBy(*on)
        .agg(
            F.count("_left_row").alias("_lefts"), F.count("_right_row").alias("_rights")
        )
        .select(
            *on,
            num_strips("_lefts", "_rights").alias("_left_strips"),
            num_strips("_rights", "_lefts").alias("_right_strips"),
            (F.least("_lefts", "_rights") > 0).alias("_paired"),
        )
        .filter(F.greatest("_left_strips", "_right_strips") > 1)
    )
    # Materialize for accurate size statistics, so Spark broadcasts the table only if it really is small.
    return materialize(grids)


def _clamp(value: Column, upper_bound: int) -> Column:
    return F.least(F.greatest(value, F.lit(1)), F.lit(upper_bound))
