"""Exact hard negative mining for contrastive training, using vertical scans (BOND: de Vries et al., 2002).

Rows and anchors are each partitioned into blocks of bounded size, and a task processes one pair of blocks. It stores
its rows in columnar layout and scans dimensions in descending order of each anchor's component magnitudes. The minimum
and maximum contributions of the remaining dimensions bound every score, so rows that can no longer reach the top k of
any requested score window are pruned. One pass finds the positives, and a second the negatives scoring just below each.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges
from kinfold.operators.frames import repartition_by_keys
from kinfold.workspace import materialize

# Number of dimensions to scan before recomputing the score bounds.
_DIMENSIONS_PER_STEP = 16

# float64 and float32 represent integers exactly up to these limits. Scans prefer float32, which halves the bytes read.
_EXACT, _EXACT_IN_SINGLES = 2**52, 2**24

# While more than this fraction of a block's rows are candidates, a dense scan is cheaper than gathering those rows.
_DENSE_ROW_FRACTION = 0.75

# Blocks are not made smaller than this just to increase parallelism.
_SMALL_BLOCK_ROWS = 4096

_HITS_SCHEMA = "anchor_id long, window_id long, id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining and for partitioning the work.

    Attributes:
        positives: number of top-scoring rows with the same label to select per anchor, excluding the anchor itself.
        negatives: number of top-scoring rows with a different label to select per positive, within its score window.
        lowest: lower bound of the score window, as a fraction of the positive's score.
        highest: upper bound of the window. Rows that outscore their positive are often mislabelled and make bad negatives.
        scale: quantization factor. Each component x becomes floor(scale * x), so that scores are exact integers.
        block_components: approximate maximum number of vector components in a row block or anchor block.
    """

    positives: int = 5
    negatives: int = 5
    lowest: float = 0.8
    highest: float = 1.0
    scale: float = 256
    block_components: int = 1 << 22

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.block_components) < 1
            or not 0 <= self.lowest <= self.highest
        ):
            raise ValueError(
                "Counts must be positive, and the window must run upwards from a share of 0 or more."
            )


def mine_hard_negatives(
    vectors_df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    A score is the inner product with the anchor. Rows are ranked by descending score, with ties broken by the smaller
    integer ``key``. Window bounds are inclusive, and a positive with a score below 0 has an empty window. Rows with a
    null key, label or vector, or with a null or non-finite component, are excluded. Rows are deduplicated by key,
    keeping the smallest by label and vector. Shorter vectors, including empty ones, are zero-padded. Other columns are
    ignored, and empty input gives an empty result. The job fails if components are large enough for a score to exceed
    2**52, since it would not be exact.
    """
    quantized_df = materialize(
        _quantise_vectors(vectors_df, is_anchor, config.scale, key, vector, label)
    )
    grid = _Grid.over(quantized_df, config.block_components)
    anchors_df = quantized_df.filter("is_anchor")

    full_range_windows = F.array(
        _build_score_window(F.lit(0), F.lit(-_EXACT), F.lit(_EXACT))
    )
    positives_df = grid.best(
        anchors_df.withColumn("windows", full_range_windows),
        config.positives,
        same_label=True,
    )
    positives_df = materialize(
        positives_df.selectExpr(
            "anchor_id", "id AS positive_id", "score AS positive_score"
        )
    )

    positive_score = F.col("positive_score")
    negative_window = _build_score_window(
        F.col("positive_id"),
        -_floor_score_fraction(-positive_score, config.lowest),
        _floor_score_fraction(positive_score, config.highest),
    )
    windows_df = (
        positives_df.filter(positive_score >= 0)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(negative_window))
    )
    negatives_df = grid.best(
        anchors_df.join(windows_df.toDF("id", "windows"), "id"),
        config.negatives,
        same_label=False,
    )
    negatives_df = negatives_df.withColumnsRenamed(
        {"window_id": "positive_id", "id": "negative_id"}
    )
    return negatives_df.join(positives_df, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        positive_score,
        F.col("score").alias("negative_score"),
    )


def _quantise_vectors(
    vectors_df: DataFrame,
    is_anchor: Column,
    scale: float,
    key: str,
    vector: str,
    label: str,
) -> DataFrame:
    """Drop invalid rows, quantize the vectors to integers and deduplicate by ``id``."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    quantized_vector = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    row = F.struct(
        F.col(label).alias("label"),
        quantized_vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = vectors_df.filter(
        F.isnotnull(key) & F.isnotnull(label) & is_finite
    ).select(F.col(key).cast("long"), row)
    return (
        valid_df.toDF("id", "row")
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )


def _build_score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.array(window_id, low, high).cast("array<long>")


def _floor_score_fraction(score: Column, fraction: float) -> Column:
    """Compute ``floor(score * fraction)`` in exact arithmetic, so that rows on a window boundary are not dropped."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10_000).as_integer_ratio()
    )
    scaled = score.cast("decimal(20,0)") * numerator
    return ((scaled - F.pmod(scaled, F.lit(denominator))) / denominator).cast("long")


@dataclass(frozen=True)
class _Grid:
    """A block-partitioned cross join between all ``rows`` and any subset of them used as anchors."""

    rows: DataFrame
    row_blocks: int
    anchor_blocks: int

    @classmethod
    def over(cls, df: DataFrame, block_components: int) -> "_Grid":
        num_rows, num_anchors, num_dimensions = df.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        ).first()
        rows_per_block = max(block_components // (num_dimensions or 1), 1)
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            num_rows // _SMALL_BLOCK_ROWS,
        )
        return cls(
            df,
            max(num_rows // rows_per_block + 1, parallelism),
            num_anchors // rows_per_block + 1,
        )

    def best(self, anchors_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows and their ``rank`` in each of an anchor's score ``windows``, excluding the anchor."""

        def assign_and_replicate(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ) -> DataFrame:
            # Both sides come from the same DataFrame, so re-alias the columns to let Spark disambiguate them.
            assigned_df = df.toDF(*df.columns).withColumn(
                block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
            )
            return assigned_df.withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
            )

        def search_block_pair(rows: pa.Table, anchors: pa.Table) -> pa.Table:
            hits = np.fromiter(
                _search_top_k(rows, anchors, k, same_label), (np.int64, 4)
            )
            return pa.table(list(hits.T), ["anchor_id", "window_id", "id", "score"])

        row_spec = ("row_block", self.row_blocks)
        anchor_spec = ("anchor_block", self.anchor_blocks)
        block_keys = ["row_block", "anchor_block"]
        replicated_dfs = assign_and_replicate(
            self.rows, *row_spec, *anchor_spec
        ), assign_and_replicate(anchors_df, *anchor_spec, *row_spec)
        grouped_rows, grouped_anchors = (
            repartition_by_keys(df, *block_keys).groupBy(*block_keys)
            for df in replicated_dfs
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "id")
        )
        return (
            grouped_rows.cogroup(grouped_anchors)
            .applyInArrow(search_block_pair, _HITS_SCHEMA)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )


def _search_top_k(
    rows: pa.Table, anchors: pa.Table, k: int, same_label: bool
) -> Iterator[tuple[int, int, int, int]]:
    if not len(rows):
        return
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    block = VerticalBlock(rows["vector"].combine_chunks())
    for anchor_id, label, vector, windows in zip(
        *(anchors[name] for name in ("id", "label", "vector", "windows"))
    ):
        anchor_id, (window_ids, lows, highs) = anchor_id.as_py(), zip(*windows.as_py())
        candidate_mask = (pc.equal(rows["label"], label).to_numpy() == same_label) & (
            ids != anchor_id
        )
        for window_index, row_index, score in block.best(
            vector.values.to_numpy(), candidate_mask, lows, highs, k
        ):
            yield anchor_id, window_ids[window_index], ids[row_index], score


class VerticalBlock:
    """Integer vectors stored in columnar layout, with the minimum and maximum of each dimension."""

    def __init__(self, vectors: pa.ListArray):
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy().astype(float)
        self._columns = np.zeros(
            (lengths.max(), len(vectors)),
            _select_exact_dtype(np.abs(components).max(initial=0)),
        )
        self._columns[
            concat_ranges(0, lengths), get_parent_indices(lengths_to_offsets(lengths))
        ] = components
        self._extremes = np.stack(
            [self._columns.min(axis=1), self._columns.max(axis=1)]
        )
        self.components_read = 0

    def best(
        self,
        anchor: np.ndarray,
        candidate_mask: np.ndarray,
        lows: Sequence[int],
        highs: Sequence[int],
        k: int,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window index, row index, score) for the top ``k`` rows in each window. Ties go to the earlier row.

        ``candidate_mask`` is a boolean mask of the rows that may be returned.
        """
        anchor = anchor[: len(self._columns)].astype(float)
        lows = np.array(lows, float)
        highs = np.array(highs, float)
        scan_order = np.argsort(-np.abs(anchor), kind="stable")[
            : np.count_nonzero(anchor)
        ]
        contribution_bounds = np.sort(
            self._extremes[:, scan_order] * anchor[scan_order], axis=0
        )
        if (max_abs_score := np.abs(contribution_bounds).max(axis=0).sum()) > _EXACT:
            raise OverflowError(
                "The components are too large for exact scores. Choose a smaller scale."
            )

        weights = anchor.astype(_select_exact_dtype(max_abs_score))
        row_indices = np.flatnonzero(candidate_mask)
        scores = np.zeros(len(row_indices))
        for offset in range(0, len(scan_order), _DIMENSIONS_PER_STEP):
            dimensions = scan_order[offset : offset + _DIMENSIONS_PER_STEP]
            scores += self._partial_scores(weights[dimensions], dimensions, row_indices)
            min_remaining, max_remaining = contribution_bounds[
                :, offset + _DIMENSIONS_PER_STEP :
            ].sum(axis=1)
            if not (
                keep_mask := _top_k_candidate_mask(
                    scores, min_remaining, max_remaining, lows, highs, k
                )
            ).all():
                row_indices = row_indices[keep_mask]
                scores = scores[keep_mask]

        for window_index, (low, high) in enumerate(zip(lows, highs)):
            in_window = np.flatnonzero((low <= scores) & (scores <= high))
            for index in in_window[np.argsort(-scores[in_window], kind="stable")[:k]]:
                yield window_index, row_indices[index], int(scores[index])

    def _partial_scores(
        self, weights: np.ndarray, dimensions: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        num_rows = self._columns.shape[1]
        if len(row_indices) > _DENSE_ROW_FRACTION * num_rows:
            self.components_read += len(dimensions) * num_rows
            return np.einsum("d,dr->r", weights, self._columns[dimensions]).take(
                row_indices
            )
        self.components_read += len(dimensions) * len(row_indices)
        return np.einsum(
            "d,dr->r",
            weights,
            self._columns.take(dimensions[:, None] * num_rows + row_indices),
        )


def _select_exact_dtype(max_abs_value: float) -> type:
    return np.float32 if max_abs_value <= _EXACT_IN_SINGLES else np.float64


def _top_k_candidate_mask(
    scores: np.ndarray,
    min_remaining: float,
    max_remaining: float,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the rows that can still reach a window's top ``k``, given bounds on their remaining score."""
    keep_mask = (lows.min() - max_remaining <= scores) & (
        scores <= highs.max() - min_remaining
    )
    if max_remaining - min_remaining > highs.max() - lows.min():
        # Bounds this wide cannot fit inside a window or between two, so no further pruning is possible.
        return keep_mask
    candidate_scores = scores[keep_mask]
    can_reach_top_k = np.zeros(len(candidate_scores), bool)
    for low, high in zip(lows, highs):
        guaranteed_in_window = candidate_scores[
            (low - min_remaining <= candidate_scores)
            & (candidate_scores <= high - max_remaining)
        ]
        threshold = (
            np.partition(guaranteed_in_window, -k)[-k] + min_remaining
            if len(guaranteed_in_window) >= k
            else low
        )
        can_reach_top_k |= (threshold - max_remaining <= candidate_scores) & (
            candidate_scores <= high - min_remaining
        )
    keep_mask[np.flatnonzero(keep_mask)] = can_reach_top_k
    return keep_mask
