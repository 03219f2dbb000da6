"""Test that hard negative mining with vertical scans exactly matches brute-force scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinfold.llm import jobs
from kinfold.llm.hard_negatives import MiningConfig, VerticalBlock, mine_hard_negatives
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_hard_negatives(rows, anchor_step, config, window=(80, 100)):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [math.floor(config.scale * x) for x in vector]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_step == 0):
        anchor_label, anchor_vector = valid_rows[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor_vector, vector))
            for vec_id, (_, vector) in valid_rows.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in ranked if valid_rows[vec_id][0] == anchor_label
        ][: config.positives]:
            lower_bound, upper_bound = (
                percent * scores[positive] for percent in window
            )
            candidates = [
                vec_id
                for vec_id in ranked
                if valid_rows[vec_id][0] != anchor_label
                and lower_bound <= 100 * scores[vec_id] <= upper_bound
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def test_vertical_scan_is_exact_and_prunes_most_components():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3000, 96)) * rng.permutation(300 * 0.9 ** np.arange(96))
    ).astype(np.int64)
    vectors += rng.integers(1, 3, size=vectors.shape)
    block = VerticalBlock(pa.array(list(vectors)))
    candidate_mask = np.arange(3000) % 3 > 0
    for anchor in vectors[:20]:
        scores = vectors @ anchor
        upper_bounds = np.sort(scores)[[-1, -40, 1500, 0]]
        lower_bounds = upper_bounds - np.abs(upper_bounds) // 5
        ranked = [
            row for row in np.argsort(-scores, kind="stable") if candidate_mask[row]
        ]
        assert list(
            block.best(anchor, candidate_mask, lower_bounds, upper_bounds, 5)
        ) == [
            (window, row, scores[row])
            for window in range(4)
            for row in [
                row
                for row in ranked
                if lower_bounds[window] <= scores[row] <= upper_bounds[window]
            ][:5]
        ]
    assert block.components_read < 0.4 * 20 * candidate_mask.sum() * 96


@pytest.mark.parametrize(
    "row_bits, anchor_bits",
    [(2, 2), (9, 9), (11, 10), (12, 13), (24, 1), (26, 18), (3, 27)],
)
@pytest.mark.parametrize("share", [0, 0.3, 0.9, 1])
def test_scores_are_exact_across_magnitudes_and_candidate_fractions(
    row_bits, anchor_bits, share
):
    rng = np.random.default_rng(row_bits)
    vectors = rng.integers(-(2**row_bits), 2**row_bits, size=(400, 50))
    block = VerticalBlock(pa.array(list(vectors)))
    candidate_mask = rng.random(400) < share
    for anchor in rng.integers(-(2**anchor_bits), 2**anchor_bits, size=(10, 50)):
        scores = vectors @ anchor
        lower_bounds, upper_bounds = np.sort(rng.choice(scores, size=(2, 3)), axis=0)
        ranked = [
            row for row in np.argsort(-scores, kind="stable") if candidate_mask[row]
        ]
        assert list(
            block.best(anchor, candidate_mask, lower_bounds, upper_bounds, 4)
        ) == [
            (window, row, scores[row])
            for window in range(3)
            for row in [
                row
                for row in ranked
                if lower_bounds[window] <= scores[row] <= upper_bounds[window]
            ][:4]
        ]


@pytest.mark.parametrize(
    "width, mining, window",
    [
        (40, MiningConfig(block_components=1500), (80, 100)),
        (3, MiningConfig(2, 7, 0.35, 0.95, scale=3), (35, 95)),
    ],
)
def test_triplets_match_brute_force_across_blocks_with_ties_and_edge_cases(
    spark, width, mining, window
):
    rng = random.Random(width)
    rows = [
        (vec_id, [rng.gauss(0, 0.4) for _ in range(width)], rng.choice("aaabcd"))
        for vec_id in range(-20, 400)
    ]
    rows += [(vec_id, rows[20][1], rng.choice("ab")) for vec_id in range(400, 600)]
    rows += [
        (600, None, "a"),
        (605, [0.1] * width, None),
        (None, [0.1] * width, "a"),
        (610, [], "a"),
    ]
    rows += [
        (615, [0.9], "b"),
        (620, [0.5] * (width + 2), "c"),
        (625, [0.0] * width, "d"),
        (630, [0.1] * width, "z"),
    ]
    rows += [
        (635 + 5 * i, [0.5, invalid_value], "a")
        for i, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [*rows[:30], (0, [0.2] * width, "a"), (700, [1.0], "y"), (705, [-1.0], "y")]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "rank", "score", "vector", "is_anchor"
    )
    expected = to_multiset(brute_force_hard_negatives(rows, 5, mining, window))
    assert len(expected) > 500
    assert to_multiset(jobs.build_training_triplets(vectors_df, 5, mining)) == expected


def test_returns_no_triplets_for_empty_input_or_no_anchors(spark):
    for rows in ([], [(1, [0.5], "a"), (2, [0.5], "a"), (3, [0.5], "b")]):
        triplets_df = mine_hard_negatives(
            spark.createDataFrame(rows, SCHEMA), F.col("vec_id") > 3
        )
        assert [dtype for _, dtype in triplets_df.dtypes] == [
            "bigint",
            "bigint",
            "int",
            "bigint",
            "bigint",
            "bigint",
        ]
        assert triplets_df.collect() == []


def test_rejects_score_overflow_and_invalid_config():
    with pytest.raises(OverflowError):
        list(
            VerticalBlock(pa.array([[2**40]])).best(
                np.array([2**40]), np.ones(1, bool), [0], [1], 1
            )
        )
    for kwargs in ({"positives": 0}, {"lowest": 1.5}):
        with pytest.raises(ValueError):
            MiningConfig(**kwargs)
