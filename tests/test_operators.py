"""Tests for generic operators against brute-force results, on data with skewed keys, duplicates and nulls."""

import math
import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from kinfold.operators.edit_distance import find_pairs_within_two_edits
from kinfold.operators.graphs import connected_components, resolve_roots
from kinfold.operators.heavy_hitters import find_heavy_hitters
from kinfold.operators.joins import join_above_threshold, lookup_join, pair_join
from kinfold.operators.near_duplicates import (
    MIN_SIMILARITY,
    SMALL_BUCKET_SIZE,
    find_similar_pairs,
)
from kinfold.operators.ranking import compute_quantile_boundaries, rank_values
from kinfold.session import temporary_settings
from tests.support import to_multiset, get_file_mtimes

# Simulate a large table with a few thousand rows by disabling broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def edit_distance(left, right):
    previous = range(len(right) + 1)
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def jaccard(left, right):
    left_trigrams, right_trigrams = (
        {text[start : start + 3] for start in range(len(text) - 2)}
        for text in (left, right)
    )
    return len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)


def add_typos(rng, text, num_edits, alphabet):
    """Return the text with up to `num_edits` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("how", ["inner", "full"])
@pytest.mark.parametrize("crowded", [False, True])
def test_pair_join_matches_standard_join(spark, how, crowded):
    key_counts = {
        "both": (60, 45),
        "left": (70, 0),
        "right": (0, 70),
        "narrow": (90, 1),
        "few": (2, 2),
        None: (30, 30),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, "", i % 7)
                for key, counts in key_counts.items()
                for i in range(counts[side])
            ],
            f"key string, blank string, value_{side} int",
        )
        for side in (0, 1)
    )
    joined_df = pair_join(
        left_df, right_df, ["key", "blank"], how, crowded=crowded, tile_side=2
    )
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(right_df, ["key", "blank"], how)
    )


@pytest.mark.parametrize(
    ("copies", "partners", "key"),
    [(300, 300, 0), (20_000, 1, 0), (20_000, 0, 0), (20_000, 5, None)],
)
def test_pair_join_distributes_skewed_key_across_partitions(
    spark, copies, partners, key
):
    def make_skewed_df(hot_key_count, column_name):
        keys_df = spark.range(1, 2000).union(
            spark.range(hot_key_count).select(F.lit(key))
        )
        return keys_df.withColumn(column_name, F.lit(1))

    with temporary_settings(spark, LARGE_TABLE_CONF):
        joined_df = pair_join(
            make_skewed_df(copies, "left"),
            make_skewed_df(partners, "right"),
            ["id"],
            "full",
            crowded=True,
            tile_side=12,
        )
        assert largest_task_share(joined_df) < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_lookup_join_splits_skewed_partition_when_standard_join_cannot(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000, numPartitions=16).select(
        key, F.sha2(F.col("id").cast("string"), 256).alias("load")
    )
    counts_df = df.groupBy("key").count()
    with temporary_settings(spark, LARGE_TABLE_CONF):
        assert largest_task_share(df.join(counts_df, "key", how)) > 0.33
        assert largest_task_share(lookup_join(df, counts_df, ["key"], how)) < 0.1


def test_join_above_threshold_matches_each_value_to_all_lower_thresholds(spark):
    numbers = [
        -(2**63),
        -1025,
        -1024,
        -1,
        0,
        1,
        2,
        3,
        4,
        1023,
        1024,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    values_df = spark.createDataFrame(
        [(number,) for number in [*numbers, None]], "value bigint"
    )
    joined_df = join_above_threshold(
        values_df, "value", values_df.toDF("limit"), "limit"
    )
    assert to_multiset(joined_df) == to_multiset(
        (value, threshold) for threshold, value in combinations(numbers, 2)
    )


def test_ranks_and_quantiles_are_exact_across_range_partitions(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(400) for _ in range(900)] + [7] * 450,
        "one": [5],
        "two": [9, -9],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    with temporary_settings(spark, LARGE_TABLE_CONF):
        ranks = rank_values(df, ["name"], ["value"]).collect()
        boundaries = compute_quantile_boundaries(df, ["name"], "value", 7).collect()
    assert to_multiset(ranks) == to_multiset(
        (
            name,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for name, values in groups.items()
        for value in set(values)
    )
    assert {row.name: row.cuts for row in boundaries} == {
        name: [
            sorted(values)[math.ceil(quantile * len(values) / 7) - 1]
            for quantile in range(1, 7)
        ]
        for name, values in groups.items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1999, node) for node in range(1000, 1400)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ] * 2
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == to_multiset(expected)


def test_resolve_roots_follows_parent_chains_and_returns_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 140)}
    cycles = {
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        **{node: node - 1 for node in range(204, 220)},
    }
    edges_df = spark.createDataFrame(
        list((chain | cycles).items()), "node int, parent int"
    )
    expected = [(node, 0, node) for node in chain] + [
        (node, None, None) for node in cycles
    ]
    assert to_multiset(resolve_roots(edges_df)) == to_multiset(expected)


@pytest.mark.parametrize("crowd_factor", [1, 1000])
def test_every_pair_within_two_edits_is_found(spark, crowd_factor):
    rng = random.Random(3)
    base_texts = ["", "AŁ", "ABŁ𝒩ABBA", "BRAK DANYCH ŁÓDŹ UL. DŁUGA 1"]
    texts = {
        (rng.randrange(2), add_typos(rng, base_text, rng.randrange(4), "ABŁ𝒩"))
        for base_text in base_texts
        for _ in range(60)
    }
    texts |= {(0, f"{base_texts[-1]}{number}") for number in range(0, 1000, 7)}
    expected = [
        (left_block, left, right)
        for (left_block, left), (right_block, right) in combinations(sorted(texts), 2)
        if left_block == right_block
        and abs(len(left) - len(right)) <= 2
        and edit_distance(left, right) <= 2
    ]
    df = spark.createDataFrame(sorted(texts), "block int, text string")
    assert to_multiset(
        find_pairs_within_two_edits(df, ["block"], crowd_factor)
    ) == to_multiset(expected)


def test_similar_pairs_have_full_precision_and_high_recall_regardless_of_bucket_limit(
    spark,
):
    rng = random.Random(4)
    alphabet = "ABCDEFGHIJKŁŚŻ𝒩 "
    base_texts = [
        "".join(rng.choices(alphabet, k=rng.choice([20, 45, 45, 300])))
        for _ in range(50)
    ]
    texts = {
        add_typos(rng, base_text, rng.randrange(3), alphabet)
        for base_text in base_texts
        for _ in range(6)
    }
    texts |= {"AAA", "AAAA", "A B"} | {
        f"BRAK DANYCH ŁÓDŹ UL. DŁUGA {number}" for number in range(80)
    }
    expected = {
        pair: jaccard(*pair)
        for pair in combinations(sorted(texts), 2)
        if jaccard(*pair) >= MIN_SIMILARITY
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = [
        sorted(
            (tuple(sorted(row[:2])), row.similarity)
            for row in find_similar_pairs(df, bucket_limit).collect()
        )
        for bucket_limit in (1, SMALL_BUCKET_SIZE, 1000)
    ]
    assert results[0] == results[1] == results[2]
    assert set(results[0]) <= expected.items()
    assert len(results[0]) == len(set(results[0])) >= 0.98 * len(expected) > 300


def test_lsh_bands_of_dissimilar_texts_are_not_materialized(spark, tmp_path):
    texts_df = spark.range(70_000, numPartitions=1).select(
        "id", F.md5(F.col("id").cast("string")).alias("text")
    )
    near_duplicates_df = texts_df.filter("id % 10000 = 9999").select(
        "text", F.concat("text", F.lit("x")).alias("twin")
    )
    with mock.patch("kinfold.workspace.shared_folder", return_value=str(tmp_path)):
        pairs = find_similar_pairs(
            texts_df.select("text").union(near_duplicates_df.select("twin"))
        ).collect()
    assert to_multiset(sorted(pair[:2]) for pair in pairs) == to_multiset(
        near_duplicates_df
    )
    assert sum(path.stat().st_size for path in get_file_mtimes(tmp_path)) < 70_000 * 64


@pytest.mark.parametrize("order", ["value", "id"])
def test_heavy_hitters_are_exact_regardless_of_partitioning(spark, order):
    values = (
        [1] * 9000
        + [2] * 300
        + [3] * 230
        + [None] * 500
        + [number // 3 for number in range(30, 20_500)]
    )
    random.Random(5).shuffle(values)
    df = spark.createDataFrame(
        list(enumerate(values)), "id int, value bigint"
    ).repartitionByRange(5, order)
    assert to_multiset(find_heavy_hitters(df, "value", share=0.01)) == to_multiset(
        [(1, 9000, 30_000), (2, 300, 30_000)]
    )
