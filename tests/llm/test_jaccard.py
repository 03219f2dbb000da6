"""Test that the Jaccard similarity join finds the same connected components as an all-pairs comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from kinfold.llm import jaccard, jobs
from kinfold.llm.commonness import quantize_counts, map_with_frequency_levels
from kinfold.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kinfold.llm.shingles import ComparisonHistory, ShingleSets, find_spanning_edges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, length):
    words = tokenize((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_components(shingle_sets, threshold):
    pairs = combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = (
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    )
    return reference_components(len(shingle_sets), edges)


def mutate_text(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(n_clusters, seed):
    """Generate chains of progressively edited texts, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(n_clusters):
        variants = [generate_text(rng.choice([2, 6, 15, 40, 120]), cluster_id)]
        for _ in range(rng.randint(0, 12)):
            variants.append(mutate_text(rng.choice(variants), rng.randint(0, 4), rng))
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "length, threshold", [(1, "1/3"), (2, "1/2"), (3, "9/10"), (5, "4/5"), (3, "1")]
)
def test_tile_filters_preserve_connected_components(length, threshold):
    texts = generate_near_duplicates(25, seed=length)
    threshold = Fraction(threshold)
    shingle_sets = ShingleSets.of(pa.array(texts), length)
    reference_sets = [reference_shingles(text, length) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, reference_sets))
    edges = list(
        find_spanning_edges(shingle_sets, np.zeros(len(texts), int), threshold)
    )
    assert reference_components(len(texts), edges) == brute_force_components(
        reference_sets, threshold
    )
    assert len(edges) < len(texts)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, tile_documents=40),
        SimilarityConfig(2, 0.6, chunk_bytes=9000, tile_shingles=900),
    ],
)
def test_components_match_brute_force_with_large_clusters_chains_and_edge_cases(
    spark, similarity
):
    rng = random.Random(1)
    template = generate_text(110, seed=99)
    template_variants = [
        mutate_text(template, rng.choice([0, 1, 1, 2, 3, 30]), rng) for _ in range(300)
    ]
    long_text = generate_text(30_000, seed=98)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(40, seed=2),
        *template_variants,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ÉTÉ",
        "été",
        long_text,
        f"{long_text} more",
    ]
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    components = brute_force_components(shingle_sets, similarity.ratio)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, components.count(label))
        for doc_id, label in enumerate(components)
    ]
    assert to_multiset(
        cluster_near_duplicates(
            with_conflicting_columns(documents(spark, texts)), similarity
        )
    ) == to_multiset(expected)


def test_skips_previously_compared_pairs():
    shingle_sets = ShingleSets.of(pa.array(["a b"] * 4), 1)
    history = ComparisonHistory(
        pa.array(
            [[{"meeting": 5, "indexed": indexed}] for indexed in (False, True, False)]
            + [[]]
        )
    )
    assert list(
        find_spanning_edges(shingle_sets, np.array([-1, 1, 1, 1]), Fraction(1), history)
    ) == [(0, 2), (0, 3)]


def test_each_chunk_receives_global_hash_frequency_levels(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    rows = [
        (rng.randrange(20), value)
        for value in [*rng.choices(hashes, k=5000), *[hashes[0]] * 2500]
    ]

    def get_hashes(chunk):
        return chunk["hash"].to_numpy().view(np.uint64)

    def add_levels(chunk, lookup_levels):
        return pa.table(
            {
                "hash": chunk["hash"],
                "level": lookup_levels(get_hashes(chunk)).astype(np.int64),
            }
        )

    hashes_df = spark.createDataFrame(rows, "chunk long, hash long")
    counts = Counter(value for _, value in rows)
    result_df = map_with_frequency_levels(
        hashes_df, 7, get_hashes, add_levels, "hash long, level long"
    )
    assert to_multiset(result_df) == to_multiset(
        (value, quantize_counts(counts[value])) for _, value in rows
    )


def test_prunes_templated_pages_and_limits_near_duplicate_replication(spark):
    template = generate_text(200, 1)
    original = generate_text(200, 2)
    rng = random.Random(3)
    pages = [
        template + "".join(f" own{page}.{word}" for word in range(14))
        for page in range(2000)
    ]
    near_duplicates = [mutate_text(original, 2, rng) for _ in range(1000)]
    original_tiles = jaccard._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    with mock.patch.object(jaccard, "_tiles", tiles_spy):
        clusters_df = cluster_near_duplicates(
            documents(spark, pages + near_duplicates),
            SimilarityConfig(3, 0.9, tile_documents=20),
        )
    assert to_multiset(clusters_df.select("component_size")) == {
        (1,): len(pages),
        (len(near_duplicates),): len(near_duplicates),
    }
    # An all-pairs comparison within each group would shuffle 250,000 texts.
    assert sum(tile_row_counts) < 5 * len(near_duplicates)


def test_keeps_one_full_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (7, "a b c d e"),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "A  B c d e"),
        (4, "a b c"),
        (None, "x y"),
        (5, "p"),
        (5, "q"),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated = drop_near_duplicates(
        docs_df, SimilarityConfig(shingle_words=1, threshold=0.8)
    )
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert_conflicting_columns_preserved(deduplicated)
    assert to_multiset(row[:2] for row in deduplicated) == to_multiset(
        [rows[1], *rows[4:]]
    )


def test_job_matches_sql_definition(spark, small_data):
    assert_matches_sql(jobs.near_duplicate_classes, spark, small_data)


def test_rejects_invalid_config():
    for kwargs in ({"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            SimilarityConfig(**kwargs)
