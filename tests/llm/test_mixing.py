"""Tests that token budgets are allocated hierarchically by weight and filled from seeded per-epoch shuffles."""

import struct
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kinfold.llm import jobs
from kinfold.llm.mixing import MixLevel, MixConfig, compute_leaf_budgets, mix_sources
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    spark_xxhash64,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset

SCHEMA = "doc_id bigint, domain string, lang string, n_tokens int"
LEVELS = (
    MixLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixLevel("lang", {"en": 2}),
)
AVAILABLE_TOKENS = {
    ("web", "en"): 9000,
    ("web", "de"): 500,
    ("books", "en"): 600,
    ("books", "de"): 2000,
    ("spam", "en"): 900,
}


@pytest.fixture(scope="module")
def corpus(spark):
    leaves = [
        leaf
        for leaf, n_tokens in AVAILABLE_TOKENS.items()
        for _ in range(n_tokens // 10)
    ]
    return spark.createDataFrame(
        [(doc_id, *leaf, 10) for doc_id, leaf in enumerate(leaves)], SCHEMA
    )


@pytest.mark.parametrize(
    ("total", "epochs", "budgets"),
    [
        (1200, 1, [600, 300, 200, 100]),
        # A leaf's shortfall is reallocated to its sibling, so both domains keep their shares.
        (4000, 1, [2500, 500, 600, 400]),
        # Budget is reallocated across domains only when an entire domain is exhausted.
        (11_600, 1, [8500, 500, 600, 2000]),
        (4000, 2, [2000, 1000, 667, 333]),
        (10**9, 2, [18_000, 1000, 1200, 4000]),
    ],
)
def test_leaf_budgets_match_hand_computed_values(corpus, total, epochs, budgets):
    rows = compute_leaf_budgets(corpus, MixConfig(LEVELS, total, epochs)).collect()
    assert {tuple(row.leaf): row.budget for row in rows} == dict(
        zip(AVAILABLE_TOKENS, budgets)
    )


def test_mix_is_deterministic_prefix_of_epochs_per_leaf(corpus):
    config = MixConfig(LEVELS, 4000, max_epochs=2)
    rows = mix_sources(corpus, config).collect()
    expected_counts = {
        ("web", "en", 0): 200,
        ("web", "de", 0): 50,
        ("web", "de", 1): 50,
    }
    expected_counts |= {
        ("books", "en", 0): 60,
        ("books", "en", 1): 7,
        ("books", "de", 0): 34,
    }
    assert Counter((row.domain, row.lang, row.epoch) for row in rows) == expected_counts
    assert len(set(rows)) == len(rows)
    assert to_multiset(rows) < to_multiset(
        mix_sources(corpus.repartition(3), replace(config, total_tokens=4400))
    )
    assert to_multiset(rows) != to_multiset(
        mix_sources(corpus, replace(config, seed=1))
    )


@pytest.mark.parametrize(
    ("copies", "total", "uses"),
    [(5, 21, [3]), (5, 70, [5, 2]), (30_000, 123_456, [12_346])],
)
def test_budget_cutoff_can_fall_within_duplicate_rows(spark, copies, total, uses):
    docs = spark.range(copies).selectExpr(
        "1 AS doc_id", "'web' AS domain", "'en' AS lang", "10 AS n_tokens"
    )
    mixed_df = mix_sources(docs, MixConfig(LEVELS, total, max_epochs=2))
    assert to_multiset(mixed_df.groupBy("epoch").count()) == to_multiset(
        enumerate(uses)
    )


def test_mix_matches_sequential_sampling_and_avoids_shuffle(spark, capsys):
    docs = spark.createDataFrame(
        [(i // 2, "web", "en", i // 2 % 9 + 1) for i in range(400)], SCHEMA
    )
    sort_key = F.xxhash64(
        F.lit(0), F.lit(0).cast("long"), "doc_id", F.col("n_tokens").cast("long")
    )
    expected, remaining_tokens = [], 777
    for row in docs.orderBy(sort_key).collect():
        if remaining_tokens > 0:
            expected.append((*row, 0))
            remaining_tokens -= row.n_tokens
    assert to_multiset(mix_sources(docs, MixConfig(LEVELS, 777))) == to_multiset(
        expected
    )

    mix_sources(docs, MixConfig(LEVELS)).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_handles_nulls_duplicates_empty_documents_and_conflicting_columns(spark):
    valid_rows = [
        (None, None, None, 5),
        (1, "web", None, 2**31 - 1),
        (1, "web", None, 2**31 - 1),
    ]
    docs = spark.createDataFrame(
        [*valid_rows, (2, "web", "en", 0), (3, "web", "en", None)], SCHEMA
    )
    rows = mix_sources(
        with_conflicting_columns(docs, "epoch"), MixConfig(LEVELS)
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert to_multiset((*row[:4], row.epoch) for row in rows) == to_multiset(
        (*row, 0) for row in valid_rows
    )
    assert mix_sources(docs.limit(0), MixConfig(LEVELS)).isEmpty()


def reference_budgets(available_tokens, config, budget, depth=0):
    """Allocate the budget by weight, redistributing the excess until no child exceeds its capacity."""
    if depth == len(config.levels):
        return dict.fromkeys(available_tokens, int(budget + 0.5))
    level, children, shares = config.levels[depth], defaultdict(dict), {}
    for leaf, n_tokens in available_tokens.items():
        children[leaf[depth]][leaf] = n_tokens
    weights = {name: level.weights.get(name, level.default) for name in children}
    capacities = {
        name: config.max_epochs * sum(leaves.values())
        for name, leaves in children.items()
    }
    while pending := weights.keys() - shares.keys():
        rate = (budget - sum(shares.values())) / sum(weights[name] for name in pending)
        capped = {
            name: capacities[name]
            for name in pending
            if capacities[name] < rate * weights[name]
        }
        shares |= capped or {name: rate * weights[name] for name in pending}
    child_budgets = [
        reference_budgets(leaves, config, shares[name], depth + 1)
        for name, leaves in children.items()
    ]
    return {leaf: share for budgets in child_budgets for leaf, share in budgets.items()}


def test_job_matches_reference_with_three_levels_and_two_epochs(spark, medium_data):
    domains = {
        source: name for name, sources in jobs.DOMAINS.items() for source in sources
    }
    leaves = defaultdict(list)
    for row in jobs.read_documents(spark, medium_data).collect():
        leaves[domains.get(row.source, "web"), row.lang, row.source].append(
            (row.doc_id, len(tokenize(row.text)))
        )
    available_tokens = {
        leaf: sum(n_tokens for _, n_tokens in docs) for leaf, docs in leaves.items()
    }
    expected = []
    for leaf, remaining_tokens in reference_budgets(
        available_tokens, jobs.TRAINING_MIX, sum(available_tokens.values())
    ).items():
        for epoch in range(2):
            sort_keys = {
                doc: spark_xxhash64(
                    bytes(4), *(struct.pack("<q", n) for n in (epoch, *doc))
                )
                for doc in leaves[leaf]
            }
            for doc_id, n_tokens in sorted(sort_keys, key=sort_keys.get):
                if remaining_tokens > 0 and n_tokens:
                    expected.append((doc_id, *leaf, n_tokens, epoch))
                    remaining_tokens -= n_tokens
    assert {row[-1] for row in expected} == {0, 1}
    assert to_multiset(jobs.source_mix(spark, medium_data)) == to_multiset(expected)
