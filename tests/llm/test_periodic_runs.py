"""Tests that grammar-based run detection matches a brute-force search over every period and position."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import jobs
from kinfold.llm.arrays import lengths_to_offsets
from kinfold.llm.grammar import build_re_pair_grammar
from kinfold.llm.periodic_runs import find_runs, find_maximal_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset


def reference_runs(words, min_length=12):
    """Return maximal runs as (start, length, period) tuples, sorted by start and then period."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_length, 2 * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        doc_id,
        len(runs),
        *stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)),
    )


def assert_runs_match_reference(sequences, min_length):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    actual = find_maximal_runs(
        np.array(sum(sequences, []), np.int32), offsets, min_length
    )
    assert list(zip(*actual)) == [
        (offset + start, offset + start + length, period)
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in reference_runs(sequence, min_length)
    ]


def generate_nested_repeats(rng, depth):
    if not depth:
        return [rng.randrange(6)]
    body = sum(
        (
            generate_nested_repeats(rng, rng.randrange(depth))
            for _ in range(rng.randint(1, 4))
        ),
        [],
    )
    return (body * 4)[: rng.randint(len(body), 4 * len(body))]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4), st.integers(1, 12)
)
def test_runs_match_reference_for_short_sequences_over_small_alphabet(
    sequences, min_length
):
    assert_runs_match_reference(sequences, min_length)


def test_runs_match_reference_for_nested_repeats_squares_and_run_rich_sequences():
    rng = random.Random(0)
    fibonacci = [0, 1]
    prev = [0]
    while len(fibonacci) < 600:
        fibonacci, prev = fibonacci + prev, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(1100)]
    squares = [
        [*range(period), *range(period - n_missing)]
        for period in (1, 5, 6, 7, 64)
        for n_missing in (0, 1)
    ]
    sequences = [
        fibonacci,
        thue_morse,
        *squares,
        *(generate_nested_repeats(rng, 4)[:400] for _ in range(150)),
    ]
    for min_length in (2, 12):
        assert_runs_match_reference(sequences, min_length)


def test_grammar_merges_most_frequent_pair_first_and_stays_compact():
    ids = np.array([1, 2, 3, 2, 3, 1, 2, 3, 9])
    nodes = build_re_pair_grammar(ids, lengths_to_offsets([len(ids)]))
    rule_counts = Counter(
        (rule, *ids[start:end])
        for rule, start, end in zip(nodes.rule, nodes.start, nodes.end)
    )
    assert [
        (body, count) for (_, *body), count in rule_counts.items() if count > 1
    ] == [([2, 3], 3), ([1, 2, 3], 2)]
    assert (
        len(
            set(
                build_re_pair_grammar(
                    np.arange(70_000) % 7, lengths_to_offsets([70_000])
                ).rule
            )
        )
        < 50
    )


def test_summaries_match_reference_with_ties_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 12 + "ho hum " * 6,
        "ha " * 11,
        f"{generate_text(30)}\n" * 2,
        generate_text(300),
    ]
    texts += [
        " \n".join(f"ż{word}" for word in generate_nested_repeats(rng, 4)[:300])
        for _ in range(60)
    ]
    result = jobs.summarize_periodic_runs(documents(spark, texts))
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 6 + ["string"] * 2
    assert to_multiset(result) == to_multiset(
        reference_summary(doc_id, tokenize(text)) for doc_id, text in enumerate(texts)
    )


def test_handles_long_texts_duplicate_rows_conflicting_columns_and_empty_input(spark):
    passage = " ".join(map(str, range(40_000)))
    texts = [
        "go " * 300_000,
        f"start {passage} {passage} {passage} end",
        *["a b " * 7] * 2,
        None,
    ]
    rows = find_runs(
        with_conflicting_columns(
            documents(spark, texts, [1, 2, 3, 3, None]), "runs", "collapsed"
        )
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert [(row.runs, row.collapsed) for row in rows] == [
        ([(0, 300_000, 1)], "go"),
        ([(1, 120_000, 40_000)], f"start {passage} end"),
        *[([(0, 14, 2)], "a b")] * 2,
        ([], ""),
    ]
    assert find_runs(documents(spark, [])).collect() == []
