"""Tests that line deduplication removes the same lines as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinfold.llm import jobs
from kinfold.llm.edits import find_near_duplicate_lines, is_within_edit_distance
from kinfold.llm.line_dedup import LineDedupConfig, dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset


def edit_distance(left, right, cutoff=float("inf")):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        if min(row) > cutoff:
            break
    return row[-1]


def add_typos(line, n_edits, rng, alphabet="aeż😀 "):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(alphabet) * rng.randint(0, 1)
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_dedup(texts, config):
    def is_near_duplicate(line, other):
        max_edits = min(
            min(len(line), len(other)) // config.chars_per_edit, config.max_edits
        )
        return (
            abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other, max_edits) <= max_edits
        )

    seen = set()
    for doc_id, text in enumerate(texts):
        match_types, lines = [], (text or "").split("\n")
        for line in lines:
            match_types.append(
                "exact"
                if line in seen
                else (
                    "near"
                    if any(is_near_duplicate(line, prev) for prev in seen)
                    else None
                )
            )
            if tokenize(line):
                seen.add(line)
        deduped_text = "\n".join(
            line for line, match_type in zip(lines, match_types) if not match_type
        )
        yield doc_id, text and deduped_text, match_types.count(
            "exact"
        ), match_types.count("near")


@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


def test_banded_edit_distance_matches_full_matrix_near_limit():
    rng = random.Random(0)
    for _ in range(1500):
        left = "".join(rng.choices("ab", k=rng.randint(0, 25)))
        limit = rng.randint(0, 4)
        right = add_typos(left, limit + 2, rng, "ab")
        assert is_within_edit_distance(left, right, limit) == (
            edit_distance(left, right) <= limit
        )


@pytest.mark.parametrize("limit", range(5))
def test_batch_near_duplicate_search_matches_all_pairs(limit):
    rng = random.Random(limit)
    for length in (0, 3, 10, 30, 60):
        original = "".join(rng.choices("ab\tż", k=length))
        lines = [
            add_typos(original, rng.randint(1, 3 * limit + 2), rng) for _ in range(40)
        ]
        expected = {
            b
            for a, b in combinations(range(40), 2)
            if edit_distance(lines[a], lines[b], limit) <= limit
        }
        assert find_near_duplicate_lines(lines, limit) == expected


@pytest.mark.parametrize(
    "match", [LineDedupConfig(tile_lines=8), LineDedupConfig(3, 4), LineDedupConfig(0)]
)
def test_dedup_matches_brute_force_across_line_lengths_and_skewed_buckets(spark, match):
    rng = random.Random(match.max_edits)
    originals = ["x" + generate_text(40, length)[:length] for length in range(110)]
    lines = [
        add_typos(line, rng.randint(0, 5), rng) for line in originals for _ in range(6)
    ]
    lines += [
        f"Posted in the archive as item {rng.randrange(10**5)} by a visitor"
        for _ in range(60)
    ]
    lines += ["-" * 40, "-" * 42, "-" * 45]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
        *EDGE_CASE_TEXTS,
    ]
    result = dedup_lines(documents(spark, texts), match).select(
        "doc_id", "text", "n_exact_lines", "n_near_lines"
    )
    assert to_multiset(result) == to_multiset(brute_force_dedup(texts, match))


@pytest.mark.parametrize(
    "match", [LineDedupConfig(tile_lines=4), LineDedupConfig(1, 2, tile_lines=1)]
)
def test_splitting_skewed_bucket_of_template_lines_preserves_matches(spark, match):
    rng = random.Random(4)
    template = "Order {} was shipped to the depot in the north"
    texts = [
        add_typos(template.format(rng.randrange(3000)), rng.randint(0, 3), rng)
        for _ in range(250)
    ]
    texts += [add_typos("abc", 2, rng, "abcdefgh") for _ in range(80)]
    result = dedup_lines(documents(spark, texts), match).select(
        "doc_id", "text", "n_exact_lines", "n_near_lines"
    )
    assert to_multiset(result) == to_multiset(brute_force_dedup(texts, match))


def test_job_scales_edit_limit_with_line_length(spark, tmp_path):
    rng = random.Random(7)
    pairs = [
        ("Subscribe to our letter", "Subscribe to our letter."),
        ("Read more!", "Read more?"),
        ("Yes.", "Yet."),
    ]
    for line in (generate_text(20, seed)[: seed // 4 + 1] for seed in range(160)):
        pairs.append((line, add_typos(line, rng.randint(1, 4), rng)))
    texts = ["\n".join(pair) for pair in pairs]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.deduplicated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_near_lines for row in rows[:3]] == [1, 1, 0]
    assert to_multiset(rows) == to_multiset(brute_force_dedup(texts, LineDedupConfig()))


def test_handles_null_and_duplicate_keys_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(40_000)
    rows = [
        (None, "menu\nown"),
        (2, "menu\n\nmenu\n"),
        (2, "menu\n\nmenu\n"),
        (3, long_text),
        (4, f"x{long_text}x\nend"),
    ]
    rows.append((5, "again\n" * 20_000))
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    result = dedup_lines(with_conflicting_columns(docs, "n_near_lines")).collect()
    assert_conflicting_columns_preserved(result)
    expected = [
        (None, "own", 1, 0),
        (3, long_text, 0, 0),
        (4, "end", 0, 1),
        (5, "again\n", 19_999, 0),
    ]
    expected += [(2, "menu\n\n", 1, 0)] * 2
    assert to_multiset(
        (row.doc_id, row.text, row.n_exact_lines, row.n_near_lines) for row in result
    ) == to_multiset(expected)
