"""Test that bottom-k sketches merge exactly, with exact estimates for small sets and close ones for large sets."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from kinfold.llm import jobs
from kinfold.llm.fingerprints import BottomKSketcher, sketch_from_hex, sketch_to_hex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    spark_xxhash64,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset

SKETCHES = BottomKSketcher()


def make_shingle_range_text(start, end):
    """Build a text containing the shingles numbered from ``start`` (inclusive) to ``end`` (exclusive)."""
    return " ".join(f"w{i}" for i in range(start, end + SKETCHES.shingle_words - 1))


def reference_sketch(text):
    word_hashes = [
        struct.pack("<q", spark_xxhash64(word.encode()))
        for word in tokenize(text.lower())
    ]
    return sorted(
        {
            spark_xxhash64(*word_hashes[i : i + 5])
            for i in range(max(len(word_hashes) - 4, bool(word_hashes)))
        }
    )[: SKETCHES.k]


def reference_resemblance(left, right):
    union = sorted({*left, *right})[: SKETCHES.k]
    return len({*union} & {*left} & {*right}) / len(union) if union else 1.0


@pytest.mark.parametrize(("unit", "tolerance"), [(20, 1e-9), (20_000, 0.25)])
def test_estimates_cardinality_and_similarity_of_overlapping_texts(
    spark, unit, tolerance
):
    texts_df = spark.createDataFrame(
        [
            (
                make_shingle_range_text(0, 2 * unit),
                make_shingle_range_text(unit, 4 * unit),
            )
        ],
        "a string, b string",
    )
    a, b = F.col("a"), F.col("b")
    estimates_df = texts_df.select(
        *(SKETCHES.sketch(name).alias(name) for name in "ab")
    ).select(
        SKETCHES.distinct_count(a),
        SKETCHES.distinct_count(SKETCHES.merge(a, b)),
        SKETCHES.resemblance(a, b),
        SKETCHES.containment(a, b),
        SKETCHES.containment(b, a),
    )
    counts, similarities = (
        estimates_df.first()[column_slice]
        for column_slice in (slice(2), slice(2, None))
    )
    assert counts == pytest.approx((2 * unit, 4 * unit), rel=tolerance)
    assert similarities == pytest.approx((1 / 4, 1 / 2, 1 / 3), abs=tolerance / 2)


@pytest.mark.parametrize("sketches", [SKETCHES, BottomKSketcher(k=2048)])
def test_merged_partial_sketches_equal_full_text_sketch(spark, sketches):
    texts = [
        *(make_shingle_range_text(start, start + 500) for start in range(0, 3000, 500)),
        make_shingle_range_text(0, 3000),
        None,
    ]
    sketches_df = sketches.fingerprint(
        documents(spark, texts, sources=["parts"] * 6 + [None, "empty"])
    )
    merged = dict(sketches.merge_by(sketches_df, ["source"]).collect())
    assert (
        merged["parts"]
        == merged[None]
        == sketches_df.filter("doc_id = 6").first().sketch
    )
    assert (len(merged[None]), merged["empty"]) == (sketches.k, [])


def test_fingerprint_handles_edge_case_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a  B", "la " * 100_000, make_shingle_range_text(0, 999)]
    sketches_df = SKETCHES.fingerprint(
        with_conflicting_columns(documents(spark, texts * 2), "sketch")
    ).withColumns(
        {
            "back": sketch_from_hex(sketch_to_hex("sketch")),
            "self": SKETCHES.resemblance(F.col("sketch"), F.col("sketch")),
        }
    )
    rows = sketches_df.orderBy("doc_id").collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.n_shingles for row in rows[:8]] == [0, 0, 0, 1, 2, 1, 1, 1]
    assert rows[5].sketch == rows[6].sketch
    assert all(
        row.sketch == row.back == rows[row.doc_id % len(texts)].sketch and row.self == 1
        for row in rows
    )
    assert SKETCHES.fingerprint(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 400])
def test_sketches_and_similarities_match_reference_with_null_and_duplicate_ids(
    spark, count
):
    rows = [
        (5, generate_text(30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, generate_text(70))] * 3,
        *[(None, generate_text(9))] * 2,
    ]
    rows += [
        ([None, 8, i * 3][i % 3], make_shingle_range_text(i, i + 200))
        for i in range(-20, 200)
    ]
    sorted_rows = sorted(
        rows[:count],
        key=lambda row: (
            row[0] is None,
            row[0],
            spark_xxhash64((row[1] or "").encode()),
        ),
    )
    texts = [text or "" for _, text in sorted_rows]
    expected = []
    for (doc_id, _), text, next_text in zip(sorted_rows, texts, texts[1:] + texts[:1]):
        edited_text = text[:600] + next_text[:90]
        original_sketch, edited_sketch = reference_sketch(text), reference_sketch(
            edited_text
        )
        hex_sketches = (
            "".join(struct.pack(">q", value).hex() for value in sketch)
            for sketch in (original_sketch, edited_sketch)
        )
        similarities = reference_resemblance(
            original_sketch, edited_sketch
        ), reference_resemblance(original_sketch, reference_sketch(next_text))
        expected.append(
            (
                doc_id,
                len(text),
                hashlib.sha256(edited_text.encode()).hexdigest(),
                *hex_sketches,
                *similarities,
            )
        )

    docs_df = documents(
        spark,
        [text for _, text in rows[:count]],
        [doc_id for doc_id, _ in rows[:count]],
    )
    result_df = jobs.evaluate_fingerprint_robustness(
        docs_df,
        lambda text_col, next_text_col: F.concat(
            text_col.substr(1, 600), next_text_col.substr(1, 90)
        ),
    )
    assert to_multiset(row[:7] for row in result_df.collect()) == to_multiset(expected)


def test_compare_with_next_spreads_skewed_id_across_partitions_and_preserves_columns(
    spark,
):
    docs_df = with_conflicting_columns(
        documents(spark, list(map(str, range(2000))), [None] * 2000)
    )
    rows = (
        SKETCHES.compare_with_next(docs_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    assert sorted(row.next_text for row in rows) == sorted(row.text for row in rows)
    assert max(to_multiset([row.task] for row in rows).values()) < 800
