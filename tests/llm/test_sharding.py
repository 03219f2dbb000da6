"""Test that sharding is balanced, deterministic by key, and moves rows only to new shards."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kinfold.llm import jobs
from kinfold.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        expected_slots
    )


@given(st.integers(0, 2**64 - 1), st.integers(1, 100_000))
def test_vectorized_jump_hash_matches_reference_implementation(key, num_shards):
    state, shard, next_shard = key, -1, 0
    while next_shard < num_shards:
        shard = next_shard
        state = (state * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((state >> 33) + 1)))
    assert jump_hash(np.array([key], np.uint64), num_shards)[0] == shard


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    sharded_df = assign_shards(spark.range(20_000), 8, key="id")
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert all(
        2300 < size < 2700 for size in Counter(row.shard for row in rows).values()
    )
    assert to_multiset(
        assign_shards(spark.range(20_000).repartition(3), 8, key="id")
    ) == to_multiset(rows)
    moved_counts = Counter(
        row.new_shard
        for row in find_rows_to_reshard(sharded_df, 10, key="id").collect()
    )
    assert moved_counts.keys() == {8, 9} and 3700 < moved_counts.total() < 4300


def test_null_and_duplicate_keys_are_colocated_and_all_rows_are_written(
    spark, tmp_path
):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(100_000)] * 2,
        [None, None, 1, 1, 2, 3, 4] * 2,
    )
    sharded_df = assign_shards(with_conflicting_columns(docs_df, "shard"), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_conflicting_columns_preserved(rows)
    assert_contiguous_slots(rows)
    assert to_multiset(row[:5] for row in rows) == to_multiset(docs_df)
    assert len({(row.doc_id, row.shard) for row in rows}) == 5
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_document_shards_job_computes_size_and_shard_for_every_document(
    spark, medium_data
):
    rows = jobs.document_shards(spark, medium_data).collect()
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in load_texts(medium_data).items()
    }
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload), "key")
        for doc_id, payload in encoded_texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_contiguous_slots(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
