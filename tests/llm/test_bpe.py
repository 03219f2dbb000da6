"""Test that the serialised BPE model produces the same token IDs as tiktoken and decodes losslessly."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from kinfold.llm import bpe, jobs
from kinfold.llm.bpe import SPLIT_PATTERN, ByteBpe, serialise_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_random_and_long_texts_match_tiktoken_and_round_trip(
    spark, expected_ids
):
    rng = random.Random(0)
    fragments = [*"aeinst'ſż漢я😀٣½́_-.! \t\n\r\x00\x1c\x85\xa0 　﻿▁", "  ", "'ll"]
    fragments += ["<|endoftext|>", "<unk>"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    texts += [
        char * count for char in "a0 .\n" for count in (*range(1, 40), 20_001)
    ] + [generate_text(200_000)]
    tokenizer = ByteBpe.from_rank_file(jobs.VOCABULARY_FILE)
    rows = tokenizer.decode(
        tokenizer.encode(with_conflicting_columns(documents(spark, texts), "token_ids"))
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    tokenizer = ByteBpe(
        serialise_model({**{bytes([byte]): byte for byte in range(256)}, b"ab": 257})
    )
    token_id_lists = [[257, 255], [], None, [None], [256], [258], [-1]]
    rows = tokenizer.decode(
        spark.createDataFrame(
            [(ids,) for ids in token_id_lists], "token_ids array<int>"
        )
    ).collect()
    assert [row.decoded for row in rows] == [b"ab\xff", b"", *[None] * 5]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        serialise_model({b"a": 0})


def test_round_trip_job_matches_reference_digests(spark, small_data, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in load_texts(small_data).items()
    ]
    assert to_multiset(jobs.bpe_round_trip(spark, small_data)) == to_multiset(expected)


def test_unicode_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern in (r"\p{L}", r"\p{N}", r"\s"):
        reference_encoding = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        encoded = bpe._Encoder(ByteBpe(serialise_model(ranks), pattern)).encode(
            pa.array([all_chars])
        )
        assert encoded.to_pylist() == [reference_encoding.encode_ordinary(all_chars)]
