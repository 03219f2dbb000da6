"""Fragment-based token counts match the tokenizer library's counts for the full text."""

import os
import random
from dataclasses import replace
from unittest import mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kinfold.llm import jobs, token_counts
from kinfold.llm.token_counts import BOUNDARIES, TokenCounter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

TEXT_FRAGMENTS = [
    *"aZs.,!'<|>07 \n\t\r\0\x1c\x85\xa0　 ▁́ΣİŻ漢😀",
    *"éàのカ字。、，！\u3099\ufffd\u200b",
    *[
        "  ",
        " ",
        "the",
        "'ll",
        "ing",
        "\r\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
        "ᄀ",
        "ᅡ",
    ],
]


def make_reference_counter(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    counter = TokenCounter.from_file(name)
    reference_count = make_reference_counter(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(40_000),
        "漢" * 30_000,
        " " * 5000,
        "a1" * 20_000,
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(8000)
    ]
    assert counter.boundaries[0] == BOUNDARIES[0]
    counts_df = replace(counter, batch_bytes=500).count(documents(spark, texts))
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        enumerate(map(reference_count, texts))
    )


def test_long_text_is_batched_evenly_and_count_is_unchanged_when_cache_is_full():
    counter = replace(TokenCounter.from_file(TOKENIZER_FILES[0]), batch_bytes=2000)
    text = generate_text(50_000)
    caching_counter = token_counts._CachingTokenCounter(counter)
    with mock.patch.object(
        token_counts, "_lengths", wraps=token_counts._lengths
    ) as lengths_spy:
        (count,) = caching_counter.count(pa.array([text]))
    batch_sizes = [
        len("".join(call.args[1]).encode()) for call in lengths_spy.call_args_list
    ]
    assert len(batch_sizes) > 10 and all(
        1980 < size < 2020 for size in batch_sizes[:-1]
    )
    with mock.patch.object(token_counts, "_MEMO_BYTES", 0):
        assert caching_counter.count(pa.array(["", text])).tolist() == [0, count]


@pytest.mark.parametrize(
    "letters, stop",
    [
        ("的一是不了人我在有他这中のにはを", "。"),
        ("0123456789", ","),
        ("àéèïрсту", " "),
    ],
)
def test_splits_long_cjk_numeric_and_accented_texts(letters, stop):
    rng = random.Random(0)
    caching_counter = token_counts._CachingTokenCounter(
        TokenCounter.from_file(TOKENIZER_FILES[0])
    )
    text = stop.join(
        "".join(rng.choices(letters, k=rng.randint(1, 20))) for _ in range(5000)
    )
    with mock.patch.object(
        token_counts, "_lengths", wraps=token_counts._lengths
    ) as lengths_spy:
        assert caching_counter.count(pa.array([text])).tolist() == [
            make_reference_counter(TOKENIZER_FILES[0])(text)
        ]
    assert (
        max(
            len(fragment)
            for call in lengths_spy.call_args_list
            for fragment in call.args[1]
        )
        == 21
    )


def test_excludes_boundaries_spanned_by_tokens_and_disables_truncation(tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1])
    )
    tokenizer.add_tokens(["New York"])
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "cities.json"))
    counter = TokenCounter.from_file("cities.json", str(tmp_path))
    # Tokens that span parts of two characters also rule out the boundary after an ideograph.
    assert list(counter.boundaries) == list(BOUNDARIES[1:-1])
    assert token_counts._CachingTokenCounter(counter).count(
        pa.array(["New York\nNew York is big"])
    ).tolist() == [5]


def test_preserves_extra_columns_and_duplicates_and_handles_empty_input(spark):
    counter = TokenCounter.from_file(TOKENIZER_FILES[0])
    rows = counter.count(
        with_conflicting_columns(
            documents(spark, ["a cat", "a cat", None], [1, 1, None]), "n_tokens"
        )
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert [(row.doc_id, row.n_tokens) for row in rows] == [(1, 2), (1, 2), (None, 0)]
    assert counter.count(documents(spark, [])).collect() == []


def test_document_tokens_job_covers_every_document(spark, small_data):
    reference_count = make_reference_counter(TOKENIZER_FILES[0])
    texts = load_texts(small_data)
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_count(text),
            reference_count(text) > 2048,
        )
        for doc_id, text in texts.items()
    ]
    result = jobs.document_tokens(spark, small_data)
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert to_multiset(result) == to_multiset(expected)
