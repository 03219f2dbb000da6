"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import hashlib

import corpus_pipeline
from kinfold.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    POLISH_TEXT,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset, run_parallel_subtests

# A synthetic footer and a near-duplicate with one typo.
FOOTER = "Subscribe to the weekly letter of the club."
MISTYPED = "Subscribe to the weakly letter of the club."


def test_each_stage_produces_expected_output(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    texts = [
        "too short",
        f"{first}\n{FOOTER}",
        f"{second}\n{MISTYPED}",
        f"{first}\n{FOOTER}",
        f"{second} with a few more words",
        "buy the best now " * 50,
        third,
    ]
    docs, outputs = documents(spark, texts), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs.append({row.doc_id: row for row in docs.collect()})
    assert [sorted(rows) for rows in outputs] == [
        [1, 2, 3, 4, 6],
        [1, 2, 4, 6],
        [1, 2, 6],
        [1, 2, 6],
        [1, 2, 6],
    ]
    assert (outputs[1][2].text, outputs[1][2].n_chars) == (second, len(second))
    assert (
        outputs[-1][1].decoded_sha256 == hashlib.sha256(texts[1].encode()).hexdigest()
    )


def test_drops_near_duplicate_fragments_and_texts_too_short_after_dedup(spark):
    lines = [generate_text(60, seed) for seed in range(12)]
    edited_lines = [
        f"{line} indeed so" if i % 4 else line for i, line in enumerate(lines)
    ]
    distinct_text = "\n".join(generate_text(60, seed) for seed in range(20, 31))
    short_text = generate_text(45, 40)
    texts = [
        "\n".join(lines),
        "\n".join(edited_lines),
        f"{distinct_text}\n{lines[0]}",
        f"{short_text}\n{lines[1]}",
        POLISH_TEXT,
    ]
    docs = documents(spark, texts, langs=[*["en"] * 4, "pl"])
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = materialize(stage(spark, docs, ""))
    assert to_multiset(docs.select("doc_id", "text")) == to_multiset(
        [(0, texts[0]), (2, distinct_text), (4, POLISH_TEXT)]
    )


def test_each_stage_handles_edge_cases_ties_and_empty_input(spark, subtests):
    long_text = generate_text(30_000)
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS))
    rows = [
        *edge_case_rows,
        (9, long_text),
        (9, long_text),
        (None, "tie"),
        (8, "tie"),
        (7, "TIE"),
    ]
    docs = documents(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        *[[None] * len(rows)] * 2,
    )
    expected = {
        "quality_rules": [(9, long_text)] * 2,
        "line_dedup": [
            *edge_case_rows,
            (9, long_text),
            (9, long_text),
            (8, "tie"),
            (7, "TIE"),
        ],
        "ngram_jaccard_join": [*edge_case_rows, (9, long_text), (7, "TIE")],
        "source_mixing": rows[3:],
        "byte_bpe": [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in rows
        ],
    }

    def check_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        result = stage(
            spark, with_conflicting_columns(docs, "kept", "epoch", "n_tokens"), ""
        )
        assert to_multiset(
            result.select("doc_id", "decoded_sha256" if name == "byte_bpe" else "text")
        ) == to_multiset(expected[name])
        assert stage(spark, documents(spark, []), "").collect() == []

    run_parallel_subtests(subtests, check_stage, expected)


def test_pipeline_filters_and_encodes_corpus_end_to_end(spark, small_data):
    encoded = corpus_pipeline.run(spark, small_data).collect()
    texts = load_texts(small_data)
    assert len(texts) / 3 < len({row.doc_id for row in encoded}) < len(texts)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)
