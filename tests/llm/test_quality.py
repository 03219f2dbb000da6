"""Tests that quality counts match a pure Python reference and each rule rejects the intended documents."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from kinfold.llm import jobs
from kinfold.llm.quality import QualityRule, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    POLISH_TEXT,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_for_edge_case_duplicate_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a a a",
        "a a a a",
        "x y z 1 x y z\n<b>\n \n \n<b>",
        generate_text(100_000),
        "la " * 100_000,
    ]
    rows = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts), "kept", "N_WORDS")
    ).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert to_multiset(
        [row[name] for name in COUNT_COLUMNS] for row in rows
    ) == to_multiset(expected)
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_each_rule_rejects_matching_low_quality_text(spark):
    lines = [generate_text(12, seed) for seed in range(8)]
    cases = {
        "": generate_text(50),
        "too_short": generate_text(49),
        "word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in generate_text(60).split()
        ),
        "symbols": generate_text(60).replace(" the ", " the |#| "),
        "few_stop_words": generate_text(60, function_words="zzz yyy xxx"),
        "repeated_words": f"{generate_text(30)} {generate_text(30)}",
        "repeated_lines": generate_text(60)
        + "".join(f"\n{word}" for word in "aabbccacbaaccbb"),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = (
        apply_quality_rules(documents(spark, list(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.broken_rules), row.kept) for row in rows] == [
        (name, not name) for name in cases
    ]


def test_stop_word_rule_is_per_language_and_skips_unsupported_languages(spark):
    docs = documents(spark, [POLISH_TEXT] * 4, langs=["pl", "en", "cs", None])
    rows = apply_quality_rules(docs).orderBy("doc_id").collect()
    assert [(row.n_stop_words, row.kept) for row in rows] == [
        (17, True),
        (1, False),
        (None, True),
        (None, True),
    ]
    assert apply_quality_rules(docs.drop("lang")).first().kept


def test_custom_rules_compile_to_plan_without_python_udf_or_shuffle(spark, capsys):
    result_df = apply_quality_rules(
        documents(spark, ["# a", "# #", None]),
        [QualityRule("marks", "n_symbols", "n_words", highest=0.5)],
    )
    result_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
    ]


def test_job_matches_reference_counts_and_quality_labels(spark, medium_data):
    rows = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, medium_data).collect()
    }
    for doc_id, text in load_texts(medium_data).items():
        n_words, *_, n_repeat_words = counts = reference_counts(text)
        assert rows[doc_id][1:7] == (
            *counts,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    is_correct = [
        row.kept == bool(quality)
        for row, quality in labelled_rows
        if not row.base_failed
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_job_matches_reference_sql(spark, medium_data, tmp_path):
    list_texts = [
        "\n".join(template.format(generate_text(12, seed)) for seed in range(8))
        for template in (" • {}", "{}…\r")
    ]
    texts = [
        *load_texts(medium_data).values(),
        *EDGE_CASE_TEXTS,
        *list_texts,
        "a a a a",
    ]
    langs = [
        ("en", "de", "fr", "es", "pl", "cs", None)[i % 7] for i in range(len(texts))
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts, "lang": langs})
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_matches_sql(jobs.quality_verdicts, spark, str(tmp_path))
