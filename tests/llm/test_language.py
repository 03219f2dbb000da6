"""Language identification is accurate on held-out text, and its spans follow the best path."""

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.llm import jobs, language
from kinfold.llm.language import LanguageClassifier, LanguageModel, viterbi_decode
from kinfold.llm.letters import Alphabet, Letters
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

# Syllables and function words of three invented languages, the last in another script.
LANGUAGE_VOCABULARIES = {
    "aa": ("an er in on re th ti st", "the of and"),
    "bb": ("sch ung ei ke it ü ber ge", "der und die"),
    "cc": ("ни ко ла ве ст ра", "и на по"),
}


def speak(lang, n_words, seed=0):
    return generate_text(n_words, seed, *LANGUAGE_VOCABULARIES[lang])


TRAINING_TEXTS = {
    lang: [speak(lang, 300, seed) for seed in range(1, 5)]
    for lang in LANGUAGE_VOCABULARIES
}
ALPHABET = Alphabet()


def get_cell_indices(text):
    return np.concatenate(list(Letters([text], ALPHABET).cells())).tolist()


def plain_verdict(text, penalty=24 * 256):
    """Naive Bayes word by word, and the Viterbi recurrence with a whole path for every language."""
    counts = {
        lang: Counter(get_cell_indices(" ".join(texts)))
        for lang, texts in TRAINING_TEXTS.items()
    }
    scale = {
        lang: 2 * max(seen.total() for seen in counts.values()) / counts[lang].total()
        for lang in counts
    }
    words = list(re.finditer("([a-zü]{1,64})|[а-я]{1,64}", text))
    written_in = [["aa", "bb"] if word[1] else ["cc"] for word in words]
    possible = sorted(set(sum(written_in, [])))
    scores = []
    for word, candidates in zip(words, written_in):
        cells, floor = get_cell_indices(word[0]), -512 * len(word[0])
        sums = {
            lang: sum(
                round(64 * math.log1p(counts[lang][c] * scale[lang])) for c in cells
            )
            for lang in candidates
        }
        shortfalls = {
            lang: max(total - max(sums.values()), floor) for lang, total in sums.items()
        }
        scores.append({lang: shortfalls.get(lang, 2 * floor) for lang in possible})
    paths = dict.fromkeys(possible, (0, []))
    for score in scores:
        lead, leading = max(paths.values(), key=lambda path: path[0])
        switched = lead - penalty, leading
        entering = {
            lang: path if path[0] >= switched[0] else switched
            for lang, path in paths.items()
        }
        paths = {
            lang: (total + score[lang], [*path, lang])
            for lang, (total, path) in entering.items()
        }
    _, labels = max(paths.values(), key=lambda path: path[0])
    winner = max(labels, key=labels.count)
    lags = [
        sum(s[lang] - s[winner] for s, label in zip(scores, labels) if label == winner)
        for lang in possible
    ]
    cuts = [
        0,
        *(at for at in range(1, len(words)) if labels[at] != labels[at - 1]),
        len(words),
    ]
    spans = [
        (labels[first], words[first].start(), words[after - 1].end())
        for first, after in pairwise(cuts)
    ]
    return (
        winner,
        pytest.approx(
            labels.count(winner) / len(words) / sum(math.exp(lag / 256) for lag in lags)
        ),
        spans,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    rows += [(None, "aa"), ("123", "digits"), (speak("aa", 50), None)]
    return LanguageModel.fit(
        documents(spark, [text for text, _ in rows], langs=[lang for _, lang in rows])
    )


@pytest.mark.parametrize(
    "states, steps, penalty",
    [(1, 5, 3), (3, 1, 3), (2, 40, 0), (4, 300, 12), (3, 2500, 25)],
)
def test_the_path_scores_as_high_as_the_stepwise_recurrence(states, steps, penalty):
    scores = np.random.default_rng(steps).integers(-9, 1, (states, steps))
    best = np.zeros(states, int)
    for column in scores.T:
        best = np.maximum(best, best.max() - penalty) + column
    path = viterbi_decode(np.array_split(scores, 2, axis=1), penalty)
    assert (path[0][1], path[-1][2]) == (0, steps)
    assert all(
        before[2] == after[1] and before[0] != after[0]
        for before, after in pairwise(path)
    )
    assert (
        sum(scores[state, start:end].sum() for state, start, end in path)
        - penalty * (len(path) - 1)
        == best.max()
    )


def test_spans_follow_the_switches_but_not_a_single_loan_word(spark, model):
    parts = [
        speak("bb", 21),
        f"{speak('aa', 30)} der {speak('aa', 31)}",
        speak("cc", 18),
    ]
    texts = ["😀 " + ". ".join(parts), speak("bb", 60_000).upper()]
    mixed, long = model.identify(documents(spark, texts)).orderBy("doc_id").collect()
    spans = [
        (span.lang, mixed.text[span.start : span.end]) for span in mixed.lang_spans
    ]
    assert spans == list(zip(["bb", "aa", "cc"], parts))
    assert (mixed.lang_pred, mixed.score) == ("aa", pytest.approx(62 / 101))
    assert (long.lang_pred, long.score, long.lang_spans) == (
        "bb",
        1.0,
        [("bb", 0, len(long.text))],
    )


def test_scripts_narrow_the_candidates_and_texts_without_letters_are_undetermined(
    spark, model
):
    assert model.languages == ("aa", "bb", "cc")
    texts = [None, "", "12 ½ -- 😀", "щ", "щ", "漢字"]
    rows = (
        model.identify(with_conflicting_columns(documents(spark, texts), "score"))
        .orderBy("doc_id")
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0.0)] * 3 + [
        ("cc", 1.0)
    ] * 2
    assert rows[5].lang_pred in model.languages and rows[5].score < 0.9


@pytest.mark.parametrize("window", [128, 10_000])
def test_verdicts_equal_the_plain_ones_in_windows_of_any_width(model, window):
    chance = random.Random(0)
    labeller = LanguageClassifier(model, ALPHABET, 24)
    labeller.window = window
    parts = [
        speak(chance.choice(list(LANGUAGE_VOCABULARIES)), chance.randint(1, 25), seed)
        for seed in range(60)
    ]
    parts += ["ber" * 70, "1234 " * 60 + "in", "erник"]
    texts = [
        ", ".join(chance.sample(parts, chance.randint(1, 6))) for _ in range(60)
    ] + ["er", "ge st"]
    assert list(labeller.verdicts(texts)) == list(map(plain_verdict, texts))


def test_ties_go_to_the_language_used_first_and_then_to_the_first_by_name(spark, model):
    halves = [speak("cc", 20), speak("aa", 20)]
    rows = (
        model.identify(documents(spark, [" ".join(halves), " ".join(halves[::-1])]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("cc", 0.5), ("aa", 0.5)]
    twins = LanguageModel.fit(documents(spark, [halves[1]] * 2, langs=["zz", "mm"]))
    assert next(LanguageClassifier(twins, ALPHABET, 24).verdicts([halves[1]]))[:2] == (
        "mm",
        0.5,
    )


def test_hundreds_of_languages_and_a_very_long_text_take_little_memory(spark):
    def tongue(number, n_words, seed):
        chance = random.Random(number)
        syllables = " ".join(
            "".join(chance.sample("abcdefghijklmnopqrstuvwxyz", 2)) for _ in range(12)
        )
        return generate_text(n_words, seed, syllables, syllables)

    names = [f"l{number:03d}" for number in range(300)]
    model = LanguageModel.fit(
        documents(spark, [tongue(number, 400, 0) for number in range(300)], langs=names)
    )
    rows = model.identify(
        documents(spark, [tongue(number, 30, 1) for number in range(300)])
    ).orderBy("doc_id")
    assert [row.lang_pred for row in rows.collect()] == names

    text = f"{tongue(7, 20_000, 2)} {tongue(8, 40_000, 2)}"
    tracemalloc.start()
    ((winner, _, spans),) = LanguageClassifier(model, ALPHABET, 24).verdicts([text])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (winner, [span[0] for span in spans]) == ("l008", ["l007", "l008"])
    # Scores for all its letters and languages at once would take a gigabyte.
    assert peak < 50 << 20


def test_counts_do_not_depend_on_windows_or_on_how_many_a_task_holds():
    def counted():
        batch = pa.record_batch(
            {
                "text": [" ".join(texts) for texts in TRAINING_TEXTS.values()],
                "lang": list(TRAINING_TEXTS),
            }
        )
        parts = pa.Table.from_batches(
            language._count_features(ALPHABET, [batch, batch])
        )
        totals = parts.group_by(["lang", "feature"]).aggregate([("count", "sum")])
        return to_multiset(row.values() for row in totals.to_pylist())

    at_once = counted()
    with mock.patch.multiple(language, _WINDOW_CHARS=500, _HELD_COUNTS=2000):
        assert counted() == at_once


def test_an_empty_table_gives_a_model_that_knows_nothing(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.identify(documents(spark, [])).isEmpty()
    assert model.identify(documents(spark, ["some words"])).first().lang_pred == "und"


def test_held_out_documents_are_labelled_well_and_their_labels_are_not_used(
    spark, medium_data, tmp_path
):
    predicted = jobs.predicted_languages(spark, medium_data).collect()
    table = pq.read_table(f"{medium_data}/documents.parquet")
    truth = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out = {row.doc_id: row.lang_pred for row in predicted if row.held_out}
    assert np.mean([truth[number] == lang for number, lang in held_out.items()]) > 0.97

    falsified = [
        ["xx" if number in held_out else lang for number, lang in truth.items()]
    ]
    pq.write_table(
        table.drop_columns("lang").append_column("lang", falsified),
        tmp_path / "documents.parquet",
    )
    assert to_multiset(jobs.predicted_languages(spark, str(tmp_path))) == to_multiset(
        predicted
    )
