"""Language identification for texts that may change language midway.

Every word is scored by naive Bayes over its letter n-grams, among the languages that are written in its script.
The Viterbi path through those scores, with a penalty for each switch, cuts the text into labelled spans.

The model is sparse: it holds only the n-grams that each language has shown. Texts are scored in windows that narrow
as the languages grow in number, and the path is carried from one window to the next.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_row_chunks,
    iter_slices_by_size,
    iter_text_chunks,
)
from kinfold.llm.columns import sanitize_text, with_struct_fields
from kinfold.llm.letters import (
    NUM_HASH_BUCKETS,
    MAX_WORD_LENGTH,
    NUM_NGRAM_ORDERS,
    NUM_SCRIPTS,
    Alphabet,
    Letters,
)

UNDETERMINED = "und"

# A language is written in the scripts that hold this share of its letters.
_MIN_SCRIPT_SHARE = 0.02

# Scores are whole numbers. A letter ends an n-gram of every order, which together count as one observation.
_SCORE_UNITS_PER_NAT = 64 * NUM_NGRAM_ORDERS
# The most that one letter can speak against a language, so that no code or name outweighs a sentence.
_LETTER_EVIDENCE = 2 * _SCORE_UNITS_PER_NAT

# A window has at most so many characters, and at most so many characters times languages.
_WINDOW_CHARS = 1 << 17
_WINDOW_SCORES = 1 << 20

# What is counted per language: the cells of hashed n-grams, and after them the scripts.
_NUM_FEATURES = NUM_HASH_BUCKETS + NUM_SCRIPTS
# A task passes its counts on when it holds this many.
_HELD_COUNTS = 1 << 21

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, lang_spans: array<struct<lang: string, start: long, end: long>>>"
_ARROW_SPAN_TYPE = pa.struct(
    {"lang": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_ARROW_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "lang_spans": pa.list_(_ARROW_SPAN_TYPE),
    }
)


class _ScoredWords(NamedTuple):
    """Where some words of a text begin and end, and their ``scores[language, word]``."""

    begins: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The ``languages``, which of them are ``candidates`` for each script, and their n-grams.

    Cell ``c`` of hashed n-grams has the entries from ``bounds[c]`` to ``bounds[c + 1]``. Each is one of its
    ``speakers``, with the weight by which the cell favours that language over one that never showed it.
    """

    languages: tuple[str, ...]
    candidates: np.ndarray = field(repr=False)
    bounds: np.ndarray = field(repr=False)
    speakers: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", lang: str = "lang"
    ) -> "LanguageModel":
        """Count the n-grams and scripts of all whole texts that have a language, of which there may be any number.

        Repeated rows count again. A language is learned if its texts have a letter, so an empty table gives a model
        without languages. However much text a language has, it takes less than a megabyte.
        """
        labelled = docs.select(
            sanitize_text(text).alias("text"), F.col(lang).cast("string").alias("lang")
        ).dropna()
        counted = labelled.mapInArrow(
            partial(_count_features, Alphabet()), "lang string, feature int, count long"
        )
        table = (
            counted.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
            .sort_by("lang")
        )
        coded = table["lang"].combine_chunks().dictionary_encode()
        speakers = coded.indices.to_numpy()
        features = table["feature"].to_numpy()
        counts = table["count"].to_numpy()

        is_script = features >= NUM_HASH_BUCKETS
        letters = np.zeros((NUM_SCRIPTS, len(coded.dictionary)))
        letters[features[is_script] - NUM_HASH_BUCKETS, speakers[is_script]] = counts[
            is_script
        ]
        totals = letters.sum(axis=0)
        written = letters >= totals * _MIN_SCRIPT_SHARE
        # A script that no language is known to use rules none out.
        candidates = written | ~written.any(axis=1, keepdims=True)

        # An unseen n-gram has the chance of half an occurrence in the language with the most text.
        weights = (
            np.log1p(2 * counts * (totals.max(initial=1) / totals)[speakers])
            * (_SCORE_UNITS_PER_NAT / NUM_NGRAM_ORDERS)
        ).round()
        grams = np.argsort(features, kind="stable")[: np.count_nonzero(~is_script)]
        bounds = lengths_to_offsets(
            np.bincount(features[grams], minlength=NUM_HASH_BUCKETS)
        )
        languages = tuple(coded.dictionary.to_pylist())
        return cls(
            languages,
            candidates,
            bounds,
            speakers[grams],
            weights[grams].astype(np.int16),
        )

    def identify(
        self, docs: DataFrame, text: str = "text", switch_penalty: float = 24.0
    ) -> DataFrame:
        """Add ``lang_spans``, in code points with the end exclusive, ``lang_pred`` and its ``score`` from 0 to 1.

        A switch of language must gain ``switch_penalty`` nats. Of languages that score alike, the first by name is
        taken. The prediction is the language whose spans hold the most words, and of several the one that the text
        uses first. The score is that share of the words, times the chance that they are in that language. A text
        that is null or has no letter, like any text under a model without languages, is ``und`` with score 0 and no
        spans. Rows are labelled alone and whole, however long, so repeated rows get equal results. The new columns
        replace any of the same name; other columns, and empty tables, pass through.
        """
        shared = docs.sparkSession.sparkContext.broadcast(vars(self))
        alphabet = Alphabet()

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labeller = LanguageClassifier(
                LanguageModel(**shared.value), alphabet, switch_penalty
            )
            for texts in iter_text_chunks(batches):
                yield pa.array(
                    labeller.verdicts(texts.to_pylist()), _ARROW_PREDICTION_TYPE
                )

        return with_struct_fields(docs, label(sanitize_text(text)))

    def word_scores(self, letters: Letters) -> np.ndarray:
        """How far each language falls short of the best candidate for each word, as ``scores[language, word]``."""
        firsts = letters.word_bounds[:-1]
        floor = -np.diff(letters.word_bounds) * _LETTER_EVIDENCE
        allowed = self.candidates.T[:, letters.scripts[firsts]]
        scored = np.flatnonzero(allowed.any(axis=1))
        summed = np.zeros(allowed.shape, np.int64)
        evidence = self._evidence(list(letters.cells()), scored)
        summed[scored] = np.add.reduceat(
            evidence.T.astype(np.int32, "C"), firsts, axis=1, dtype=np.int32
        )
        return np.where(
            allowed,
            np.maximum(summed - summed.max(axis=0, where=allowed, initial=0), floor),
            2 * floor,
        )

    def _evidence(self, cells: list[np.ndarray], scored: np.ndarray) -> np.ndarray:
        """Each letter's weights for some languages. Only the cells that the letters use are unpacked."""
        is_used = np.zeros(NUM_HASH_BUCKETS, bool)
        for of_order in cells:
            is_used[of_order] = True
        lengths = np.diff(self.bounds)[is_used]
        entries = concat_ranges(self.bounds[:-1][is_used], lengths)
        table = np.zeros((len(lengths), len(self.languages)), np.int16)
        table[
            get_parent_indices(lengths_to_offsets(lengths)), self.speakers[entries]
        ] = self.weights[entries]
        table, rows = table.take(scored, axis=1), np.cumsum(is_used) - 1
        return sum(table.take(rows.take(of_order), axis=0) for of_order in cells)


class LanguageClassifier:
    """Labels texts within a task. Beside one window's scores, it holds a few numbers per word."""

    def __init__(self, model: LanguageModel, alphabet: Alphabet, switch_penalty: float):
        self._model = model
        self._alphabet = alphabet
        self._penalty = round(switch_penalty * _SCORE_UNITS_PER_NAT)
        self.window = max(
            min(_WINDOW_SCORES // (len(model.languages) or 1), _WINDOW_CHARS),
            2 * MAX_WORD_LENGTH,
        )

    def verdicts(self, texts: list[str]) -> Iterator[tuple]:
        """The language, score and spans of each text. Short texts share a window, and long ones take several."""
        short = self._short_verdicts(
            [text for text in texts if len(text) <= self.window]
        )
        return (
            next(short) if len(text) <= self.window else self._long_verdict(text)
            for text in texts
        )

    def _short_verdicts(self, texts: list[str]) -> Iterator[tuple]:
        for some in iter_slices_by_size([len(text) + 1 for text in texts], self.window):
            letters = Letters(texts[some], self._alphabet)
            (begins, ends), scores = letters.word_spans(), self._model.word_scores(
                letters
            )
            for offset, (start, end) in zip(
                letters.text_offsets, pairwise(letters.text_bounds.tolist())
            ):
                possible = self._possible(
                    letters.scripts[letters.word_bounds[start:end]]
                )
                words = _ScoredWords(
                    begins[start:end] - offset,
                    ends[start:end] - offset,
                    scores[possible, start:end],
                )
                yield self._verdict(possible, [words].copy)

    def _long_verdict(self, text: str) -> tuple:
        def windows() -> Iterator[_ScoredWords]:
            for offset, letters in Letters.in_windows(
                text, self._alphabet, self.window
            ):
                yield _ScoredWords(
                    *(letters.word_spans() + offset),
                    self._model.word_scores(letters)[possible]
                )

        possible = self._possible(Letters(["".join(set(text))], self._alphabet).scripts)
        return self._verdict(possible, windows)

    def _possible(self, scripts: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            self._model.candidates[np.bincount(scripts, minlength=NUM_SCRIPTS) > 0].any(
                axis=0
            )
        )

    def _verdict(
        self, possible: np.ndarray, windows: Callable[[], Iterable[_ScoredWords]]
    ) -> tuple:
        """One pass over a text's windows finds the path, and a second how sure its main language is."""
        if not len(possible):
            return UNDETERMINED, 0.0, []
        path = viterbi_decode((words.scores for words in windows()), self._penalty)
        states, firsts, afters = np.array(path).T
        held = np.bincount(states, afters - firsts)
        winner = states[held[states].argmax()]

        is_won = np.repeat(states == winner, afters - firsts)
        totals = 0
        places = []
        done = 0
        for words in windows():
            totals = totals + words.scores @ is_won[done : done + len(words.begins)]
            places.append([words.begins, words.ends])
            done += len(words.begins)
        begins, ends = np.concatenate(places, axis=1)
        names = [
            self._model.languages[number] for number in possible[[winner, *states]]
        ]
        score = (
            held[winner]
            / done
            / np.exp((totals - totals[winner]) / _SCORE_UNITS_PER_NAT).sum()
        )
        return names[0], score, list(zip(names[1:], begins[firsts], ends[afters - 1]))


def viterbi_decode(
    windows: Iterable[np.ndarray], penalty: int, stride: int = 1024
) -> list[tuple[int, int, int]]:
    """The Viterbi path through windows of whole-number ``scores[state, step]``, as stretches (state, start, end).

    Every switch comes from the leading state, so each step need only remember its leader and where that was entered.
    """
    carried, entered, done, trail = 0, 0, 0, []
    for scores in (
        window[:, at : at + stride]
        for window in windows
        for at in range(0, window.shape[1], stride)
    ):
        best = _compute_viterbi_scores(carried, scores, penalty)
        steps = np.arange(scores.shape[1])
        floor = best.max(axis=0) - penalty
        leaders = best.argmax(axis=0)
        entries = np.empty((len(scores), len(steps) + 1), np.int64)
        entries[:, :1], entries[:, 1:] = entered, (best < floor) * (done + steps + 1)
        np.maximum.accumulate(entries, axis=1, out=entries)
        trail.append([leaders, entries[leaders, steps]])
        carried = np.maximum(best[:, -1:], floor[-1])
        entered = entries[:, -1:]
        done = done + len(steps)

    (leaders, starts), path = np.concatenate(trail, axis=1), []
    while done:
        path.append((int(leaders[done - 1]), int(starts[done - 1]), done))
        done = path[-1][1]
    return path[::-1]


def _compute_viterbi_scores(
    carried: np.ndarray | int, scores: np.ndarray, penalty: int
) -> np.ndarray:
    """The recurrence for many steps at once: each pass of running maxima allows one more switch, until none helps."""
    running = scores.cumsum(axis=1)
    best = carried + running
    leading, before = best.max(axis=0), None
    while before is None or (leading > before).any():
        switched = (
            np.maximum.accumulate(leading - penalty - running, axis=1)[:, :-1]
            + running[:, 1:]
        )
        np.maximum(best[:, 1:], switched, out=best[:, 1:])
        leading, before = best.max(axis=0), leading
    return best


def _count_features(
    alphabet: Alphabet, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partial counts per language and feature. A task holds only those that it has seen."""
    numbers, held = defaultdict(count().__next__), [np.empty((2, 0), np.int64)]

    def added_up() -> np.ndarray:
        keys, counts = np.concatenate(held, axis=1)
        keys, places = np.unique(keys, return_inverse=True)
        return np.stack([keys, np.bincount(places, counts).astype(np.int64)])

    def as_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        names = pa.array(numbers, pa.string()).take(keys // _NUM_FEATURES)
        return pa.record_batch(
            {
                "lang": names,
                "feature": (keys % _NUM_FEATURES).astype(np.int32),
                "count": counts,
            }
        )

    for langs, letters in _iter_labelled_letters(batches, alphabet):
        tables = np.array([numbers[lang] for lang in langs]) * _NUM_FEATURES
        table = np.repeat(tables, np.diff(letters.word_bounds[letters.text_bounds]))
        keys = np.concatenate(
            [
                table + NUM_HASH_BUCKETS + letters.scripts,
                *(table + cell for cell in letters.cells()),
            ]
        )
        held.append(np.stack(np.unique(keys, return_counts=True)))
        if sum(part.shape[1] for part in held) > _HELD_COUNTS:
            held = [added_up()]
            if held[0].shape[1] > _HELD_COUNTS // 2:
                yield as_rows(*held[0])
                held = [held[0][:, :0].copy()]
    yield as_rows(*added_up())


def _iter_labelled_letters(
    batches: Iterable[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[tuple[list[str], Letters]]:
    for rows in iter_row_chunks(batches):
        labelled = list(zip(rows["lang"].to_pylist(), rows["text"].to_pylist()))
        short = [row for row in labelled if len(row[1]) <= _WINDOW_CHARS]
        for some in iter_slices_by_size(
            [len(text) + 1 for _, text in short], 4 * _WINDOW_CHARS
        ):
            langs, texts = zip(*short[some])
            yield langs, Letters(texts, alphabet)
        for lang, text in (row for row in labelled if len(row[1]) > _WINDOW_CHARS):
            yield from (
                ([lang], letters)
                for _, letters in Letters.in_windows(text, alphabet, _WINDOW_CHARS)
            )
