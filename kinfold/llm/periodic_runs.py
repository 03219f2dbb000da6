"""Detect periodic runs: spans that repeat the same word sequence, as in spam and looping model output.

Word ids are compressed with Re-Pair. Every run crosses the boundary between the children of the lowest derivation
tree node that contains it. Boundary-crossing runs are therefore computed once per rule, within that rule's expansion,
and offset to every occurrence of the rule. Overlapping partial runs are then merged into maximal runs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    iter_slices_by_size,
    split_words,
    iter_text_chunks,
)
from kinfold.llm.columns import sanitize_text, with_struct_fields
from kinfold.llm.grammar import DerivationNodes, build_re_pair_grammar

# Number of candidate periods evaluated per batch, which bounds the size of intermediate arrays.
_TRIAL_BATCH_SIZE = 1 << 19

_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class Runs(NamedTuple):
    """Half-open intervals in which ids ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(values[indexer] for values in self))


def find_runs(docs: DataFrame, min_words: int = 12, text: str = "text") -> DataFrame:
    """Add each text's ``runs``, sorted by start and period, and ``collapsed``, the text with each run reduced to one period.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and a minimal
    ``period``, all measured in words. It spans at least ``min_words`` and two periods, and cannot be extended in
    either direction. Runs may overlap and nest. ``collapsed`` drops every word that follows the first period within
    a run and joins the rest with single spaces. A null text is treated as empty: it has no runs and collapses to ''.
    Texts of any length are processed in full, using up to about 400 bytes per word. Rows are processed independently,
    so duplicate rows get the same result and no shuffle is needed. The new columns overwrite existing columns of the
    same name; other columns and empty DataFrames pass through.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield _compute_run_results(texts, min_words)

    return with_struct_fields(docs, find_runs_udf(sanitize_text(text)))


def find_maximal_runs(ids: np.ndarray, offsets: np.ndarray, min_length: int) -> Runs:
    """Return the maximal runs of each id sequence as positions in the flattened array, sorted by start and period."""
    positions, span_offsets = _find_repetitive_spans(ids, offsets, min_length)
    ids = ids[positions]
    nodes = build_re_pair_grammar(ids, span_offsets)
    runs = _merged(
        _expand_rule_runs(
            nodes, *_find_crossing_runs(nodes, _CommonExtensionIndex(ids), min_length)
        )
    )
    runs = runs.take(np.lexsort((runs.period, runs.start)))
    return Runs(positions[runs.start], positions[runs.end - 1] + 1, runs.period)


def _compute_run_results(texts: pa.Array, min_words: int) -> pa.StructArray:
    words, word_offsets = split_words(texts)
    runs = find_maximal_runs(
        words.dictionary_encode().indices.to_numpy(), word_offsets, min_words
    )
    run_offsets = np.searchsorted(runs.start, word_offsets)
    fields = [
        runs.start - word_offsets[get_parent_indices(run_offsets)],
        runs.end - runs.start,
        runs.period,
    ]
    run_lists = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )

    start_counts, end_counts = (
        np.bincount(endpoints, minlength=len(words) + 1)
        for endpoints in (runs.start + runs.period, runs.end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[word_offsets], words.filter(keep_mask)
        ),
        " ",
    )
    return pa.StructArray.from_arrays([run_lists, collapsed], ["runs", "collapsed"])


def _find_repetitive_spans(
    ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that the grammar must cover and the offsets that divide them into spans.

    An id that is in neither a repeated bigram of its sequence nor a bigram of equal ids would remain a terminal of
    the start rule and cannot be in a run. Sequences are split at such ids, and spans shorter than ``min_length`` are
    dropped.
    """
    sequence_ids = get_parent_indices(offsets)
    vocab_size = int(ids.max(initial=0)) + 1
    bigrams = (sequence_ids[1:] * vocab_size + ids[:-1]) * vocab_size + ids[1:]
    _, bigram_ids, counts = np.unique(bigrams, return_inverse=True, return_counts=True)
    is_repetitive = ((counts[bigram_ids] > 1) | (np.diff(ids) == 0)) & (
        np.diff(sequence_ids) == 0
    )
    is_covered = (np.append(is_repetitive, False) | np.append(False, is_repetitive))[
        : len(ids)
    ]
    span_offsets = get_run_offsets(sequence_ids * 2 + is_covered)
    starts = span_offsets[:-1]
    lengths = np.diff(span_offsets)
    is_candidate = is_covered[starts] & (lengths >= min_length)
    return concat_ranges(
        starts[is_candidate], lengths[is_candidate]
    ), lengths_to_offsets(lengths[is_candidate])


class _CommonExtensionIndex:
    """Longest common extension (LCE) index, built by prefix doubling with exact ranks for all power-of-two-length blocks."""

    def __init__(self, ids: np.ndarray):
        self._names = [ids]
        while (half := 1 << len(self._names) - 1) < len(ranks := self._names[-1]):
            unique_pairs, next_ranks = np.unique(
                ranks[:-half].astype(np.int64) << 32 | ranks[half:], return_inverse=True
            )
            if len(unique_pairs) == len(next_ranks):
                break
            self._names.append(next_ranks.astype(np.int32))

    def length(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_length: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the number of matching ids starting at both positions (or before them if ``backward``), up to ``max_length``."""
        match_lengths = np.zeros_like(max_length)

        def filter_matching(level: int, queries: np.ndarray) -> np.ndarray:
            queries = queries[
                match_lengths[queries] + (1 << level) <= max_length[queries]
            ]
            shift = (
                -match_lengths[queries] - (1 << level)
                if backward
                else match_lengths[queries]
            )
            return queries[
                self._names[level][left[queries] + shift]
                == self._names[level][right[queries] + shift]
            ]

        # Most queries mismatch within a few ids, so use exponential search: double the block size while it matches, then halve.
        active_by_level = [np.arange(len(max_length))]
        while len(active_by_level[-1]) and len(active_by_level) <= len(self._names):
            active_by_level.append(
                filter_matching(len(active_by_level) - 1, active_by_level[-1])
            )
        for level in reversed(range(len(active_by_level) - 1)):
            match_lengths[filter_matching(level, active_by_level[level + 1])] += (
                1 << level
            )
        return match_lengths


def _find_crossing_runs(
    nodes: DerivationNodes, lce_index: _CommonExtensionIndex, min_length: int
) -> tuple[np.ndarray, Runs]:
    """Return rule ids and the runs crossing each rule's boundary, limited to its expansion and relative to its start.

    Such a run has a full period on one side of the boundary, so it can be found from the forward and backward common
    extensions of the boundary and the position one period away (Main and Lorentz, 1984).
    """
    eligible_nodes = np.flatnonzero(nodes.end - nodes.start >= min_length)
    first_occurrences = eligible_nodes[
        np.unique(nodes.rule[eligible_nodes], return_index=True)[1]
    ]
    results = [np.empty((4, 0), np.int64)]
    for batch_slice in iter_slices_by_size(
        (nodes.end - nodes.start)[first_occurrences], _TRIAL_BATCH_SIZE
    ):
        start, middle, end = (
            values[first_occurrences[batch_slice]]
            for values in (nodes.start, nodes.middle, nodes.end)
        )
        min_positions = np.maximum(start, middle - (end - start) // 2)
        counts = np.minimum(end, middle + (end - start) // 2) - min_positions + 1
        node_ids = np.repeat(first_occurrences[batch_slice], counts)
        positions = concat_ranges(min_positions, counts)
        for i in range(0, len(node_ids), _TRIAL_BATCH_SIZE):
            results.append(
                _evaluate_candidate_periods(
                    nodes,
                    node_ids[i : i + _TRIAL_BATCH_SIZE],
                    positions[i : i + _TRIAL_BATCH_SIZE],
                    lce_index,
                    min_length,
                )
            )
    results = np.concatenate(results, axis=1)
    # An interval is found once for every multiple of its period that fits twice. Keep the smallest, which sorts first.
    results = results[:, np.lexsort(results[::-1])]
    rules, *runs = results[:, np.diff(results[:3], prepend=-1).any(axis=0)]
    return rules, Runs(*runs)


def _evaluate_candidate_periods(
    nodes: DerivationNodes,
    node_ids: np.ndarray,
    positions: np.ndarray,
    lce_index: _CommonExtensionIndex,
    min_length: int,
) -> np.ndarray:
    """Test each position's distance from its node's middle as a period, returning the rule, start, end and period of each run."""
    start = nodes.start[node_ids]
    middle = nodes.middle[node_ids]
    end = nodes.end[node_ids]
    left = np.minimum(middle, positions)
    right = np.maximum(middle, positions)
    run_start = left - lce_index.length(left, right, left - start, backward=True)
    run_end = right + lce_index.length(left, right, end - right)
    period = right - left
    is_run = (
        (period > 0)
        & (run_start < middle)
        & (middle < run_end)
        & (run_end - run_start >= np.maximum(2 * period, min_length))
    )
    return np.stack(
        [
            values[is_run]
            for values in (
                nodes.rule[node_ids],
                run_start - start,
                run_end - start,
                period,
            )
        ]
    )


def _expand_rule_runs(nodes: DerivationNodes, rules: np.ndarray, runs: Runs) -> Runs:
    lower, upper = (
        np.searchsorted(rules, nodes.rule, side) for side in ("left", "right")
    )
    relative_runs = runs.take(concat_ranges(lower, upper - lower))
    offset = np.repeat(nodes.start, upper - lower)
    return Runs(
        relative_runs.start + offset, relative_runs.end + offset, relative_runs.period
    )


def _merged(partial_runs: Runs) -> Runs:
    """Merge partial runs that have the same period and overlap by at least that period."""
    start, end, period = partial_runs.take(
        np.lexsort((partial_runs.start, partial_runs.period))
    )
    # Offset each period into a disjoint range so that a single running maximum works for all periods.
    period_offset = period * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(end + period_offset)
    group_starts = np.flatnonzero(
        start + period_offset + period > np.append(0, running_max_end)[:-1]
    )
    return Runs(
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
        period[group_starts],
    )
