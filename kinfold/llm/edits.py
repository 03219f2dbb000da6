"""Near-duplicate line detection using banded bit-parallel edit distance (Hyyrö, 2003).

Each of the ``2 * max_distance + 1`` diagonals in the band gets one bit, which records whether the vertical delta in the
current column is positive or negative. Distance never decreases along a diagonal, so most pairs are rejected within a
few columns.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, pairwise
from os.path import commonprefix
from typing import TypeVar

import numpy as np

from kinfold.llm.arrays import lengths_to_offsets, code_points

Bits = TypeVar("Bits", int, np.ndarray)

# Above this line count, a vectorized prefilter first checks a fixed number of columns after each pair's common prefix.
_BRUTE_FORCE_LINE_THRESHOLD = 12
_PREFILTER_COLUMNS = 16


def find_near_duplicate_lines(lines: Sequence[str], max_distance: int) -> set[int]:
    """Return the indices of lines within ``max_distance`` edits of an earlier line."""
    duplicates = set()
    pairs = (
        combinations(range(len(lines)), 2)
        if len(lines) <= _BRUTE_FORCE_LINE_THRESHOLD
        else _generate_candidate_pairs(lines, max_distance)
    )
    for earlier, later in pairs:
        if later not in duplicates and is_within_edit_distance(
            lines[earlier], lines[later], max_distance
        ):
            duplicates.add(later)
    return duplicates


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_distance``."""
    distance = abs(len(left) - len(right))
    if distance > max_distance:
        return False
    for _ in ("head", "tail"):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left, right), key=len)
    target_bit = 1 << (max_distance + distance)
    pos_deltas = _initial_positive_deltas(max_distance)
    neg_deltas = 0
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        last_column, mask = char_masks.get(char, (column, 0))
        return mask >> (column - last_column)

    for column in range(-max_distance, len(shorter)):
        next_char = longer[column + max_distance : column + max_distance + 1]
        char_masks[next_char] = column, get_match_mask(next_char, column) | (
            1 << 2 * max_distance
        )
        if column >= 0:
            diagonal_zeros, pos_deltas, neg_deltas = _advance_column(
                get_match_mask(shorter[column], column),
                pos_deltas,
                neg_deltas,
                max_distance,
            )
            distance += (diagonal_zeros & target_bit) == 0
            if distance > max_distance:
                return False
    return True


def _initial_positive_deltas(max_distance: int) -> int:
    return ((2 << max_distance) - 1) << max_distance


def _advance_column(
    match_mask: Bits, pos_deltas: Bits, neg_deltas: Bits, max_distance: int
) -> tuple[Bits, Bits, Bits]:
    """Advance one column. Return bitmasks of the zero diagonal deltas and the new positive and negative vertical deltas."""
    band_mask = (2 << 2 * max_distance) - 1
    diagonal_zeros = (
        (((match_mask & pos_deltas) + pos_deltas) ^ pos_deltas)
        | match_mask
        | neg_deltas
    ) & band_mask
    horizontal_pos = neg_deltas | ~(diagonal_zeros | pos_deltas)
    shifted_zeros = diagonal_zeros >> 1
    return (
        diagonal_zeros,
        ((diagonal_zeros & pos_deltas) | ~(shifted_zeros | horizontal_pos)) & band_mask,
        shifted_zeros & horizontal_pos,
    )


def _generate_candidate_pairs(
    lines: Sequence[str], max_distance: int
) -> Iterable[tuple[int, int]]:
    """Return index pairs of lines with similar lengths and character bigrams that also pass the prefilter columns."""
    order = np.array(sorted(range(len(lines)), key=lines.__getitem__))
    padded = [
        lines[index] + "\n" * (_PREFILTER_COLUMNS + max_distance) for index in order
    ]
    codes = code_points("".join(padded))
    lengths = np.fromiter(map(len, padded), np.int64)
    starts = lengths_to_offsets(lengths)[:-1]

    # Each character bigram flips one of 64 parity bits, so a single edit changes at most four bits.
    prev_hashes = np.roll(codes, 1) * np.uint32(0x01000193)
    parities = np.bitwise_xor.reduceat(
        np.uint64(1) << ((prev_hashes + codes) * np.uint32(0x9E3779B1) >> 26), starts
    )
    lower_triangle = np.tri(len(lines), dtype=bool)
    left, right = np.nonzero(
        (np.bitwise_count(np.bitwise_xor.outer(parities, parities)) <= 4 * max_distance)
        & ~lower_triangle
    )

    # In sorted order, the longest common prefix (LCP) of two lines is the minimum LCP of the adjacent pairs between them.
    adjacent_lcps = [
        0,
        *(
            len(commonprefix([lines[first], lines[second]]))
            for first, second in pairwise(order.tolist())
        ),
    ]
    pair_lcps = np.minimum.accumulate(
        np.where(lower_triangle, 2**31 - 1, np.array(adjacent_lcps, np.int32)), axis=1
    )[left, right]
    length_diff = lengths[left] - lengths[right]
    long_starts, short_starts = (
        starts[np.where(length_diff > 0, [left, right], [right, left])] + pair_lcps
    )
    pair_ids = np.arange(len(left))
    distance = np.abs(length_diff)
    target_bit = 1 << (max_distance + distance)
    pos_deltas = np.full_like(pair_ids, _initial_positive_deltas(max_distance))
    neg_deltas = np.zeros_like(pair_ids)
    for column in range(_PREFILTER_COLUMNS):
        chars, band_rows = codes[short_starts + column], range(
            max(column - max_distance, 0), column + max_distance + 1
        )
        match_mask = sum(
            (codes[long_starts + row] == chars) << (row - column + max_distance)
            for row in band_rows
        )
        diagonal_zeros, pos_deltas, neg_deltas = _advance_column(
            match_mask, pos_deltas, neg_deltas, max_distance
        )
        distance += (diagonal_zeros & target_bit) == 0
        state, active = (
            pair_ids,
            long_starts,
            short_starts,
            distance,
            target_bit,
            pos_deltas,
            neg_deltas,
        ), np.flatnonzero(distance <= max_distance)
        (
            pair_ids,
            long_starts,
            short_starts,
            distance,
            target_bit,
            pos_deltas,
            neg_deltas,
        ) = (values[active] for values in state)
    return zip(*np.sort(order[[left[pair_ids], right[pair_ids]]], axis=0).tolist())
