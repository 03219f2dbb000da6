"""Re-Pair grammar compression (Larsson and Moffat, 2000): builds binary rules for id sequences within a single task."""

from dataclasses import dataclass

import numpy as np

from kinfold.llm.arrays import concat_ranges, get_run_offsets


@dataclass(frozen=True)
class DerivationNodes:
    """Internal nodes of the derivation trees.

    Each node is one application of a ``rule``, spanning the ids from ``start`` to ``end`` and split at ``middle``.
    """

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def build_re_pair_grammar(ids: np.ndarray, offsets: np.ndarray) -> DerivationNodes:
    """Replace the most frequent symbol pair across all sequences with a new symbol until no pair repeats.

    A pair that outranks every overlapping pair keeps its count until it is replaced, so each pass replaces all such
    pairs at once. The remainder of each sequence, its start rule, is then reduced to a balanced binary tree.
    """
    symbols = ids.astype(np.int64)
    starts = np.arange(len(ids) + 1)
    is_boundary = np.isin(starts, offsets)
    rng = np.random.default_rng(0)
    nodes = [np.empty((4, 0), np.int64)]
    next_rule = int(symbols.max(initial=0)) + 1
    has_repeated_pairs = True
    while len(positions := np.flatnonzero(~is_boundary[starts[1:-1]])):
        pair_ids = np.unique(
            symbols[positions] * next_rule + symbols[positions + 1], return_inverse=True
        )[1]
        if has_repeated_pairs:
            selected = _select_dominant_pairs(positions, pair_ids, rng)
            has_repeated_pairs = selected.any()
        if not has_repeated_pairs:
            selected = _select_alternate_items(np.diff(positions) == 1)
        positions, (unique_pairs, rule_indices) = positions[selected], np.unique(
            pair_ids[selected], return_inverse=True
        )
        symbols[positions] = next_rule + rule_indices
        next_rule += len(unique_pairs)
        nodes.append(
            np.stack(
                [
                    symbols[positions],
                    starts[positions],
                    starts[positions + 1],
                    starts[positions + 2],
                ]
            )
        )
        symbols = np.delete(symbols, positions + 1)
        starts = np.delete(starts, positions + 1)
    return DerivationNodes(*np.concatenate(nodes, axis=1))


def _select_dominant_pairs(
    positions: np.ndarray, pair_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of the pairs that repeat and outrank their neighbours at every occurrence. ``rng`` breaks ties."""
    overlaps = np.diff(positions) == 1
    # In "a a a", the two pairs overlap and only one can be replaced.
    is_countable = _select_alternate_items(overlaps & (np.diff(pair_ids) == 0))
    counts = np.bincount(pair_ids[is_countable])
    priority_diffs = (
        np.diff((counts * len(counts) + rng.permutation(len(counts)))[pair_ids])
        * overlaps
    )
    is_dominant = counts > 1
    is_dominant[pair_ids[:-1][priority_diffs > 0]] = False
    is_dominant[pair_ids[1:][priority_diffs < 0]] = False
    return is_dominant[pair_ids] & is_countable


def _select_alternate_items(continues_run: np.ndarray) -> np.ndarray:
    """Return a mask of the even-indexed items in each run. ``continues_run`` has a flag for every item but the first."""
    run_offsets = get_run_offsets(np.cumsum(np.append(False, ~continues_run)))
    return concat_ranges(0, np.diff(run_offsets)) % 2 == 0
