"""NumPy and Arrow helpers for the work inside tasks.

Many lists are kept as one flat array and its *bounds*: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times larger than their text, so Arrow batches are taken in pieces.
CHUNK_BYTES = 1 << 20

# 2**64 divided by the golden ratio: an odd multiplier that spreads numbers evenly over the high bits.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """The bounds of lists of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def code_points(text: str) -> np.ndarray:
    """A text as one number per character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of anything but ASCII white space in non-null texts, and the bounds that divide them into texts."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = split.flatten()
    # White space at either end of a text splits off an empty word.
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(split.value_lengths().to_numpy())
        ],
    )


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices, each no larger than ``limit`` without its last item."""
    return (
        slice(start, end)
        for start, end in pairwise(
            get_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """The same non-null texts, each whole, in arrays of about ``limit`` bytes."""
    for texts in batches:
        for piece in iter_slices_by_size(pc.binary_length(texts).to_numpy(), limit):
            yield texts[piece]


def iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``PIECE_BYTES`` of non-null ``text``."""
    for rows in batches:
        for piece in iter_slices_by_size(
            pc.binary_length(rows["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield rows[piece]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by a number, so that the rows of one number are never divided."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(get_run_offsets(batch[key].to_numpy())[-2])
        if last_group or (held and held[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held)
