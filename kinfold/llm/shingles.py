"""Task-local operations on word shingle sets: hashing, ordering by frequency, and Jaccard similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinfold.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

# Number of fixed hash ranges that the suffix filter splits each set into.
_NUM_PIVOTS = 32


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, stored as a flat array of 64-bit ``hashes`` with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's sorted, distinct shingle hashes, ignoring ASCII case.

        A text with fewer than ``shingle_size`` words forms a single shingle.
        """
        word_hashes, word_offsets = _hash_words(texts)
        word_counts = np.diff(word_offsets)
        weights = np.full(shingle_size, GOLDEN_RATIO).cumprod()
        window_hashes = word_hashes * weights[0]
        for shift in range(1, shingle_size):
            window_hashes[:-shift] += word_hashes[shift:] * weights[shift]
        for text_index in np.flatnonzero(
            (word_counts > 0) & (word_counts < shingle_size)
        ):
            start, end = word_offsets[text_index : text_index + 2]
            window_hashes[start] = word_hashes[start:end] @ weights[: end - start]

        lengths = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        hashes = window_hashes[concat_ranges(word_offsets[:-1], lengths)]
        offsets = lengths_to_offsets(lengths)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][lengths > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``other``."""
        pairs = zip(
            *(np.split(sets.hashes, sets.bounds[1:-1]) for sets in (self, other))
        )
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    def cells(self, count: int) -> np.ndarray:
        """Return each shingle's bucket index in a hash table with ``count`` buckets."""
        return ((self.hashes >> 32) * count >> 32).view(np.int64)

    def rare_first(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the indices that sort the shingles within each set by ascending frequency and then by hash."""
        order = np.empty(len(frequencies), np.int64)
        for start, end in pairwise(self.bounds.tolist()):
            order[start:end] = frequencies[start:end].argsort(kind="stable")
        return order + np.repeat(self.bounds[:-1], self.sizes)

    def prefix_lengths(self, threshold: Fraction) -> np.ndarray:
        """Return each set's prefix length, such that any set meeting ``threshold`` shares a shingle in the prefix."""
        return np.minimum(
            self.sizes * (1 - threshold).numerator // (1 - threshold).denominator + 1,
            self.sizes,
        )


class ComparisonHistory:
    """Tracks pairs already compared: sets that shared a group (``meeting``) in which either was ``indexed``."""

    def __init__(self, memberships: pa.ListArray):
        entries = memberships.flatten()
        owner = get_parent_indices(
            lengths_to_offsets(memberships.value_lengths().to_numpy())
        )
        _, bit = np.unique(entries.field("meeting").to_numpy(), return_inverse=True)
        is_indexed = entries.field("indexed").to_numpy(zero_copy_only=False)
        self._seated = _build_bitsets(
            len(memberships), owner, bit, np.ones_like(is_indexed)
        )
        self._indexed = _build_bitsets(len(memberships), owner, bit, is_indexed)

    def strangers(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that have not yet been compared with ``probe``."""
        compared = (
            self._seated[candidates] & self._indexed[probe]
            | self._indexed[candidates] & self._seated[probe]
        )
        return candidates[~compared.any(axis=1)]


def find_spanning_edges(
    sets: ShingleSets,
    sides: np.ndarray,
    threshold: Fraction,
    history: ComparisonHistory | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similarity graph, skipping pairs that were already compared.

    Sets on side -1 are compared with those on side 1, and sets on side 0 with each other.
    """
    comparator = _BitsetComparator(sets, threshold)
    probes, targets = sorted(
        (np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)), key=len
    )
    component = np.arange(len(sides))
    for probe in probes:
        candidates = targets[
            (component[targets] != component[probe])
            & ((sides[targets] != sides[probe]) | (targets > probe))
        ]
        matches = comparator.similar(
            probe, history.strangers(probe, candidates) if history else candidates
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, matched_components)] = component[probe]
            yield from ((probe, match) for match in matches[first_indices])


class _BitsetComparator:
    """Compares sets as bitsets, with one bit for each shingle that occurs in at least two sets.

    Prefixes are ordered by shingle frequency within these sets, since prefix filtering works with any common order.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._threshold = threshold
        self._sizes = sets.sizes
        count = len(self._sizes)
        owner = get_parent_indices(sets.bounds)
        prefix_lengths = sets.prefix_lengths(threshold)
        _, shingle_ids, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        bit = np.cumsum(doc_freqs > 1)[shingle_ids]
        bucket = sets.cells(_NUM_PIVOTS)
        in_prefix = np.empty(len(shingle_ids), bool)
        in_prefix[sets.rare_first(doc_freqs.astype(np.uint16)[shingle_ids])] = (
            concat_ranges(-prefix_lengths, self._sizes) < 0
        )
        to_bitsets = partial(_build_bitsets, count, owner, bit)

        def count_per_bucket(chosen: np.ndarray) -> np.ndarray:
            return np.bincount(
                owner[chosen] * _NUM_PIVOTS + bucket[chosen],
                minlength=count * _NUM_PIVOTS,
            ).reshape(count, -1)

        self._bits = to_bitsets(is_shared)
        self._prefix_bits = to_bitsets(is_shared & in_prefix)
        self._suffix_sizes = self._sizes - prefix_lengths
        self._suffix_parts = count_per_bucket(~in_prefix)
        self._parts = self._suffix_parts + count_per_bucket(in_prefix)

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``probe`` meets the threshold.

        The length, positional and suffix filters bound the overlap increasingly tightly before it is computed exactly.
        Any shared shingle that is not in both prefixes lies in the suffix of the set whose prefix ends first.
        """
        length_bound = np.minimum(self._sizes[probe], self._sizes[candidates])
        candidates = candidates[self._suffices(length_bound, probe, candidates)]

        prefix_overlap = _count_shared_bits(self._prefix_bits, probe, candidates)
        positional_bound = prefix_overlap + np.maximum(
            self._suffix_sizes[probe], self._suffix_sizes[candidates]
        )
        passed = (prefix_overlap > 0) & self._suffices(
            positional_bound, probe, candidates
        )
        candidates = candidates[passed]
        prefix_overlap = prefix_overlap[passed]

        probe_bound = np.minimum(
            self._suffix_parts[probe], self._parts[candidates]
        ).sum(axis=1)
        candidate_bound = np.minimum(
            self._suffix_parts[candidates], self._parts[probe]
        ).sum(axis=1)
        candidates = candidates[
            self._suffices(
                prefix_overlap + np.maximum(probe_bound, candidate_bound),
                probe,
                candidates,
            )
        ]

        return candidates[
            self._suffices(
                _count_shared_bits(self._bits, probe, candidates), probe, candidates
            )
        ]

    def _suffices(
        self, overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = self._sizes[probe] + self._sizes[candidates] - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )


def _build_bitsets(
    count: int, owner: np.ndarray, bit: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    bitsets = np.zeros((count, bit.max(initial=0) // 64 + 1), np.int64)
    np.add.at(
        bitsets.ravel(),
        owner[chosen] * bitsets.shape[1] + bit[chosen] // 64,
        1 << bit[chosen] % 64,
    )
    return bitsets.view(np.uint64)


def _count_shared_bits(
    bitsets: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
        axis=1, dtype=np.int64
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the per-text offsets. Each distinct word is hashed once."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    hashes = vocab_hashes[encoded.indices.to_numpy()]
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = hashes != np.uint64(xxhash.xxh3_64_intdigest(b""))
    return (
        hashes[is_word],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(words.value_lengths().to_numpy())
        ],
    )
