"""Token counting by batch encoding, returning only the lengths.

Texts are split at *safe boundaries*, which no token can span, so the fragment counts sum to the count of the full
text. Each task encodes each distinct fragment once, in batches of roughly equal byte size. This keeps batches small
even for a very long text or a run of long texts, and token IDs never leave the task.
"""

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kinfold.llm.arrays import (
    lengths_to_offsets,
    code_points,
    iter_slices_by_size,
    iter_text_chunks,
)
from kinfold.llm.columns import sanitize_text

TokenizerModel = Tokenizer | SentencePieceProcessor

# A task clears its fragment cache once the estimated size exceeds this limit.
_MEMO_BYTES = 128 << 20
_CACHE_ENTRY_BYTES = 100


class Boundary(NamedTuple):
    """A split point between a character matching the regex class ``before`` and one matching ``after``."""

    before: str
    after: str

    def may_lie_in(self, vocab_text: str) -> bool:
        """Return whether a token may span this boundary. U+FFFD represents part of any non-ASCII character."""
        return bool(
            re.search(
                "".join(side if side.isascii() else f"(?:{side}|�)" for side in self),
                vocab_text,
            )
        )


# Any character except whitespace, control characters, and the SentencePiece space marker.
_NON_WHITESPACE_PATTERN = r"[^\s\x00-\x20▁]"

# Candidate boundaries: word to space; word to line break or tab; letter to digit or punctuation; digit to
# punctuation; and kana or ideograph to CJK punctuation, since those scripts are written without spaces.
BOUNDARIES = (
    Boundary(_NON_WHITESPACE_PATTERN, " "),
    Boundary(_NON_WHITESPACE_PATTERN, r"[\n\r\t]"),
    Boundary("[A-Za-z]", "[0-9,.;:!?]"),
    Boundary("[0-9]", "[,.;:!?]"),
    Boundary("[ぁ-ゖァ-ヺ一-龥]", "[、。，！？]"),
)

# Texts covering every boundary type, next to uppercase letters, accents, symbols and runs of whitespace.
_PROBE_TEXTS = [
    f"{left}{separator}{right}"
    for left in ("the", " Tokenizing", "it's 42", "(naïve)", "漢字")
    for separator in (
        " ",
        "   ",
        "\n",
        "\r\n\n",
        " \t",
        "7",
        ",",
        ". ",
        "?!",
        "。",
        "，",
    )
    for right in ("", "word", "Unbelievably", "1999", "かな", "́'ll")
]


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer together with the ``boundaries`` at which its input can be safely split.

    Attributes:
        model: a tokenizer from the tokenizers or sentencepiece library.
        boundaries: the boundaries at which texts are split.
        lead: dummy prefix for non-initial fragments, used if the tokenizer treats the start of a text specially.
        batch_bytes: approximate number of bytes encoded per batch.
    """

    model: TokenizerModel = field(repr=False)
    boundaries: Sequence[Boundary] = ()
    lead: str = ""
    batch_bytes: int = 1 << 15

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "TokenCounter":
        """Load a SentencePiece ``.model`` or a tokenizers ``.json`` file. ``folder`` defaults to ``TOKENIZER_DIR``.

        A boundary is safe if no token, including special tokens, spans it, and splitting there preserves the token
        count of every probe text. Any truncation or padding configured in the file is disabled.
        """
        model = _load(Path(folder or os.environ["TOKENIZER_DIR"], name))
        vocab_text = "\0".join(_get_token_strings(model))
        candidates = [
            boundary for boundary in BOUNDARIES if not boundary.may_lie_in(vocab_text)
        ]
        probes = pa.array(_PROBE_TEXTS)
        expected = _lengths(model, _PROBE_TEXTS)

        def build_counter(prefix: str) -> TokenCounter:
            compatible = [
                b
                for b in candidates
                if not (prefix and Boundary(prefix, b.after).may_lie_in(vocab_text))
            ]
            safe = [
                b
                for b in compatible
                if _CachingTokenCounter(cls(model, [b], prefix)).count(probes).tolist()
                == expected
            ]
            return cls(model, safe, prefix)

        return max(
            build_counter(""),
            build_counter("a"),
            key=lambda counter: len(counter.boundaries),
        )

    def count(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_tokens``, the number of tokens in the full text, excluding BOS and EOS tokens.

        Special-token strings in a text are counted as the tokenizer library counts them. Null text is treated as
        empty and has zero tokens. Texts may be of any length, but a span with no safe boundary is encoded in one
        piece. Rows are counted independently, so duplicate rows get equal counts and no shuffle is needed. An existing
        ``n_tokens`` column is replaced, other columns are preserved, and empty input is supported.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.model)
        settings = self.boundaries, self.lead, self.batch_bytes

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Each task has one core, but the library would otherwise start a thread per core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            counter = _CachingTokenCounter(
                TokenCounter(broadcast_model.value, *settings)
            )
            for texts in iter_text_chunks(batches):
                yield pa.array(counter.count(texts))

        return docs.withColumn("n_tokens", count_tokens(sanitize_text(text)))


class _CachingTokenCounter:
    """Counts tokens within a single task, caching the count of each fragment."""

    def __init__(self, counter: TokenCounter):
        self._counter = counter
        self._splitter = _BoundarySplitter(counter.boundaries)
        (self._lead_tokens,) = _lengths(counter.model, [counter.lead])
        self._known: dict[str, int] = {}
        self._held_bytes = 0

    def count(self, texts: pa.Array) -> np.ndarray:
        fragments, offsets = self._splitter.split(texts)
        is_continuation = ~np.isin(np.arange(len(fragments)), offsets)
        if self._counter.lead:
            fragments = pc.binary_join_element_wise(
                pc.if_else(is_continuation, self._counter.lead, ""), fragments, ""
            )
        encoded = fragments.dictionary_encode()
        lengths = self._recall(encoded.dictionary.to_numpy(zero_copy_only=False))[
            encoded.indices.to_numpy()
        ]
        return np.diff(
            lengths_to_offsets(lengths - is_continuation * self._lead_tokens)[offsets]
        )

    def _recall(self, fragments: Sequence[str]) -> np.ndarray:
        if self._held_bytes > _MEMO_BYTES:
            self._known, self._held_bytes = {}, 0
        uncached = [fragment for fragment in fragments if fragment not in self._known]
        sizes = pc.binary_length(pa.array(uncached, pa.string())).to_numpy()
        for batch in iter_slices_by_size(sizes, self._counter.batch_bytes):
            self._known.update(
                zip(uncached[batch], _lengths(self._counter.model, uncached[batch]))
            )
        self._held_bytes += int(sizes.sum()) + len(uncached) * _CACHE_ENTRY_BYTES
        return np.fromiter(
            map(self._known.__getitem__, fragments), np.int64, len(fragments)
        )


class _BoundarySplitter:
    """Finds all boundaries in one pass, using a lookup table for each side with one bit per boundary type."""

    def __init__(self, boundaries: Sequence[Boundary]):
        # Code points beyond the Basic Multilingual Plane (BMP) are clipped to its last character.
        bmp_chars = "".join(map(chr, range(1 << 16)))
        self._sides = np.zeros(
            (2, len(bmp_chars)), np.min_scalar_type(1 << len(boundaries))
        )
        for bit, boundary in enumerate(boundaries):
            for table, char_class in zip(self._sides, boundary):
                for match in re.finditer(f"{char_class}+", bmp_chars):
                    table[match.start() : match.end()] |= 1 << bit

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of fragments and the per-text offsets into it."""
        joined = "".join(texts.to_pylist())
        codes = code_points(joined)
        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        before, after = (table.take(codes, mode="clip") for table in self._sides)
        is_split = np.zeros(len(utf8_bytes) + 1, bool)
        is_char_start = utf8_bytes[1:] & 0xC0 != 0x80
        is_split[1:-1][is_char_start] = before[:-1] & after[1:]
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        fragments = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(utf8_bytes)
        )
        return fragments, np.searchsorted(splits, text_starts)


def _load(path: Path) -> TokenizerModel:
    if path.suffix == ".model":
        return SentencePieceProcessor(model_proto=path.read_bytes())
    tokenizer = Tokenizer.from_buffer(path.read_bytes())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_token_strings(model: TokenizerModel) -> list[str]:
    """Return the decoded text of each token in the vocabulary."""
    if isinstance(model, Tokenizer):
        return [
            model.decode([token_id], skip_special_tokens=False)
            for token_id in range(model.get_vocab_size())
        ]
    return [
        model.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(len(model))
        if not model.is_byte(token_id)
    ]


def _lengths(model: TokenizerModel, texts: list[str]) -> list[int]:
    if isinstance(model, Tokenizer):
        return list(map(len, model.encode_batch_fast(texts, add_special_tokens=False)))
    return list(map(len, model.encode(texts, num_threads=1)))
