"""Byte-level BPE tokenizer backed by a SentencePiece model serialized directly from a rank file.

Each byte maps to a letter, each token becomes a piece scored by its negative rank, and normalization is disabled.
SentencePiece merges the highest-scoring pair first, so it produces the same merges as tiktoken.

Pre-tokenization follows the Unicode version of the ``regex`` package. If tiktoken's is older, the two may split text
differently next to a letter or digit added since. Decoding recovers the original text either way.
"""

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_slices_by_size,
    iter_text_chunks,
)
from kinfold.llm.columns import sanitize_text, with_struct_fields

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. They are masked so pre-tokenization follows that version, like tiktoken.
_NEW_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_UNICODE_CLASS = "".join(
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _NEW_UNICODE_RANGES.split()
)
# Check one wide range first so that most characters skip the many narrow ranges.
_NEW_UNICODE_PATTERN = re.compile(
    f"[{_NEW_UNICODE_CLASS[0]}-{_NEW_UNICODE_CLASS[-1]}](?<=[{_NEW_UNICODE_CLASS}])"
)

# Byte b maps to U+0100 + b. These are all letters, so SentencePiece treats none as whitespace or a control character.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {0x100 + byte: byte for byte in range(256)}

# Enum values from the SentencePiece model format: three piece types and the model type.
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3
_BPE_MODEL_TYPE = 2

# Each task clears its cache of encoded pre-tokens once it reaches roughly this size.
_MEMO_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 150


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer made of a serialized SentencePiece ``model``, whose ids are the ranks, and a split ``pattern``.

    Each row is encoded independently and in full, so duplicate rows give identical results. Null text is treated as
    empty and produces no ids. There are no special tokens: their strings are encoded as ordinary text. Output columns
    overwrite existing columns of the same name; other columns and empty DataFrames pass through.
    """

    model: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        return cls(serialise_model(ranks), pattern)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize each text into a ``token_ids`` column."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Encoder(self).encode, iter_text_chunks(batches))

        return docs.withColumn("token_ids", encode(sanitize_text(text_col)))

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Decode token ids into a binary ``decoded`` column; null if the list is null or has a null or unknown id."""

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(self)
            for id_lists in batches:
                for chunk_slice in iter_slices_by_size(
                    id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
                ):
                    yield decoder.decode(id_lists[chunk_slice])

        return df.withColumn("decoded", decode(token_ids_col))

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids`` and their ``decoded`` bytes, using one Python worker per task instead of two."""

        @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(self)
            for id_lists in map(_Encoder(self).encode, iter_text_chunks(batches)):
                yield pa.StructArray.from_arrays(
                    [id_lists, decoder.decode(id_lists)], ["token_ids", "decoded"]
                )

        return with_struct_fields(docs, encode_and_decode(sanitize_text(text_col)))


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece BPE model where piece ``i`` is the token of rank ``i``. Gaps get placeholders."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for each of the 256 bytes."
        )
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    vocab_size = max(tokens_by_rank) + 1

    def encode_piece(chars: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, chars.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    pieces = b"".join(
        (
            encode_piece(_bytes_to_chars(tokens_by_rank[rank]), -float(rank), _NORMAL)
            if rank in tokens_by_rank
            else encode_piece(f"<{rank}>", 0.0, _CONTROL)
        )
        for rank in range(vocab_size)
    )
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL_TYPE)
    # Fields 3 to 5 disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        pieces
        + encode_piece("<unk>", 0.0, _UNKNOWN)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


class _Encoder(dict):
    """Caches the ids of each pre-token as packed 32-bit integers, computing them on a cache miss."""

    def __init__(self, tokenizer: ByteBpe):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.model
        )
        self._unknown = self._processor.unk_id()
        self._pattern = regex.compile(tokenizer.pattern)
        self._held_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            b"".join(map(self.__getitem__, self._split(text)))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _split(self, text: str) -> list[str]:
        masked_text, num_masked = _NEW_UNICODE_PATTERN.subn("\ufffd", text)
        if num_masked:
            return [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked_text)
            ]
        return self._pattern.findall(text, concurrent=False)

    def __missing__(self, pre_token: str) -> bytes:
        if self._held_bytes > _MEMO_BYTES:
            self.clear()
            self._held_bytes = 0
        chars = _bytes_to_chars(pre_token.encode())
        # A pre-token that is in the vocabulary encodes to a single id, even if no merge sequence produces it.
        piece_id = self._processor.piece_to_id(chars)
        ids = self._processor.encode(chars) if piece_id == self._unknown else [piece_id]
        self[pre_token] = packed = struct.pack(f"{len(ids)}i", *ids)
        self._held_bytes += _CACHE_ENTRY_BYTES + len(chars) + len(packed)
        return packed


class _Decoder:
    """Maps token ids to pieces, and the pieces' characters back to bytes."""

    def __init__(self, tokenizer: ByteBpe):
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        tokens = [
            (
                None
                if piece[0] == "<"
                else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets,
            self._tokens.take(pc.if_else(is_in_range, ids, None)),
            mask=id_lists.is_null(),
        )
        return pc.binary_join(tokens, b"")


def _bytes_to_chars(raw: bytes) -> str:
    return codecs.charmap_decode(raw, "strict", _BYTE_TO_CHAR)[0]


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
