"""Decode single-byte legacy charsets in the JVM, producing one character per byte."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.session import temporary_settings

_LATIN_1 = "ISO-8859-1"
# Allows charsets outside Spark's short allowlist. Expressions capture this setting at analysis time.
_JAVA_CHARSETS_CONF = {"spark.sql.legacy.javaCharsets": "true"}


@dataclass(frozen=True)
class Charset:
    """A single-byte charset.

    Attributes:
        codec: the encoding name, recognized by both Java and Python.
        wrapper: an outer code page that the encoded bytes were transcoded to, as if they were ISO-8859-1 text.
        irregular: bytes that Java's decoder rejects or maps incorrectly.
    """

    codec: str
    wrapper: str | None = None
    irregular: bytes = b""

    @property
    def name(self) -> str:
        """The display name used in reports."""
        return f"{self.codec} in {self.wrapper}" if self.wrapper else self.codec

    @property
    def alphabet(self) -> str:
        """The decoded character for each of the 256 byte values, with U+FFFD for unmapped bytes."""
        all_bytes = bytes(range(256))
        if self.wrapper:
            all_bytes = all_bytes.decode(self.wrapper).encode(_LATIN_1)
        return all_bytes.decode(self.codec, errors="replace")


ISO_8859_1 = Charset(_LATIN_1)
ISO_8859_2 = Charset("ISO-8859-2")
WINDOWS_1250 = Charset("Windows-1250", irregular=b"\x81\x83\x88\x90\x98")
# Java decodes the EBCDIC next-line byte as a line feed instead of U+0085.
EBCDIC_8859_2 = Charset("ISO-8859-2", wrapper="IBM037", irregular=b"\x15")

CHARSETS = (ISO_8859_1, ISO_8859_2, WINDOWS_1250, EBCDIC_8859_2)


def bytes_to_latin1(raw_col: Column | str) -> Column:
    """Decode each byte to the code point of the same value, so that string functions can inspect binary data."""
    return F.decode(raw_col, _LATIN_1)


def byte_class_pattern(byte_values: bytes) -> str:
    """Build a regex character class that matches any of the given bytes in :func:`bytes_to_latin1` output."""
    return "[" + "".join(f"\\x{byte:02x}" for byte in byte_values) + "]"


def with_decoded_text(
    df: DataFrame, charset: Charset, output_col: str, raw_col: str = "raw_bytes"
) -> DataFrame:
    """Decode the binary column ``raw_col`` into the string column ``output_col``.

    Java's decoder is two to six times as fast as a per-character ``translate``, so ``translate`` is only a
    fallback for the rare records that contain one of the ``charset.irregular`` bytes.
    """
    unwrapped = (
        F.encode(F.decode(raw_col, charset.wrapper), _LATIN_1)
        if charset.wrapper
        else F.col(raw_col)
    )
    text = F.decode(unwrapped, charset.codec)
    if charset.irregular:
        needs_fallback = reduce(
            operator.or_,
            (F.contains(raw_col, F.lit(bytes([byte]))) for byte in charset.irregular),
        )
        text = F.when(
            needs_fallback, _decode_with_translate(raw_col, charset)
        ).otherwise(text)
    with temporary_settings(df.sparkSession, _JAVA_CHARSETS_CONF):
        return df.withColumn(output_col, text)


def _decode_with_translate(raw_col: str, charset: Charset) -> Column:
    # Skip identity mappings, because translate deletes any character that is mapped to NUL.
    char_map = {
        chr(byte): char
        for byte, char in enumerate(charset.alphabet)
        if char != chr(byte)
    }
    return F.translate(
        bytes_to_latin1(raw_col), "".join(char_map), "".join(char_map.values())
    )
