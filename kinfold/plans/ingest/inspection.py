"""Inspection of raw feeds: decoded text, cell values and charset mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.numbers import MONEY_TYPE, parse_number
from kinfold.operators.frames import select_without_pushdown
from kinfold.sources.charsets import (
    ISO_8859_2,
    WINDOWS_1250,
    byte_class_pattern,
    bytes_to_latin1,
    with_decoded_text,
)
from kinfold.sources.layouts import Layout
from kinfold.sources.records import split_fields

# A cell containing any of these characters is classified as text, even if it looks like a number.
TEXT_CHAR_PATTERN = "[a-zA-Z./-]"

# The Polish letters encoded differently in the shops' charsets, and the UTF-8 lead bytes of all Polish letters.
_DISTINGUISHING_LETTERS = "ĄŚŹąśź"
_UTF8_LEAD_BYTES = b"\xc3\xc4\xc5"
_UTF8 = "UTF-8"


def decoded_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Decode every record to Unicode, keeping each character at its original byte offset."""
    return with_decoded_text(records, layout.charset, "decoded").select(
        "line_id", "decoded"
    )


def trimmed_cells(records: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per field of every non-empty record, with the ``cell`` value as extracted for loading."""
    cells = split_fields(records.filter(F.length("raw_bytes") > 0), layout)
    field_structs = [
        F.struct(F.lit(name).alias("field_name"), F.col(name).alias("cell"))
        for name in layout.columns
    ]
    return cells.select("line_id", F.inline(F.array(*field_structs)))


def classified_cells(records: DataFrame, layout: Layout) -> DataFrame:
    """Classify every cell as 'blank', 'text', 'integer' or 'invalid' based only on its content."""
    cell = F.col("cell")
    is_text = cell.rlike(TEXT_CHAR_PATTERN)
    cells = trimmed_cells(records, layout).withColumn(
        "int_value", F.when(~is_text, parse_number(cell, "bigint"))
    )
    kind = (
        F.when(cell == "", "blank")
        .when(F.isnotnull("int_value"), "integer")
        .when(is_text, "text")
    )
    return cells.select(
        "line_id",
        "field_name",
        kind.otherwise("invalid").alias("kind"),
        "int_value",
        F.when(F.isnull("int_value"), F.upper(cell)).alias("text_value"),
    )


def numeric_cells(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse every non-empty numeric cell as its declared type; ``number`` is null if the cell is malformed."""
    field_structs = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.col(field.name).alias("cell"),
            parse_number(F.col(field.name), field.data_type)
            .cast(MONEY_TYPE)
            .alias("number"),
        )
        for field in layout.fields
        if not field.is_text
    ]
    return (
        split_fields(records, layout)
        .select("line_id", F.inline(F.array(*field_structs)))
        .filter(F.col("cell") != "")
    )


def wrong_charset_lines(records: DataFrame, layout: Layout) -> DataFrame:
    """Return customer lines whose detected charset differs from the feed's, decoded with the detected charset."""
    as_latin1 = bytes_to_latin1("raw_bytes")
    as_utf8 = F.col("raw_bytes").cast("string")

    def count_distinguishing_bytes(codec: str) -> Column:
        return F.regexp_count(
            as_latin1, F.lit(byte_class_pattern(_DISTINGUISHING_LETTERS.encode(codec)))
        )

    iso_score = count_distinguishing_bytes(
        ISO_8859_2.codec
    ) - count_distinguishing_bytes(WINDOWS_1250.codec)
    detected_charset = (
        F.when(
            F.is_valid_utf8(as_utf8)
            & as_latin1.rlike(byte_class_pattern(_UTF8_LEAD_BYTES)),
            _UTF8,
        )
        .when(iso_score > 0, ISO_8859_2.name)
        .when(iso_score < 0, WINDOWS_1250.name)
    )
    with_charset = select_without_pushdown(
        records, "line_id", "raw_bytes", detected_charset.alias("found_charset")
    )
    mismatched_lines = with_charset.filter(
        F.col("found_charset") != layout.charset.name
    )
    other_charset = WINDOWS_1250 if layout.charset == ISO_8859_2 else ISO_8859_2
    repaired = F.when(F.col("found_charset") == _UTF8, as_utf8).otherwise(
        F.col("as_other")
    )
    return with_decoded_text(mismatched_lines, other_charset, "as_other").select(
        "line_id", "found_charset", repaired.alias("repaired")
    )
