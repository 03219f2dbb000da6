"""Tests for text, number and date expressions, using explicit cases and Python reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from kinfold.functions.dates import compact_day, iso_day
from kinfold.functions.identity import IDENTITY_COLUMNS
from kinfold.functions.numbers import PRICE_TYPE, parse_number
from kinfold.functions.text import pad_postcode, split_delimited, squeeze, trim
from kinfold.plans.identity.records import clean_customer_records
from kinfold.session import temporary_settings
from kinfold.sources.charsets import (
    CHARSETS,
    EBCDIC_8859_2,
    ISO_8859_2,
    WINDOWS_1250,
    with_decoded_text,
)
from kinfold.sources.tables import StoredTables
from tests.support import to_multiset


def evaluate(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def reference_split(line, separator):
    fields, position = [], 0
    while position <= len(line):
        if line[position : position + 1] != '"':
            field = line[position:].split(separator)[0]
            position += len(field)
        else:
            field, position = "", position + 1
            while not line.startswith('"', position) or line.startswith('""', position):
                if position == len(line):
                    return None
                field += line[position]
                position += 2 if line[position] == '"' else 1
            position += 1
            if line[position : position + 1] not in ("", separator):
                return None
        fields.append(field)
        position += 1
    return fields


def test_trim_and_squeeze_match_python_for_all_legacy_characters(spark):
    chars = {char for charset in CHARSETS for char in charset.alphabet}
    templates = ["{0}", "{0}a", "a{0}", "a{0}b", "a {0}b", "{0} a{0}{0}b {0} "]
    texts = [template.format(char) for char in chars for template in templates]
    assert evaluate(spark, trim, texts) == {text: text.strip() for text in texts}
    assert evaluate(spark, squeeze, texts) == {
        text: " ".join(text.split()) for text in texts
    }


def test_only_short_numeric_postcodes_are_padded(spark):
    expected = {
        "950": "00950",
        " 950\t": "00950",
        "9500 ": "09500",
        "00950": "00950",
        "123456": "123456",
    }
    expected |= {text: text for text in ("00-950", " 9 5", "", "٣", None)}
    assert evaluate(spark, pad_postcode, expected) == expected


def test_split_delimited_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a"|\\', repeat=length)
    ]
    actual = evaluate(spark, lambda line: split_delimited(line, "|"), lines)
    assert actual == {line: reference_split(line, "|") for line in lines}


def test_split_delimited_handles_long_quoted_fields_and_records(spark):
    line = '"' + 'x"",' * 50_000 + '"' + ",y" * 50_000
    assert (
        evaluate(spark, lambda text: split_delimited(text, ","), [line])[line]
        == ['x",' * 50_000] + ["y"] * 50_000
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {"+5": 5, "-007": -7, "2147483647": 2**31 - 1},
            ["", "2147483648", "1.0", "1 2", "5\n", "\x005", "5L"],
        ),
        (
            "bigint",
            {"0" * 30 + "1": 1, str(-(2**63)): -(2**63)},
            [str(2**63), "1e3", "+", "٣", "5\x7f", "5."],
        ),
        (
            PRICE_TYPE,
            {"12": Decimal(12), "-0.5": Decimal("-0.5")},
            ["1.234", ".5", "5.", "1,5", "1e2", "1" * 17],
        ),
    ],
)
def test_parse_number_enforces_strict_format(spark, data_type, good, bad):
    expected = good | dict.fromkeys(bad)
    assert (
        evaluate(spark, lambda text: parse_number(text, data_type), expected)
        == expected
    )


def test_date_parsers_reject_invalid_and_malformed_dates(spark):
    iso = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    iso |= dict.fromkeys(
        [
            "2023-02-29",
            "2023-1-05",
            "2023-01-05 ",
            "2023-01-5 ",
            "2023-01-5T",
            " 2023-1-05",
        ]
    )
    iso |= dict.fromkeys(
        ["+023-01-05", "0000-01-01", "2023-01-05T00", "14.03.2023", "2023", "", None]
    )
    compact = {"000229": date(2000, 2, 29), "991231": date(2099, 12, 31)}
    compact |= dict.fromkeys(
        [
            "230229",
            "231301",
            "230100",
            "23011",
            "23011 ",
            "23011T",
            "2301011",
            "+30101",
            "",
            None,
        ]
    )
    assert evaluate(spark, iso_day, iso) == iso
    assert evaluate(spark, compact_day, compact) == compact


@pytest.mark.parametrize("charset", CHARSETS, ids=lambda charset: charset.name)
def test_each_byte_decodes_to_one_character_individually_and_in_sequence(
    spark, charset
):
    expected = {bytes([byte]): char for byte, char in enumerate(charset.alphabet)}
    expected |= {b"": "", bytes(range(256)): charset.alphabet}
    raw_df = spark.createDataFrame([(key,) for key in expected], "raw_bytes binary")
    assert {
        bytes(key): text
        for key, text in with_decoded_text(raw_df, charset, "text").collect()
    } == expected
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


@pytest.mark.parametrize(
    ("charset", "raw", "text"),
    [
        (ISO_8859_2, "A3 A1 A6 AC", "ŁĄŚŹ"),
        (WINDOWS_1250, "A3 A5 8C 8F 00 81", "ŁĄŚŹ\x00�"),
        (EBCDIC_8859_2, "B1 AA 6A 5F 00 15 25", "ŁĄŚŹ\x00\x85\n"),
    ],
)
def test_known_bytes_decode_to_expected_characters(spark, charset, raw, text):
    raw_df = spark.createDataFrame([(bytes.fromhex(raw),)], "raw_bytes binary")
    assert with_decoded_text(raw_df, charset, "text").first().text == text


def test_clean_customer_records_is_idempotent(spark, awkward_data):
    cleaned_df = clean_customer_records(StoredTables(spark, awkward_data))
    cleaned_tables = {
        table: cleaned_df.filter(F.col("source") == source).select(
            "id", *IDENTITY_COLUMNS
        )
        for source, table in zip("ABC", ("a_customers", "b_customers", "cust_info"))
    }
    assert to_multiset(clean_customer_records(cleaned_tables)) == to_multiset(
        cleaned_df
    )


def test_temporary_settings_overlapping_across_threads_are_restored_on_last_exit(spark):
    conf_key = "spark.sql.debug.maxToStringFields"
    original_value = spark.conf.get(conf_key)
    other_context = temporary_settings(spark, {conf_key: "8"})
    with temporary_settings(spark, {conf_key: "7"}), ThreadPoolExecutor(1) as pool:
        pool.submit(other_context.__enter__).result(timeout=60)
    assert spark.conf.get(conf_key) == "8"
    other_context.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == original_value
