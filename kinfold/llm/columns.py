"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_WHITESPACE = " \t\n\v\f\r"

# Column names produced by :func:`document_key`.
DOCUMENT_KEY_COLUMNS = ["id", "mark"]


def document_key(key: str, text: str) -> dict[str, Column]:
    """Build a non-null composite key to identify and sort documents, even if the integer ``key`` is null or duplicated."""
    return {
        "id": F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)),
        "mark": F.xxhash64(text),
    }


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often ``func`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def pack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so their names cannot collide with the added ``extra_columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row(packed_df: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the columns nested by :func:`pack_row` and append ``added_columns``, replacing any with the same name."""
    replaced_names = {name.lower() for name in added_columns}
    original_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *added_columns
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same name and preserving partitioning."""
    temp_name = "_" * max(map(len, rows.columns)) + "fields"
    struct_df = rows.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
