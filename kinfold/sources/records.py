"""Parse raw records into typed rows: decode, split, cast and validate using only Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.numbers import parse_number
from kinfold.functions.text import empty_to_null, pad_postcode, split_delimited, trim
from kinfold.operators.frames import select_without_pushdown
from kinfold.sources.charsets import with_decoded_text
from kinfold.sources.layouts import Field, Layout

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"


def split_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Split ``raw_bytes`` into one string column per field, and add ``framing_fault``.

    Fixed-width values are trimmed and are '' if blank; a short record is parsed up to its end. Delimited values
    are null if empty or missing, and only the numeric ones are trimmed.
    """
    decoded_df = with_decoded_text(records, layout.charset, "_text")
    if layout.separator:
        decoded_df = decoded_df.withColumn(
            "_cells", split_delimited(F.col("_text"), layout.separator)
        )
        field_cols = [
            _delimited_cell(field, index) for index, field in enumerate(layout.fields)
        ]
    else:
        field_cols, start = [], 1
        for field in layout.fields:
            field_cols.append(
                trim(F.substring("_text", start, field.width)).alias(field.name)
            )
            start += field.width
    return decoded_df.select(
        *records.columns, *field_cols, _framing_error(layout).alias("framing_fault")
    )


def parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Add the typed fields and the validation result to every record. Supports batch and streaming DataFrames.

    ``outcome`` is 'skipped' for a zero-length record, 'rejected' for an invalid one and 'loaded' otherwise.
    ``fault`` is the first applicable error out of 'record_length', 'quoting', 'field_count', 'missing_id' and
    'bad_number'; for the last two, ``fault_field`` names the leftmost invalid field. Only rejected records keep
    their ``raw_bytes``.
    """
    typed_df = split_fields(records, layout).withColumns(
        {_typed_column_name(field): _parse_field(field) for field in layout.fields}
    )
    id_field = layout.fields[0].name
    is_id_missing = F.coalesce(id_field, F.lit("")) == ""
    malformed_fields = [
        F.when(
            (F.col(field.name) != "") & F.isnull(_typed_column_name(field)), field.name
        )
        for field in layout.fields
        if not (field.is_text or field.lenient)
    ]
    error_field = F.when(
        F.isnull("framing_fault"),
        F.coalesce(F.when(is_id_missing, id_field), *malformed_fields),
    )
    error = F.coalesce(
        "framing_fault",
        F.when(is_id_missing, "missing_id").when(
            F.isnotnull("fault_field"), "bad_number"
        ),
    )
    outcome = (
        F.when(F.length("raw_bytes") == 0, SKIPPED)
        .when(error.isNull(), LOADED)
        .otherwise(REJECTED)
    )
    return select_without_pushdown(
        typed_df.withColumn("fault_field", error_field),
        *(name for name in records.columns if name != "raw_bytes"),
        *(
            F.col(_typed_column_name(field)).alias(field.name)
            for field in layout.fields
        ),
        F.when(outcome == REJECTED, F.col("raw_bytes")).alias("raw_bytes"),
        error.alias("fault"),
        "fault_field",
        outcome.alias("outcome"),
    )


def get_loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_records`, including any lineage columns."""
    return parsed_df.filter(F.col("outcome") == LOADED).drop(
        "raw_bytes", "fault", "fault_field", "outcome"
    )


def get_rejected_records(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the rejected records from :func:`parse_records` with their raw bytes, in a schema shared by all feeds."""
    rejected_df = parsed_df.filter(F.col("outcome") == REJECTED).drop(
        "outcome", *layout.columns
    )
    return rejected_df.select(F.lit(layout.feed).alias("feed"), "*").withColumnsRenamed(
        {"fault": "reason", "fault_field": "field_name"}
    )


def _delimited_cell(field: Field, index: int) -> Column:
    value = F.get("_cells", index)
    return empty_to_null(value if field.is_text else trim(value)).alias(field.name)


def _framing_error(layout: Layout) -> Column:
    if layout.separator:
        return F.when(F.isnull("_cells"), "quoting").when(
            F.size("_cells") > len(layout.fields), "field_count"
        )
    if layout.record_length:
        return F.when(F.length("raw_bytes") != layout.record_length, "record_length")
    return F.lit(None).cast("string")


def _typed_column_name(field: Field) -> str:
    return f"_typed_{field.name}"


def _parse_field(field: Field) -> Column:
    value = F.col(field.name)
    if not field.is_text:
        return parse_number(value, field.data_type)
    # Uppercase only after splitting into fields, because it can lengthen the text: U+00DF (sharp s) becomes SS.
    return F.upper(pad_postcode(value) if field.name == "postcode" else value)
