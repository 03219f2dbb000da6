"""Read and write the headerless, pipe-delimited UTF-8 export consumed by downstream systems."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinfold.functions.text import empty_to_null, quote_field, split_delimited
from kinfold.sources.filesystem import resolve_arrow_path, make_folder

SEPARATOR = "|"

# Keeps each part file small enough for readers that must load it whole.
RECORDS_PER_FILE = 200_000

# A record ends at the first unquoted line feed.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_export(
    df: DataFrame,
    folder: str,
    *,
    newline_column: bool = False,
    split_by: str | None = None,
) -> None:
    """Overwrite the export in ``folder``. Null and '' are both written as empty fields; values are not trimmed.

    Args:
        df: the records to write, with columns in export order.
        folder: the output directory. Any files from a previous or interrupted run are removed.
        newline_column: append the trailing field that legacy readers expect, a quoted line feed.
        split_by: a column to partition the output by. It is excluded from the exported fields.
    """
    fields = [
        _format_field(name, data_type)
        for name, data_type in df.dtypes
        if name != split_by
    ]
    if newline_column:
        fields.append(F.lit('"\n"'))
    partition_cols = [split_by] if split_by else []
    records = df.select(*partition_cols, F.array_join(F.array(*fields), SEPARATOR, ""))
    records.write.mode("overwrite").partitionBy(*partition_cols).options(
        maxRecordsPerFile=RECORDS_PER_FILE, partitionOverwriteMode="static"
    ).text(folder)


def add_empty_partitions(df: DataFrame, folder: str, split_by: str) -> None:
    """Ensure that the export has a partition directory for each value of the integer column ``split_by``."""
    location = make_folder(df.sparkSession, folder)

    def create_partition_dirs(rows: Iterable[Row]) -> None:
        fs, root = resolve_arrow_path(location)
        for (partition_value,) in rows:
            fs.create_dir(f"{root}/{split_by}={partition_value}")

    df.select(split_by).foreachPartition(create_partition_dirs)


def read_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported records verbatim into ``record_text``, along with the partition column, if any."""
    parts = spark.read.text(folder, wholetext=True)
    return parts.withColumn(
        "record_text", F.explode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN)))
    ).drop("value")


def read_export(
    spark: SparkSession, folder: str, schema: StructType, split_by: str | None = None
) -> DataFrame:
    """Parse an export into typed rows using the schema it was written with. Empty fields are read as null."""
    records = read_export_records(spark, folder)
    if split_by and split_by not in records.columns:
        return spark.createDataFrame([], schema)
    exported_cols = [name for name in schema.names if name != split_by]
    values = {
        name: empty_to_null(F.get("cells", index))
        for index, name in enumerate(exported_cols)
    }
    return records.withColumn(
        "cells", split_delimited(F.col("record_text"), SEPARATOR)
    ).select(
        *(
            values.get(field.name, F.col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _format_field(name: str, data_type: str) -> Column:
    return (
        quote_field(F.col(name), SEPARATOR)
        if data_type == "string"
        else F.col(name).cast("string")
    )
