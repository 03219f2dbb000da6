"""Read the jobs' Parquet input tables and write output tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources import layouts
from kinfold.sources.filesystem import exists
from kinfold.sources.records import get_loaded_rows

# Pipeline input: DataFrames keyed by table name. Either a plain dict or StoredTables works.
Tables = Mapping[str, DataFrame]

ARCHIVE_SCHEMA = "line_id bigint, file_name string, received_on date, raw_bytes binary"
# Partition column of the archive tables. Each archive run adds one partition to a feed's table.
ARCHIVE_RUN_COLUMN = "first_block"

# Approximate size of a customer or income row in Parquet.
CUSTOMER_BYTES = 40

SCHEMAS = {
    **{layout.table: layout.schema for layout in layouts.CUSTOMER_FEEDS},
    **{
        layout.table: f"{layout.schema}, received_on date"
        for layout in layouts.LEDGER_FEEDS
    },
    **{layout.feed: ARCHIVE_SCHEMA for layout in layouts.FEEDS},
    "match_reviews": (
        "review_id bigint, a_custid bigint, b_custid bigint, c_id bigint, same_person boolean, reviewed_on date"
    ),
    "campaigns": (
        "campaign_id bigint, campaign_name string, income_threshold bigint, transaction_threshold bigint, "
        "vip_income bigint, max_reject int"
    ),
}


class StoredTables(Mapping[str, DataFrame]):
    """A mapping of the tables at ``<folder>/<name>.parquet``, each loaded lazily with its declared schema.

    ``folder`` can also be a staging directory, in which case each table contains only the successfully loaded rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def _open(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        table_path = f"{self._folder}/{name}.parquet"
        staging_path = f"{self._folder}/{name}"
        if not exists(self._spark, table_path) and exists(self._spark, staging_path):
            return get_loaded_rows(
                self._spark.read.schema(f"{schema}, outcome string").parquet(
                    staging_path
                )
            )
        return (
            self._spark.read.schema(schema).parquet(table_path).drop(ARCHIVE_RUN_COLUMN)
        )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
