"""Resumable, exactly-once loading of delivered files."""

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.numbers import MONEY_TYPE, total
from kinfold.operators.frames import union_by_name
from kinfold.sources.layouts import Layout
from kinfold.sources.records import get_loaded_rows, parse_records, get_rejected_records
from kinfold.sources.versions import Versions

FILES_PER_BATCH = 1_000

# Values the sender can sum independently to confirm that a file arrived complete.
_CONTROL_TOTAL_EXPRESSIONS = {
    "a_transactions": "price * quantity",
    "b_transactions": "price * quantity",
    "cust_info": "est_income",
}


class DeliveryLoader:
    """Appends batches of whole files to one feed's staged table, quarantine and manifest.

    A batch's records and manifest rows are committed atomically. An interruption therefore loses at most the
    in-flight batch, and the next run reloads those files from the beginning.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self._layout = layout
        self._batches = Versions(spark, f"{folder}/{layout.table}")

    @property
    def rows(self) -> DataFrame:
        """The staged table: valid rows from all committed files, with their lineage columns."""
        return get_loaded_rows(self._batches.read("records"))

    @property
    def quarantine(self) -> DataFrame:
        """The rejected records from all committed files."""
        return self._batches.read("quarantine")

    @property
    def manifest(self) -> DataFrame:
        """One row per committed file, with its record counts and control total."""
        return self._batches.read("manifest")

    def load(
        self,
        records: DataFrame,
        files_per_batch: int = FILES_PER_BATCH,
        max_files: int | None = None,
    ) -> int:
        """Load the files in ``records`` that are not yet in the manifest, in name order, and return the number loaded."""
        pending_files, is_initialized = records.select("file_name").distinct(), bool(
            self._batches.current().tables
        )
        if is_initialized:
            pending_files = pending_files.join(self.manifest, "file_name", "anti")
        pending_names = islice(
            (
                row.file_name
                for row in pending_files.orderBy("file_name").toLocalIterator()
            ),
            max_files,
        )
        file_count = 0
        # Commit the first batch even if it is empty, so that the tables exist.
        while (
            batch_names := list(islice(pending_names, files_per_batch))
        ) or not is_initialized:
            # Filtering on literal file names lets Spark skip all other files without reading them.
            self._load(records.filter(F.col("file_name").isin(batch_names)))
            file_count = file_count + len(batch_names)
            is_initialized = True
        return file_count

    def _load(self, records: DataFrame) -> None:
        with self._batches.draft() as batch:
            parsed = batch.append("records", parse_records(records, self._layout))
            loaded_rows = get_loaded_rows(parsed)
            quarantine = batch.append(
                "quarantine", get_rejected_records(parsed, self._layout)
            )
            # Count the input and the written output independently, so the manifest can reconcile the load.
            manifest_inputs = [
                records.selectExpr("file_name", "length(raw_bytes) AS record_length"),
                quarantine.select("file_name", F.lit(True).alias("was_rejected")),
                loaded_rows.select(
                    "file_name",
                    F.lit(True).alias("was_loaded"),
                    self._control_value().alias("control"),
                ),
            ]
            grouped_by_file = union_by_name(manifest_inputs).groupBy(
                F.lit(self._layout.feed).alias("feed"), "file_name"
            )
            batch.append("manifest", grouped_by_file.agg(*self._manifest_columns()))

    def _manifest_columns(self) -> list[Column]:
        has_control_total = self._layout.table in _CONTROL_TOTAL_EXPRESSIONS
        return [
            F.count("record_length").alias("records"),
            F.count_if(F.col("record_length") == 0).alias("skipped"),
            F.count("was_rejected").alias("rejected"),
            F.count("was_loaded").alias("loaded"),
            F.when(F.lit(has_control_total), total("control")).alias("control_total"),
        ]

    def _control_value(self) -> Column:
        return F.expr(_CONTROL_TOTAL_EXPRESSIONS.get(self._layout.table, "NULL")).cast(
            MONEY_TYPE
        )
