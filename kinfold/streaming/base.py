"""Shared support for streaming jobs: output folders, restartable queries and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinfold.session import is_local, temporary_settings
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion, Versions
from kinfold.workspace import short_lived_tables

# Default Spark configuration for streaming queries. Values set on the session take precedence.
QUERY_DEFAULTS = {
    # State has one row per account or transaction, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output depends on a watermark, so an empty micro-batch would only republish the same table.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """One or more streaming queries with their checkpoints and output in one folder.

    A new instance using the same folder resumes from the existing checkpoints.
    """

    inputs: tuple[str, ...]
    """Names of the tables that the job reads as streams."""

    prefers_order = False
    """Whether input that is not ordered by ``received_on`` causes extra work. Results never depend on the order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions = Versions(spark, f"{folder}/tables")

    @abstractmethod
    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, configured except for the checkpoint location and trigger."""

    def result(self) -> DataFrame:
        """Return the latest version of the job's main output table."""
        return self.versions.read("rows")

    def start(
        self, streams: Tables, **trigger_options: str | bool
    ) -> list[StreamingQuery]:
        """Start the queries, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        defaults = dict(QUERY_DEFAULTS)
        if is_local(self.spark):
            # Each partition has its own state store, and Spark never coalesces them. 200 is too many for local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        settings = {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }
        queries = []
        for name, writer in self.writers(streams).items():
            configured_writer = (
                writer.trigger(**trigger_options) if trigger_options else writer
            )
            with temporary_settings(self.spark, settings):
                queries.append(
                    configured_writer.option(
                        "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                    ).start()
                )
        return queries

    def catch_up(self, streams: Tables) -> None:
        """Process all currently available input, then stop."""
        queries = self.start(streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_files(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Append a stream to a table in the job's folder using Spark's built-in exactly-once file sink."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def publish(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DraftVersion, DataFrame], object],
    ) -> DataStreamWriter:
        """Apply each micro-batch to the job's tables exactly once with ``write_batch``, even if Spark replays it."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.versions.current().batch:
                # Already committed, but Spark only saves the streaming state if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with short_lived_tables(), self.versions.draft() as draft:
                draft.batch = batch_id
                write_batch(draft, batch_df)

        return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)

    def keep_current(
        self, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> DataStreamWriter:
        """Upsert a streaming aggregate into the main table. Each micro-batch writes only the groups that changed."""
        return self.publish(
            aggregated_df,
            "update",
            lambda draft, changes_df: draft.upsert("rows", changes_df, keys),
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Use in update mode.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregate combines them before the
    shuffle. A row is new if all its occurrences so far have the same micro-batch timestamp.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
