"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kinfold.session import is_local, temporary_settings
from kinfold.sources.filesystem import make_folder, remove, delete_on_exit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Concurrent writers let a task keep one file open per partition value, avoiding a sort by the partition column.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_ups", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which is
    removed when the process ends.
    """
    spark_context = spark.sparkContext
    with _setup_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or spark_context.getCheckpointDir()
        )
        if folder is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="kinfold-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
            spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = new_scratch_path(spark, prefix)
    delete_on_exit(spark, make_folder(spark, folder))
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the output path for the result ``name``: a subfolder of ``output`` if given, otherwise a scratch path.

    Using a subfolder means that overwriting the previous run's result never affects other files in ``output``.
    """
    return f"{output}/{name}" if output else new_scratch_path(spark, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing a temporary table, deleted on application exit.

    A written table gives the planner accurate size statistics. A checkpoint would inherit its plan's estimate, which
    can be low enough to broadcast millions of rows, and which compounds across iterations until planning stalls.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    rows.write.parquet(folder)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(remove, spark, folder)
    else:
        delete_on_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like :func:`materialize`, but partition by a low-cardinality column to enable partition pruning."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    with temporary_settings(spark, _UNSORTED_WRITE_CONF):
        rows.write.partitionBy(partition_column).parquet(folder)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(remove, spark, folder)
    else:
        delete_on_exit(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables :func:`materialize` writes in this block on exit. Streams need this for each micro-batch."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``action`` on a few independent items in parallel threads, so that their Spark jobs keep all cores busy."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
