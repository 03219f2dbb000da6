"""File system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing
from urllib.parse import quote, unquote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified location."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def make_marker(spark: SparkSession, location: str, content: str = "") -> None:
    """Atomically create a small marker file. The file must not already exist."""
    temp_location = f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_location)
    with closing(fs.create(path)) as stream:
        stream.write(content.encode())
    rename(spark, temp_location, location)


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the content of a marker file written by :func:`make_marker`."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def file_starts_with(spark: SparkSession, location: str, prefix: bytes) -> bool:
    """Return whether a file starts with the bytes in ``prefix``."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readNBytes(len(prefix)) == prefix


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file or directory that the caller created. ``target`` must not already exist."""
    fs, path = _resolve_hadoop_path(spark, target)
    if fs.exists(path) or not fs.rename(_resolve_hadoop_path(spark, location)[1], path):
        raise FileExistsError(
            f"{location} could not become {target}. Is another job writing there?"
        )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def get_input_size(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files, or 0 if it has none."""
    return sum(
        get_folder_size(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, excluding dotfiles. Return an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return [name for name in names if not name.startswith(".")]


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory that the caller created."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, location: str) -> None:
    """Register a file or directory that the caller created for deletion when the application's JVM exits."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.deleteOnExit(path)


def resolve_arrow_path(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and path, for use in Python tasks."""
    scheme, _, rest = location.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
