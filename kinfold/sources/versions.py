"""Versioned Parquet tables with incremental writes and atomic commits.

A table is a list of *layers*, which are immutable folders. Each write adds a layer, which becomes visible once the
next version's commit marker, listing the layers of every table, is written. Layers of similar size are compacted
periodically, so both the number of small layers and the number of times a row is rewritten are logarithmic.

Large layers of a keyed table are hash-partitioned by key into *buckets*, whose number grows with the layer size.
A lookup reads only the buckets that contain the requested keys, however those keys are distributed.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.operators.screens import Screen
from kinfold.sources.filesystem import (
    exists,
    get_folder_size,
    list_names,
    make_folder,
    make_marker,
    read_marker,
    remove,
)

# Number of versions whose layers are retained, so that a slow reader can finish the version it started with.
RETAINED_VERSIONS = 5

# Minimum number of layers merged in one compaction.
MERGE_WIDTH = 4

# In append-only tables, layers of at least this size are not compacted again.
FULL_LAYER_BYTES = 1 << 30

# Approximate maximum bucket size.
BUCKET_BYTES = 16 << 20

_TOMBSTONE_COLUMN = "_gone"
_BUCKET_COLUMN = "_bucket"

# Reduces each group of rows with the same values in the given columns to the rows that should be kept.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


class Layer(NamedTuple):
    """A data folder with its size in bytes, an upper bound for its rows (e.g. the latest date) and its bucket count."""

    name: str
    size: int
    until: str
    buckets: int = 1

    def folders(self, hashes: Collection[int] | None = None) -> list[str]:
        """Return the folders for the given key hashes (or their low-order bits); by default, the whole layer."""
        bucket_ids = (
            range(self.buckets)
            if hashes is None
            else {key_hash % self.buckets for key_hash in hashes}
        )
        return (
            [self.name]
            if len(bucket_ids) == self.buckets
            else [f"{self.name}/{_BUCKET_COLUMN}={n}" for n in sorted(bucket_ids)]
        )


class Table(NamedTuple):
    """A table's layers, oldest first. With ``keys``, the latest layer containing a key holds all rows for that key."""

    schema: dict
    keys: Sequence[str]
    layers: Sequence[Layer]


@dataclass
class Version:
    """A snapshot of tables committed together. ``batch`` is the ID of the last micro-batch included, if any."""

    spark: SparkSession
    folder: str
    number: int = -1
    batch: int = -1
    tables: dict[str, Table] = field(default_factory=dict)

    def read(
        self,
        name: str,
        keep: Callable[[DataFrame], DataFrame] | None = None,
        since: str = "",
    ) -> DataFrame:
        """Read a table, optionally filtering its keys with ``keep``. Layers that end before ``since`` are skipped."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"No table {name} has been published in {self.folder} yet."
            )
        table = self.tables[name]
        rows = self._merged(
            table._replace(
                layers=[layer for layer in table.layers if layer.until >= since]
            ),
            keep,
        )
        return _drop_tombstones(rows)

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the keys in ``keys_df``. Files are sorted, so Parquet can skip out-of-range data."""
        table = self.tables[name]
        keys = table.keys
        schema = StructType.fromJson(table.schema)
        typed_keys_df = keys_df.select(
            *(F.col(key).cast(schema[key].dataType.simpleString()) for key in keys)
        )
        # Collects at most one value per bucket to the driver.
        num_buckets = max(layer.buckets for layer in table.layers)
        key_stats = (
            F.count("*"),
            F.min(keys[-1]),
            F.max(keys[-1]),
            F.collect_set(_bucket_id(keys, num_buckets)),
        )
        key_count, min_key, max_key, hashes = typed_keys_df.agg(*key_stats).first()
        prefilter = (
            Screen.of(typed_keys_df, keys, key_count) if num_buckets > 1 else None
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            rows = rows.filter(F.col(keys[-1]).between(min_key, max_key))
            return lookup_join(
                prefilter.passed(rows) if prefilter else rows,
                typed_keys_df.distinct(),
                keys,
                "semi",
            )

        return _drop_tombstones(self._merged(table, filter_by_keys, hashes))

    def _merged(
        self,
        table: Table,
        keep: Callable[[DataFrame], DataFrame] | None = None,
        hashes: Collection[int] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)

        def read_layers(*layers: Layer) -> DataFrame:
            paths = (
                f"{self.folder}/{name}"
                for layer in layers
                for name in layer.folders(hashes)
            )
            rows = self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
            return keep(rows) if keep else rows

        if not table.keys or len(table.layers) == 1:
            return read_layers(*table.layers).select(*schema.names)
        layer_dfs = [
            read_layers(layer).withColumn("_layer", F.lit(index))
            for index, layer in enumerate(table.layers)
        ]
        changes_df = union_by_name(layer_dfs[1:])
        candidate_dfs = layer_dfs[:-1]
        current_dfs = layer_dfs[-1:]
        base_layer, *delta_layers = table.layers
        if (
            not keep
            and base_layer.buckets > 1
            and base_layer.size > 2 * sum(layer.size for layer in delta_layers)
        ):
            # Most base layer rows are unchanged, so prefilter by key to keep them out of the shuffle.
            prefilter = Screen.of(changes_df, table.keys)
            candidate_dfs[0] = prefilter.passed(layer_dfs[0])
            current_dfs.append(prefilter.stopped(layer_dfs[0]))
        latest_layer_df = changes_df.groupBy(*table.keys).agg(
            F.max("_layer").alias("_newest")
        )
        rows = lookup_join(
            union_by_name(candidate_dfs), latest_layer_df, table.keys, "left"
        )
        return union_by_name(
            [
                *current_dfs,
                rows.filter(F.col("_layer") == F.coalesce("_newest", F.lit(0))),
            ]
        ).select(*schema.names)


@dataclass
class DraftVersion(Version):
    """An uncommitted version, visible only to its writer. Each write returns its rows, read back from storage."""

    written: set[str] = field(default_factory=set)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table."""
        self.drop(name)
        return self.append(name, rows)

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self.tables.pop(name, None)

    def append(self, name: str, rows: DataFrame, until: str = "") -> DataFrame:
        """Append rows to a table."""
        return self._add(name, rows, (), self._write_layer(name, rows, (), until))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        gone: Column | bool = False,
        *,
        size: int = 0,
        settle: MergeFunction | None = None,
    ) -> DataFrame:
        """Replace all existing rows with the same keys, which must not be null. Rows matching ``gone`` are deletes.

        Given an estimated Parquet ``size``, large inputs are written directly to buckets. ``settle`` reduces the rows
        of each key within the same shuffle, so no key may then have more rows than a single task can sort.
        """
        rows = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(gone))
        size = size if size >= BUCKET_BYTES else 0
        return _drop_tombstones(
            self._add(
                name, rows, keys, self._write_layer(name, rows, keys, "", size, settle)
            )
        )

    def _add(
        self, name: str, rows: DataFrame, keys: Sequence[str], new_layer: Layer
    ) -> DataFrame:
        increment = Table(rows.schema.jsonValue(), keys, [new_layer])
        layers = (
            [*self.tables[name].layers, *increment.layers]
            if name in self.tables
            else increment.layers
        )
        if (start := _find_compaction_start(layers, may_be_full=not keys)) is not None:
            compacted_df = self._merged(increment._replace(layers=layers[start:]))
            until = max(layer.until for layer in layers[start:])
            if keys and start == 0:
                compacted_df = compacted_df.filter(~F.col(_TOMBSTONE_COLUMN))
            size = sum(layer.size for layer in layers[start:])
            layers[start:] = [self._write_layer(name, compacted_df, keys, until, size)]
        self.tables[name] = increment._replace(layers=layers)
        return self._merged(increment)

    def _write_layer(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        until: str,
        size: int = 0,
        settle: MergeFunction | None = None,
    ) -> Layer:
        """Write a layer. If ``size`` is unknown, write it unbucketed, then rewrite it if it needs bucketing."""
        name = f"{table}/{self.number:09d}-{uuid.uuid4().hex}"
        folder = f"{self.folder}/{name}"
        num_buckets = 1 << (size // BUCKET_BYTES).bit_length() if keys else 1
        if num_buckets > 1:
            _write_buckets(rows, keys, num_buckets, folder, settle)
        else:
            rows = settle(rows, keys) if settle else rows
            rows = rows.hint("rebalance") if size else rows
            (rows.sortWithinPartitions(*keys) if keys else rows).write.parquet(folder)
        self.written.add(name)
        layer = Layer(name, get_folder_size(self.spark, folder), until, num_buckets)
        if keys and not size and layer.size >= BUCKET_BYTES:
            stored_df = self.spark.read.schema(rows.schema).parquet(folder)
            return self._write_layer(table, stored_df, keys, until, layer.size)
        return layer


class Versions:
    """Manages the table versions in a folder. Supports only one writer at a time.

    An instance deletes the layers it wrote once no retained version references them. Layers from earlier
    runs are never deleted; use :meth:`unused_layers` to list them.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = RETAINED_VERSIONS):
        self.spark = spark
        self.folder = folder
        self._number = -1
        self._own: set[str] = set()
        self._recent: deque[set[str]] = deque(maxlen=keep)

    def current(self) -> Version:
        """Return the latest committed version, or an empty one. Probes markers by number to avoid listing them."""
        number, stride = self._number, 1
        while stride:
            if exists(self.spark, self._marker(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number < 0:
            return Version(self.spark, self.folder)
        self._number = number
        batch_id, manifest = json.loads(read_marker(self.spark, self._marker(number)))
        tables = {
            name: Table(*metadata, [Layer(*layer) for layer in layers])
            for name, (*metadata, layers) in manifest.items()
        }
        return Version(self.spark, self.folder, number, batch_id, tables)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest committed version."""
        return self.current().read(name)

    def unused_layers(self) -> list[str]:
        """List folders the latest version does not reference. They can be deleted while no job reads or writes."""
        version = self.current()
        layers_by_table = {
            table: list_names(self.spark, f"{self.folder}/{table}")
            for table in version.tables
        }
        stored_names = {
            f"{table}/{name}"
            for table, layers in layers_by_table.items()
            for name in layers
        }
        return sorted(
            f"{self.folder}/{name}" for name in stored_names - _layer_names(version)
        )

    @contextmanager
    def draft(self) -> Iterator[DraftVersion]:
        """Yield a draft version and commit all its changes atomically if the block succeeds."""
        latest = self.current()
        draft = DraftVersion(
            self.spark, self.folder, latest.number + 1, latest.batch, latest.tables
        )
        yield draft
        make_marker(
            self.spark,
            self._marker(draft.number),
            json.dumps([draft.batch, draft.tables]),
        )
        self._own |= draft.written
        self._recent.append(_layer_names(draft))
        for expired_layer in self._own.difference(*self._recent):
            remove(self.spark, f"{self.folder}/{expired_layer}")
            self._own.remove(expired_layer)

    def _marker(self, number: int) -> str:
        return f"{self.folder}/_published/{number:09d}.json"


def _bucket_id(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash keys to a bucket. Counts are powers of two, so the ID in a larger layer determines that in a smaller one."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def _write_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    folder: str,
    settle: MergeFunction | None,
) -> None:
    bucketed_df = rows.withColumn(
        _BUCKET_COLUMN, _bucket_id(keys, num_buckets).cast("int")
    )
    if settle:
        bucketed_df = settle(
            bucketed_df.repartitionById(num_buckets, F.col(_BUCKET_COLUMN)),
            [_BUCKET_COLUMN, *keys],
        )
    else:
        bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
    bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *keys).write.partitionBy(
        _BUCKET_COLUMN
    ).parquet(folder)
    # Create folders for empty buckets too, so that readers do not need to list the layer.
    for empty_bucket in {f"{_BUCKET_COLUMN}={n}" for n in range(num_buckets)} - set(
        list_names(rows.sparkSession, folder)
    ):
        make_folder(rows.sparkSession, f"{folder}/{empty_bucket}")


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        if _TOMBSTONE_COLUMN in rows.columns
        else rows
    )


def _layer_names(version: Version) -> set[str]:
    return {layer.name for table in version.tables.values() for layer in table.layers}


def _find_compaction_start(layers: Sequence[Layer], may_be_full: bool) -> int | None:
    """Return the index of the oldest layer no larger than all newer ones combined, if there are enough to compact."""
    start, newer_bytes = None, 0
    for index, layer in reversed(list(enumerate(layers))):
        if may_be_full and layer.size >= FULL_LAYER_BYTES:
            break
        if layer.size <= newer_bytes and len(layers) - index >= MERGE_WIDTH:
            start = index
        newer_bytes += layer.size
    return start
