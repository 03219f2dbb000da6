"""Build a web archive index of all captures, sorted by URL key and time with an external k-way merge.

Each task sorts its input into a run on shared storage. The runs are range-partitioned into partitions of bounded
size, and one task per partition merges its run segments with a loser tree (Knuth, vol. 3, 5.4.1).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.operators.joins import lookup_join
from kinfold.session import get_shuffle_partitions
from kinfold.workspace import materialize

CAPTURES_PER_RANGE = 100_000

_METADATA_COLUMNS = (
    "url",
    "captured_at",
    "page_id",
    "record_type",
    "refers_to",
    "payload_digest",
    "payload_bytes",
)
_LOCATION_COLUMNS = ("record_id", "archive", "offset", "length")
# The location columns make every sort key unique, so a frequently captured URL can span many range partitions.
_SORT_COLUMNS = ["url_key", "second", *_LOCATION_COLUMNS]


def build_capture_index(
    records: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return the response and revisit records from ``read_warc`` with their ``url_key`` and index position.

    ``position`` is a 0-based global row number ordered by URL key and time; ``visit`` is 1-based within each key.
    Ties are broken by record id and location, so duplicate records get distinct positions. A null URL gets an empty
    key, and a null time sorts as the Unix epoch. Other columns are dropped, and empty input gives an empty index.
    """
    captures_df = records.filter(
        F.col("record_type").isin("response", "revisit")
    ).select(
        url_key("url").alias("url_key"),
        F.coalesce(F.unix_seconds("captured_at"), F.lit(0)).alias("second"),
        *_METADATA_COLUMNS,
        *_LOCATION_COLUMNS,
    )
    runs_df = materialize(captures_df.sortWithinPartitions(*_SORT_COLUMNS))
    num_partitions = max(
        runs_df.count() // captures_per_range + 1,
        get_shuffle_partitions(runs_df.sparkSession),
    )
    schema = runs_df.withColumn("place", F.lit(0).cast("long")).schema
    merged_df = runs_df.repartitionByRange(num_partitions, *_SORT_COLUMNS).mapInArrow(
        _merge_range, schema
    )
    merged_df = materialize(merged_df.withColumn("range", F.spark_partition_id()))

    # This unpartitioned window only processes one row per range partition.
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets_df = (
        merged_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("start"))
    )
    indexed_df = merged_df.join(offsets_df, "range").withColumn(
        "position", F.col("start") + F.col("place")
    )
    first_positions_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first")
    )
    visit = (F.col("position") - F.col("first") + 1).alias("visit")
    return lookup_join(indexed_df, first_positions_df, ["url_key"]).select(
        "position", "url_key", visit, *_METADATA_COLUMNS, *_LOCATION_COLUMNS
    )


def url_key(url: Column | str) -> Column:
    """A URL in a form that sorts by site: ``https://www.Example.com/a/?y=2&x=1#top`` is ``com,example)/a?x=1&y=2``."""
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(F.lower(url), pattern, group) for group in range(1, 5)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query != "", "?").otherwise(""),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )
    return F.coalesce(key, F.lit(""))


def merge_sorted_runs(keys: Sequence) -> Iterator[int]:
    """Yield the indices of ``keys``, a concatenation of sorted runs, in ascending key order.

    Each internal node of the loser tree stores the run that lost its comparison, so finding the next winner
    takes only one comparison per level.
    """
    heads = [
        index
        for index in range(len(keys))
        if not index or keys[index] < keys[index - 1]
    ]
    ends = [*heads[1:], len(keys)]
    num_runs = len(heads)

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] == ends[right] or (
            heads[left] < ends[left] and keys[heads[left]] <= keys[heads[right]]
        )
        return (left, right) if left_wins else (right, left)

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if num_runs else 0
    for _ in keys:
        yield heads[winner]
        heads[winner] += 1
        node = winner + num_runs
        while node := node // 2:
            winner, losers[node] = compare_runs(winner, losers[node])


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        captures = pa.Table.from_batches(batch_list)
        sort_indices = list(
            merge_sorted_runs(
                list(zip(*(captures[name].to_pylist() for name in _SORT_COLUMNS)))
            )
        )
        yield from captures.take(sort_indices).append_column(
            "place", [np.arange(len(sort_indices))]
        ).to_batches()
