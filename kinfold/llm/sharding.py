"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so there is no hash ring or lookup table to
maintain. When shards are added, rows move only to the new shards, which each receive an even share.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.columns import pack_row, unpack_row
from kinfold.llm.ordering import with_exclusive_prefix_sum

# The multiplier of the published algorithm's linear congruential generator.
_JUMP_HASH_MULTIPLIER = 2862933555777941757


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``. Slots are consecutive within a shard, in seeded random order.

    Null is treated as a regular key. Any number of rows may share a key; they go to the same shard and get distinct
    slots. To make their order deterministic, pass columns that distinguish them in ``tie_break``. Existing ``shard``
    and ``slot`` columns are replaced, other columns of any type are preserved, and empty input is supported.
    """
    return assign_slots(
        df.withColumn("shard", compute_shard(key, num_shards)), key, tie_break, seed
    )


def assign_slots(
    sharded_df: DataFrame,
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``slot`` as in :func:`assign_shards`. The input is read several times, so materialize ``shard`` first."""
    sort_key = F.xxhash64(F.lit(seed), key, *tie_break)
    ranked_df = with_exclusive_prefix_sum(
        pack_row(sharded_df, group=F.col("shard"), draw=sort_key, amount=F.lit(1))
    )
    return unpack_row(
        ranked_df.withColumnsRenamed({"group": "shard", "before": "slot"}),
        "shard",
        "slot",
    )


def compute_shard(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so widening an ID's type does not change its shard."""
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def find_rows_to_reshard(
    sharded_df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes when resizing to ``num_shards``, with their ``new_shard``."""
    return sharded_df.withColumn("new_shard", compute_shard(key, num_shards)).filter(
        F.col("new_shard") != F.col("shard")
    )


def write_shards(df: DataFrame, output_dir: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard. A shard can span many tasks; each file is sorted by slot."""
    sorted_df = df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key. Takes about ln(num_shards) iterations per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(_JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((keys >> 33) + 1.0)
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids
