"""Count hashed features across a corpus in a fixed-size table, independent of corpus size."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from kinfold.llm.arrays import iter_row_chunks
from kinfold.operators.frames import repartition_by_keys

_BLOCK_CELLS = 1 << 14
_BLOCK_SCHEMA = "block int, counts binary"


def count_cells(
    df: DataFrame, cells_of: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Count how often ``cells_of`` returns each of ``size`` cell indices, calling it on small batches of ``text`` rows.

    Each task builds a local count table. The partial counts are then shuffled and summed by block.
    """
    partial_counts_df = df.mapInArrow(
        partial(_count_partition, cells_of, size), _BLOCK_SCHEMA
    )
    totals = _allocate_count_blocks(size)
    for block_id, counts in (
        repartition_by_keys(partial_counts_df, "block")
        .mapInArrow(_merge_partial_counts, _BLOCK_SCHEMA)
        .collect()
    ):
        totals[block_id] = _decompress_counts(counts)
    return totals.ravel()[:size]


def _count_partition(
    cells_of: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = _allocate_count_blocks(size)
    for chunk in iter_row_chunks(batches):
        np.add.at(counts.ravel(), cells_of(chunk), 1)
    yield _compress_blocks(
        {block_id: counts[block_id] for block_id in np.flatnonzero(counts.any(axis=1))}
    )


def _merge_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_BLOCK_CELLS, np.int64))
    for batch in batches:
        for block_id, counts in zip(batch["block"], batch["counts"]):
            totals[block_id.as_py()] += _decompress_counts(counts.as_py())
    yield _compress_blocks(totals)


def _allocate_count_blocks(size: int) -> np.ndarray:
    return np.zeros((-(-size // _BLOCK_CELLS), _BLOCK_CELLS), np.int64)


def _compress_blocks(blocks: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    compressed = list(map(zstandard.ZstdCompressor(level=1).compress, blocks.values()))
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)
