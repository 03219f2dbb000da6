"""Corpus-wide hash frequencies, computed with a distributed count table that scales with the corpus.

Rows are grouped into *chunks* of bounded size. Each chunk requests every distinct hash once, however many of its rows
contain it, which avoids hot keys. Each *bucket* of the table sums the requested counts for its range of hashes and
responds with one byte per hash. Requests and responses are shuffled as packed binary, one row per chunk and bucket.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinfold.llm.arrays import lengths_to_offsets, get_run_offsets
from kinfold.operators.frames import repartition_by_keys

# Maps each of a chunk's hashes to its frequency level.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to one-byte log-scale levels: 0 for a single occurrence, plus 8 for every doubling."""
    return np.minimum(np.log2(counts) * 8, 255).astype(np.uint8)


def map_with_frequency_levels(
    df: DataFrame,
    num_buckets: int,
    get_hashes: Callable[[pa.Table], np.ndarray],
    func: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each ``chunk``'s rows and a lookup of the corpus-wide frequency levels of their 64-bit hashes.

    Each bucket has 2**32 cells, stored sparsely. The few hashes that collide in a cell share its count, and each chunk
    reports at most 65,535 occurrences. Levels are therefore approximate, but consistent across chunks.
    """

    def hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * num_buckets >> 32 << 32 | hashes.astype(np.uint32)

    def build_requests(chunk: pa.Table) -> pa.Table:
        cells, counts = np.unique(
            hashes_to_cells(get_hashes(chunk)), return_counts=True
        )
        offsets = get_run_offsets(cells >> 32)
        return pa.table(
            {
                "chunk": np.full(len(offsets) - 1, chunk["chunk"][0].as_py()),
                "bucket": (cells[offsets[:-1]] >> 32).view(np.int64),
                "cells": _pack_lists(cells.astype(np.uint32), offsets),
                "counts": _pack_lists(
                    np.minimum(counts, 2**16 - 1).astype(np.uint16), offsets
                ),
            }
        )

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        levels, _ = _unpack_lists(responses.sort_by("bucket")["levels"], np.uint8)
        return func(
            chunk,
            lambda hashes: levels[
                np.unique(hashes_to_cells(hashes), return_inverse=True)[1]
            ],
        )

    # Building the requests and processing the chunks reuse the same shuffle of the input.
    chunks = repartition_by_keys(df, "chunk").groupBy("chunk")
    requests_df = repartition_by_keys(
        chunks.applyInArrow(
            build_requests, "chunk long, bucket long, cells binary, counts binary"
        ),
        "bucket",
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _lookup_bucket_levels, "chunk long, bucket long, levels binary"
    )
    return chunks.cogroup(
        repartition_by_keys(responses_df, "chunk").groupBy("chunk")
    ).applyInArrow(process_chunk, schema)


def _lookup_bucket_levels(questions: pa.Table) -> pa.Table:
    (cells, offsets), (counts, _) = _unpack_lists(
        questions["cells"], np.uint32
    ), _unpack_lists(questions["counts"], np.uint16)
    _, inverse_indices = np.unique(cells, return_inverse=True)
    levels = quantize_counts(np.bincount(inverse_indices, counts))[inverse_indices]
    return questions.select(["chunk", "bucket"]).append_column(
        "levels", _pack_lists(levels, offsets)
    )


def _pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize numeric lists to binary. Avoids per-list work, since lists get shorter as the bucket count grows."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_lists(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays(
            [0, len(packed)], packed.combine_chunks().cast(pa.binary())
        ),
        b"",
    )
    values = np.frombuffer(concatenated[0].as_buffer(), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(packed).to_numpy() // values.itemsize
    )
