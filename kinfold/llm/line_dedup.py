"""Exact and near-duplicate line removal using an edit-distance similarity join (Li, Deng, Wang and Feng, 2011).

The edit threshold k grows with line length. Each line is split into k + 1 segments, so a near duplicate contains at
least one of them unchanged. Lines are joined on segment, length class and segment index, and candidate pairs are
verified with banded bit-parallel edit distance. Candidate generation shuffles only hashes and treats identical lines
as one.

Lines generated from the same template share its segments, which produces hot signatures. These are split further by
each line's rarest character trigrams, and any group still too large for one task is compared in tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    GOLDEN_RATIO,
    code_points,
    get_run_offsets,
    rebatch_by_key,
)
from kinfold.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    ASCII_WHITESPACE,
    document_key,
    bind_once,
    pack_row,
    sanitize_text,
    unpack_row,
)
from kinfold.llm.counts import count_cells
from kinfold.llm.edits import find_near_duplicate_lines
from kinfold.llm.fetching import fetch_texts
from kinfold.llm.jaccard import SimilarityConfig, are_similar
from kinfold.llm.scratch import self_contained
from kinfold.operators.frames import (
    select_without_pushdown,
    repartition_by_keys,
    union_by_name,
)
from kinfold.operators.joins import lookup_join
from kinfold.workspace import materialize

# Identifies a line in the corpus and defines the sort order of lines.
_LINE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "line_no"]

# Log2 of the number of hash buckets used to count trigrams for hot signatures.
_TRIGRAM_BITS = 21


@dataclass(frozen=True)
class LineDedupConfig:
    """Matching thresholds and partitioning settings for line deduplication.

    Attributes:
        max_edits: maximum number of code point insertions, deletions and substitutions.
        chars_per_edit: one edit is allowed per this many code points of the shorter line, up to ``max_edits``.
        tile_lines: approximate maximum number of lines per side of a tile, used when many distinct lines share a segment.
        copies: if set, remove all lines of a document that is this similar to a document it duplicates a line from,
            provided neither is more than 1.5 times as long as the other. Otherwise its edited lines would remain as
            fragments that no longer match any document.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    tile_lines: int = 512
    copies: SimilarityConfig | None = None

    def __post_init__(self):
        if not 0 <= self.max_edits <= 30 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must be from 0 to 30, and chars_per_edit at least 2."
            )

    def edits(self, length: int) -> int:
        """Return the edit threshold between a line of this length and one at least as long."""
        return min(length // self.chars_per_edit, self.max_edits)


def dedup_lines(
    docs: DataFrame,
    match: LineDedupConfig = LineDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every line that matches an earlier line in the corpus, even if that earlier line is also removed.

    Lines are split on line feeds and ordered by the integer ``key`` (nulls last, ties broken by text hash), then by
    position in the text. Blank lines and null texts are preserved. Every row is returned, with counts of removed
    lines in ``n_exact_lines`` and ``n_near_lines``. These overwrite existing columns of the same name; other columns
    and empty DataFrames pass through. Rows with the same key and text are treated as one document and get the same
    result. Texts and lines are compared in full, regardless of length.
    """
    texts = pack_row(docs, text=sanitize_text(text), **document_key(key, text)).drop(
        "row"
    )
    flagged_df = _join_without_broadcast(
        pack_row(docs, **document_key(key, text)),
        _find_duplicate_lines(texts, match),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )

    def remove_duplicates(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.concat("exact", "near")
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    original_text = F.col("row")[text]
    deduped_text = F.when(F.isnull("exact"), original_text).otherwise(
        bind_once(F.split(original_text, "\n"), remove_duplicates)
    )
    removed_counts = (
        F.coalesce(F.array_size(match_type), F.lit(0)).alias(f"n_{match_type}_lines")
        for match_type in ("exact", "near")
    )
    deduped_df = flagged_df.select(
        F.col("row").withField(text, deduped_text).alias("row"), *removed_counts
    )
    return unpack_row(deduped_df, "n_exact_lines", "n_near_lines")


def _join_without_broadcast(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint, since these lookups grow with the corpus and far exceed their stored size in memory."""
    return lookup_join(df, lookup_df.hint("merge"), on, how)


@self_contained
def _find_duplicate_candidates(texts: DataFrame, match: LineDedupConfig) -> DataFrame:
    """Return each document's exact-duplicate line numbers (``exact``) and near-duplicate candidates (``asked``).

    ``sources`` lists the similarly sized documents in which the exact duplicates first occur. Documents with no
    duplicates or candidates are omitted.
    """
    sized_df = texts.withColumn("bytes", F.octet_length("text"))
    exploded_df = sized_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "bytes",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    non_blank_df = exploded_df.filter(
        F.ltrim("line", F.lit(ASCII_WHITESPACE)) != ""
    ).withColumn("length", F.length("line"))
    digest = F.unhex(F.md5("line")).alias("digest")
    lines_df = materialize(
        _with_signatures(non_blank_df, match).select(
            *_LINE_KEY_COLUMNS, "bytes", digest, "signatures"
        )
    )
    first_occurrence = F.min(F.struct(*_LINE_KEY_COLUMNS, "bytes", "signatures")).alias(
        "first"
    )
    distinct_df = materialize(
        lines_df.groupBy("digest").agg(first_occurrence, F.count("*").alias("uses"))
    )

    duplicate_digests_df = distinct_df.filter(F.col("uses") > 1).select(
        "digest", F.col("first").dropFields("signatures").alias("first")
    )
    exact_df = _join_without_broadcast(
        lines_df, duplicate_digests_df, ["digest"]
    ).filter(F.struct(*_LINE_KEY_COLUMNS, "bytes") != F.col("first"))
    is_source_candidate = (F.col("bytes") / F.col("first.bytes")).between(
        2 / 3, 3 / 2
    ) & (F.col("mark") != F.col("first.mark"))
    source_key = F.when(
        is_source_candidate,
        F.struct(*(f"first.{name}" for name in DOCUMENT_KEY_COLUMNS)),
    )

    postings_df = distinct_df.select("first.*").select(
        *_LINE_KEY_COLUMNS, F.posexplode("signatures").alias("number", "signature")
    )
    shared_signatures_df = (
        postings_df.groupBy("signature")
        .agg(F.count("*").alias("lines"), F.min("number").alias("number"))
        .filter((F.col("lines") > 1) & (F.col("number") <= match.max_edits))
        .drop("number")
    )
    candidates_df = _join_without_broadcast(
        postings_df, materialize(shared_signatures_df), ["signature"]
    )
    result_dfs = [
        exact_df.select(
            *DOCUMENT_KEY_COLUMNS,
            F.col("line_no").alias("exact"),
            source_key.alias("sources"),
        ),
        candidates_df.select(
            *DOCUMENT_KEY_COLUMNS,
            F.struct("line_no", "signature", "lines").alias("asked"),
        ),
    ]
    # Collect into sets: a line of one repeated character emits the same signature more than once and must not match itself.
    return _collect_per_document(result_dfs, "exact", "sources", "asked")


def _collect_per_document(dfs: list[DataFrame], *columns: str) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(*(F.collect_set(column).alias(column) for column in columns))
    )


def _with_signatures(lines_df: DataFrame, match: LineDedupConfig) -> DataFrame:
    """Add ``signatures``: the hashes of each line's own segments, followed by the hashes of its probe substrings.

    A length class is an edit threshold and a segment width rounded down to three significant bits. A line only probes
    for lines of equal or slightly shorter length, so the rounding leaves very few classes to probe.
    """
    length = F.col("length")
    probe_positions = F.lit(
        [
            [list(position) for position in _get_probe_positions(edits)]
            for edits in range(match.max_edits + 1)
        ]
    )

    def get_length_class(length_diff: int) -> Column:
        edits = F.least(
            F.floor((length - length_diff) / match.chars_per_edit),
            F.lit(match.max_edits),
        )
        raw_width = F.floor((length - length_diff) / (edits + 1))
        width = raw_width - raw_width % F.pow(
            2, F.greatest(F.floor(F.log2(raw_width)) - 2, F.lit(0))
        )
        return F.when(
            edits >= max(length_diff, 1), F.array(edits.cast("int"), width.cast("int"))
        )

    def compute_signatures(length_class: Column) -> Column:
        edits, width = length_class[0], length_class[1]

        def hash_segment(position: Column) -> Column:
            segment, shift = position[0], position[1]
            start = F.when(2 * segment <= edits, width * segment).otherwise(
                length - width * (edits + 1 - segment)
            )
            return F.xxhash64(
                length_class, segment, F.substring("line", start + shift + 1, width)
            )

        return F.transform(probe_positions[edits], hash_segment)

    length_classes = F.array(*map(get_length_class, range(match.max_edits + 1)))
    signatures = F.flatten(
        F.transform(
            F.array_compact(F.array_distinct(length_classes)), compute_signatures
        )
    )
    return lines_df.withColumn("signatures", signatures)


def _get_probe_positions(edits: int) -> list[tuple[int, int]]:
    """Return the (segment, shift) pairs to probe, with zero shifts first.

    Some unchanged segment has no more edits than segments on either side of it, which bounds its shift relative to
    the nearer end of the line.
    """
    max_shifts = {
        segment: min(segment, edits - segment) for segment in range(edits + 1)
    }
    positions = [
        (segment, shift)
        for segment, max_shift in max_shifts.items()
        for shift in range(-max_shift, max_shift + 1)
    ]
    return sorted(positions, key=lambda position: position[1] != 0)


@self_contained
def _find_duplicate_lines(texts: DataFrame, match: LineDedupConfig) -> DataFrame:
    """Return the line numbers of ``exact`` and ``near`` duplicates for each document that has any."""
    candidates_df = _find_duplicate_candidates(texts, match)

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "asked",
            lambda candidate: candidate.withField("line", lines[candidate["line_no"]]),
        )

    candidate_texts_df = fetch_texts(
        texts, candidates_df.filter(F.size("asked") > 0)
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    lines_df = materialize(
        candidate_texts_df.select(
            *DOCUMENT_KEY_COLUMNS,
            F.inline(bind_once(F.split("text", "\n"), attach_line_text)),
        )
    )
    num_blocks = F.ceil(F.col("lines") / match.tile_lines)
    # Tiling replicates a line once per block, whereas splitting replicates it once per rare trigram.
    is_hot = num_blocks > _trigram_prefix_length(match.max_edits)
    if not lines_df.filter(is_hot).isEmpty():
        lines_df = union_by_name(
            [
                lines_df.filter(~is_hot),
                _split_hot_signatures(lines_df.filter(is_hot), match),
            ]
        )

    block_id = F.pmod(F.xxhash64(*_LINE_KEY_COLUMNS), num_blocks)
    tile_id = F.xxhash64(
        "signature", F.least(block_id, "other"), F.greatest(block_id, "other")
    ).alias("tile")
    tiles_df = lines_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(tile_id, *_LINE_KEY_COLUMNS, "line")
    verify = partial(_verify_tiles, match)
    near_df = (
        repartition_by_keys(tiles_df, "tile")
        .sortWithinPartitions("tile", *_LINE_KEY_COLUMNS)
        .mapInArrow(verify, tiles_df.select(*_LINE_KEY_COLUMNS).schema)
    )
    duplicate_dfs = [
        candidates_df.select(*DOCUMENT_KEY_COLUMNS, F.explode("exact").alias("exact")),
        near_df.withColumnRenamed("line_no", "near"),
    ]
    if match.copies:
        duplicate_dfs.append(
            _find_near_duplicate_doc_lines(texts, candidates_df, match.copies)
        )
    return _collect_per_document(duplicate_dfs, "exact", "near").withColumn(
        "near", F.array_except("near", "exact")
    )


def _find_near_duplicate_doc_lines(
    texts: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, as ``near``, all non-blank line numbers of documents that are similar to one of their sources."""
    pairs_df = candidates_df.select(
        F.struct(*DOCUMENT_KEY_COLUMNS).alias("copy"),
        F.explode("sources").alias("source"),
    )
    doc_keys_df = materialize(
        pairs_df.select(F.inline(F.array("copy", "source"))).distinct()
    )
    doc_texts_df = materialize(
        fetch_texts(texts, doc_keys_df)
        .select(F.struct(*DOCUMENT_KEY_COLUMNS).alias("document"), "text")
        .distinct()
    )
    for side in ("copy", "source"):
        pairs_df = _join_without_broadcast(
            pairs_df, doc_texts_df.toDF(side, f"{side}_text"), [side]
        )
    # A source with many copies is a skewed join key, so repartition before comparing.
    text_pairs_df = select_without_pushdown(
        repartition_by_keys(pairs_df, "copy"), "copy.*", "copy_text", "source_text"
    )
    duplicate_docs_df = text_pairs_df.filter(
        are_similar(F.col("copy_text"), F.col("source_text"), similarity)
    )
    lines_df = duplicate_docs_df.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("copy_text", "\n")).alias("near", "line"),
    )
    return lines_df.filter(F.ltrim("line", F.lit(ASCII_WHITESPACE)) != "").drop("line")


def _trigram_prefix_length(edits: int) -> int:
    """Return the prefix filter length.

    An edit changes at most three trigrams, so near duplicates share at least one among this many of their rarest.
    """
    return 3 * edits + 1


def _split_hot_signatures(hot_df: DataFrame, match: LineDedupConfig) -> DataFrame:
    """Refine each signature with its line's rare trigrams and their approximate positions (Xiao, Wang and Lin, 2008)."""

    def hash_trigrams(signature: int, line: str) -> np.ndarray:
        # Padding ensures that even the shortest line has a trigram unaffected by edits.
        codes = code_points(line + "\n\n\n").astype(np.int64)
        return ((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]) ^ signature).view(
            np.uint64
        ) * GOLDEN_RATIO

    def get_trigram_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return (
            np.concatenate(list(map(hash_trigrams, *batch.to_pydict().values())))
            >> 64 - _TRIGRAM_BITS
        )

    trigram_counts = count_cells(
        hot_df.selectExpr("signature", "line AS text"),
        get_trigram_buckets,
        2**_TRIGRAM_BITS,
    )
    broadcast_counts = hot_df.sparkSession.sparkContext.broadcast(
        trigram_counts.astype(np.float32)
    )

    def refine_signature(signature: int, line: str) -> np.ndarray:
        hashes = hash_trigrams(signature, line)
        rarest_first = np.lexsort(
            (hashes, broadcast_counts.value[hashes >> 64 - _TRIGRAM_BITS])
        )
        positions = rarest_first[: _trigram_prefix_length(match.edits(len(line)))]
        position_buckets = np.add.outer([0, match.max_edits], positions) // (
            4 * match.max_edits + 1
        )
        return np.unique(hashes[positions].view(np.int64) + position_buckets)

    @F.arrow_udf("array<long>")
    def refine_signatures_udf(signatures: pa.Array, lines: pa.Array) -> pa.Array:
        return pa.array(
            map(refine_signature, signatures.to_pylist(), lines.to_pylist()),
            pa.list_(pa.int64()),
        )

    refined_df = materialize(
        hot_df.drop("lines").withColumn(
            "signature", refine_signatures_udf("signature", "line")
        )
    )
    refined_df = refined_df.withColumn("signature", F.explode("signature"))
    group_sizes_df = refined_df.groupBy("signature").agg(F.count("*").alias("lines"))
    return _join_without_broadcast(
        refined_df, group_sizes_df.filter(F.col("lines") > 1), ["signature"]
    )


def _verify_tiles(
    match: LineDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_tile_duplicates(tile: list[str]) -> set[int]:
        # Lines never probe for longer ones, so the shortest line gives the edit threshold of the tile's length class.
        return find_near_duplicate_lines(tile, match.edits(min(map(len, tile))))

    for batch in rebatch_by_key(batches, "tile"):
        lines, tile_bounds = batch["line"].to_pylist(), pairwise(
            get_run_offsets(batch["tile"].to_numpy()).tolist()
        )
        duplicate_indices = [
            start + index
            for start, end in tile_bounds
            for index in find_tile_duplicates(lines[start:end])
        ]
        yield from batch.select(_LINE_KEY_COLUMNS).take(
            pa.array(duplicate_indices, pa.int64())
        ).to_batches()
