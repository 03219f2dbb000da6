"""An exact Jaccard self-join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

1. Count all shingles in a distributed table to get a global rarest-first ordering. Documents with identical shingle
   sets collapse into one *node*, whose *postings* are the prefix shingles that also occur in other documents.
2. For any two similar nodes, the first shared shingle occurs early enough in the smaller one that it could still
   match a set of its own size. Only those postings are *indexed*; the rest are probe-only.
3. Apply the length and positional filters to the postings: pairwise for rare shingles, and against aggregates of the
   indexed postings for frequent ones. This prunes pages that share a template but cannot reach the threshold.
4. For each remaining shingle, assign its nodes to the *bucket* (the ``meeting`` column) of its most representative
   indexed node, the *hub*. A large cluster of near duplicates has only a few hubs, and nodes that are already
   connected through them need not be compared with each other.
5. Only then fetch the texts and compare them in bounded-size tiles, where the suffix filter also applies.

Each pair of nodes is verified at most once, in the first bucket they share. Shingle counts and the choice of hubs
affect only performance, never the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    concat_ranges,
    get_run_offsets,
    iter_slices_by_size,
    rebatch_by_key,
)
from kinfold.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_row,
    sanitize_text,
    unpack_row,
)
from kinfold.llm.commonness import (
    FrequencyLookup,
    quantize_counts,
    map_with_frequency_levels,
)
from kinfold.llm.fetching import fetch_texts
from kinfold.llm.ordering import deduplicate_by_document_key
from kinfold.llm.scratch import self_contained
from kinfold.llm.shingles import ComparisonHistory, ShingleSets, find_spanning_edges
from kinfold.operators.frames import (
    most_frequent_per_key,
    repartition_by_keys,
    union_by_name,
)
from kinfold.operators.graphs import connected_components
from kinfold.operators.joins import lookup_join
from kinfold.workspace import materialize

# Approximate maximum document frequency of a rare shingle. This bounds the number of candidate pairs per posting.
_RARE_DOC_FREQUENCY = 8

# Per-row overhead in a chunk, excluding the text.
_ROW_BYTES = 64

_SIGNATURE_SCHEMA = "id long, mark long, digest binary, size long, lone long, rare long, typical long, postings array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partitioning settings for the similarity join.

    Each document is represented by its set of distinct word shingles, after splitting on ASCII whitespace and
    lowercasing A-Z. A text with fewer than ``shingle_words`` words is a single shingle. A null text, or one without
    words, has an empty set and matches nothing.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum Jaccard similarity for two documents to match.
        chunk_bytes: approximate maximum bytes of text per chunk when counting shingles.
        tile_documents: approximate maximum number of documents on each side of a tile.
        tile_shingles: approximate maximum number of shingles on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_bytes: int = 1 << 22
    tile_documents: int = 512
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10_000)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``component_size`` of each row.

    Clusters are the connected components of the similarity graph. A component's ID is its smallest key, which is
    null only if all its keys are null. Duplicate rows match like any other identical texts. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    clusters = _assign_components(_prepare_texts(docs, key, text), similarity)
    return clusters.select(
        F.col("key").alias(key), "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest key (nulls last) in each :func:`cluster_near_duplicates` component.

    Ties are broken by a hash of the text. Among rows with the same key and text, even an empty text, an arbitrary
    one is kept.
    """
    clusters = _assign_components(_prepare_texts(docs, key, text), similarity)
    duplicate_keys = materialize(
        clusters.filter("NOT is_first").select(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    return unpack_row(
        deduplicate_by_document_key(pack_row(docs, **document_key(key, text))).join(
            duplicate_keys, DOCUMENT_KEY_COLUMNS, "anti"
        )
    )


def are_similar(
    one: Column, other: Column, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Return a boolean column indicating whether two text columns meet the Jaccard similarity threshold."""
    numerator, denominator = similarity.ratio.as_integer_ratio()

    @F.arrow_udf("boolean")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_columns in batches:
            for row_slice in iter_slices_by_size(
                sum(pc.binary_length(texts).to_numpy() for texts in text_columns),
                CHUNK_BYTES,
            ):
                left, right = (
                    ShingleSets.of(texts[row_slice], similarity.shingle_words)
                    for texts in text_columns
                )
                overlap = left.overlaps(right)
                yield pa.array(
                    (overlap > 0)
                    & (
                        overlap * (numerator + denominator)
                        >= (left.sizes + right.sizes) * numerator
                    )
                )

    return compare(sanitize_text(one), sanitize_text(other))


def _prepare_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return pack_row(
        docs, key=F.col(key), text=sanitize_text(text), **document_key(key, text)
    ).drop("row")


@self_contained
def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = materialize(
        texts.select(
            "key",
            *DOCUMENT_KEY_COLUMNS,
            (F.octet_length("text") + _ROW_BYTES).alias("bytes"),
        )
    )
    texts = deduplicate_by_document_key(texts.drop("key"))
    signatures = materialize(
        _compute_prefix_signatures(
            texts, rows.agg(F.sum("bytes")).first()[0] or 0, similarity
        )
    )
    # Materialize node IDs as they are assigned, so that retried tasks see the same IDs.
    distinct_signatures = signatures.filter(F.col("size") > 0).dropDuplicates(
        ["digest"]
    )
    nodes = materialize(
        distinct_signatures.withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_links(texts, nodes, similarity))

    labels = nodes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("label")
    )
    labelled = lookup_join(
        lookup_join(rows, signatures, DOCUMENT_KEY_COLUMNS), labels, ["digest"], "left"
    )
    component_stats = labelled.groupBy("label").agg(
        F.min("key").alias("lowest"),
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
        F.count("*").alias("rows"),
    )
    return lookup_join(labelled, component_stats, ["label"], "left").select(
        "key",
        *DOCUMENT_KEY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "key").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
        F.coalesce(
            F.col("first") == F.struct(*DOCUMENT_KEY_COLUMNS), F.lit(True)
        ).alias("is_first"),
    )


def _compute_prefix_signatures(
    texts: DataFrame, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Replace each text with the ``digest`` and ``size`` of its shingle set and a summary of its prefix.

    A prefix starts with the shingles unique to the document, counted in ``lone``, followed by its ``postings``.
    ``rare`` counts the rare shingles in the whole prefix. ``typical`` is the prefix's scaled mean frequency level:
    the higher it is, the more representative the document is of its near duplicates.
    """

    def build_shingle_sets(chunk: pa.Table) -> ShingleSets:
        return ShingleSets.of(chunk["text"].combine_chunks(), similarity.shingle_words)

    def compute_signatures(chunk: pa.Table, lookup_levels: FrequencyLookup) -> pa.Table:
        sets = build_shingle_sets(chunk)
        levels = lookup_levels(sets.hashes)
        prefix_lengths = sets.prefix_lengths(similarity.ratio)
        prefix_indices = sets.rare_first(levels)[
            concat_ranges(sets.bounds[:-1], prefix_lengths)
        ]
        hashes = sets.hashes[prefix_indices].view(np.int64)
        levels = levels[prefix_indices]
        offsets = lengths_to_offsets(prefix_lengths)

        def sum_per_prefix(values: np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(values)[offsets])

        return pa.table(
            {
                **{name: chunk[name] for name in DOCUMENT_KEY_COLUMNS},
                "digest": sets.digests(),
                "size": sets.sizes,
                "lone": sum_per_prefix(levels == 0),
                "rare": sum_per_prefix(levels <= quantize_counts(_RARE_DOC_FREQUENCY)),
                "typical": sum_per_prefix(levels) * 64 // np.maximum(prefix_lengths, 1),
                "postings": pa.ListArray.from_arrays(
                    lengths_to_offsets(levels > 0)[offsets], hashes[levels > 0]
                ),
            }
        )

    num_chunks = max(
        total_bytes // similarity.chunk_bytes,
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    chunked = texts.withColumn(
        "chunk", F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS), F.lit(num_chunks))
    )
    return map_with_frequency_levels(
        chunked,
        num_chunks,
        lambda chunk: build_shingle_sets(chunk).hashes,
        compute_signatures,
        _SIGNATURE_SCHEMA,
    )


def _links(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``a``, ``b``) with the same connected components as the full similarity graph."""
    memberships = _build_bucket_memberships(nodes, similarity)
    large_buckets = materialize(
        memberships.groupBy("meeting")
        .agg(_strips(similarity))
        .filter("strips > 1")
        .select("meeting")
    )
    small, large = (
        lookup_join(memberships, large_buckets, ["meeting"], how)
        for how in ("anti", "semi")
    )
    # Compare all pairs in buckets that fit in one tile. In larger buckets, first compare each node with the hub only,
    # under a negative bucket ID.
    small = small.withColumns(
        {"indexed": F.lit(True), "part": F.lit(0), "side": F.lit(0)}
    )
    is_hub = F.col("node") == F.col("meeting")
    hub_comparisons = large.withColumns(
        {
            "meeting": -1 - F.col("meeting"),
            "indexed": is_hub,
            "part": F.lit(0),
            "side": F.when(is_hub, -1).otherwise(1),
        }
    )

    buckets_by_node = (
        union_by_name([small, large, hub_comparisons])
        .groupBy("node")
        .agg(F.collect_list(F.struct("meeting", "indexed")))
    )
    candidate_nodes = materialize(
        nodes.select("node", *DOCUMENT_KEY_COLUMNS).join(
            buckets_by_node.toDF("node", "agenda"), "node"
        )
    )
    verify = partial(
        _verify_candidates,
        similarity,
        materialize(fetch_texts(texts, candidate_nodes).drop(*DOCUMENT_KEY_COLUMNS)),
    )
    if large_buckets.isEmpty():
        return verify(small)
    hub_components = materialize(
        connected_components(verify(hub_comparisons)).select("node", "component")
    )
    remaining = materialize(
        union_by_name([small, _plan_remaining_comparisons(large, hub_components)])
    )
    return union_by_name([hub_components.toDF("a", "b"), verify(remaining)])


@self_contained
def _build_bucket_memberships(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per bucket (``meeting``) and node, with its ``size`` and whether any posting is ``indexed``."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    postings = nodes.select(
        "*", F.posexplode("postings").alias("place", "shingle")
    ).select(
        "shingle",
        "node",
        "size",
        # Positional filter: the largest set size the node can match if this is the first shared shingle.
        F.expr(
            f"(size - lone - place) * {numerator + denominator} div {numerator} - size"
        ).alias("reach"),
        F.expr("size - rare").alias("rest"),
        F.expr("lone + place < rare").alias("is_rare"),
        (
            F.shiftleft("typical", 48) + F.shiftrightunsigned(F.xxhash64("digest"), 16)
        ).alias("standing"),
    )
    postings = union_by_name(
        [
            _find_first_shared_postings(postings.filter("is_rare"), similarity),
            postings.filter("NOT is_rare"),
        ]
    )
    postings = materialize(postings.drop("rest", "is_rare")).withColumn(
        "indexed", F.col("reach") >= F.col("size")
    )

    def if_indexed(name: str) -> Column:
        return F.when(F.col("indexed"), F.col(name))

    index = postings.groupBy("shingle").agg(
        F.max_by("node", if_indexed("standing")).alias("meeting"),
        F.min(if_indexed("size")).alias("smallest"),
        F.max(if_indexed("reach")).alias("farthest"),
        (F.min("node") < F.max("node")).alias("is_shared"),
    )
    bucketed = lookup_join(
        postings,
        materialize(index.filter("is_shared AND meeting IS NOT NULL")),
        ["shingle"],
    )
    candidates = bucketed.filter("smallest <= reach AND size <= farthest")
    return candidates.groupBy("meeting", "node", "size").agg(
        F.bool_or("indexed").alias("indexed")
    )


def _find_first_shared_postings(
    rare: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return both postings of the first shared shingle for each pair of nodes that passes the filters."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    x, y = F.col("x"), F.col("y")
    postings = rare.select("shingle", F.struct("*").alias("x"))
    passes_length_filter = (
        F.greatest(x.size, y.size) * numerator <= F.least(x.size, y.size) * denominator
    )
    joined = postings.join(
        postings.toDF("shingle", "y").hint("merge"), "shingle"
    ).filter((x.node < y.node) & passes_length_filter)
    first_shared = F.max_by(F.struct(x, y), x.reach).alias("first")
    pairs = joined.groupBy(x.node, y.node).agg(
        first_shared, F.count("*").alias("shared")
    )
    # Any further overlap must lie in the remainder of the set whose rare shingles end first.
    max_overlap = F.col("shared") + F.greatest(x.rest, y.rest)
    is_candidate = (
        (x.size <= y.reach)
        & (y.size <= x.reach)
        & (max_overlap * (numerator + denominator) >= (x.size + y.size) * numerator)
    )
    return (
        pairs.select("first.*", "shared")
        .filter(is_candidate)
        .select(F.inline(F.array(x, y)))
    )


def _plan_remaining_comparisons(
    crowded: DataFrame, hub_components: DataFrame
) -> DataFrame:
    """Plan the comparisons still needed in each large bucket after the hub comparisons.

    Pairs are skipped if both nodes are in the bucket's largest known component (``settled``) or both are probe-only.
    """
    memberships = crowded.join(hub_components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    largest_components = most_frequent_per_key(
        memberships.groupBy("meeting", "component").count(),
        ["meeting"],
        ["component"],
        "count",
    )
    memberships = lookup_join(
        memberships,
        largest_components.select("meeting", F.col("component").alias("settled")),
        ["meeting"],
    )

    def build_assignments(*parts_and_sides: tuple[int, int]) -> Column:
        return F.array(
            *(
                F.expr(f"struct({part} AS part, {side} AS side)")
                for part, side in parts_and_sides
            )
        )

    is_unresolved = F.col("component") != F.col("settled")
    is_indexed = F.col("indexed")
    assignments = (
        F.when(is_unresolved & is_indexed, build_assignments((0, 0), (1, -1)))
        .when(is_unresolved, build_assignments((1, 1), (2, -1)))
        .when(is_indexed, build_assignments((1, 1), (2, 1)))
        .otherwise(build_assignments((1, 1)))
    )
    return memberships.select("meeting", "node", "size", F.inline(assignments))


def _strips(similarity: SimilarityConfig) -> Column:
    required_strips = F.greatest(
        F.count("*") / similarity.tile_documents,
        F.sum("size") / similarity.tile_shingles,
    )
    return F.least(F.ceil(required_strips), F.count("*")).alias("strips")


def _verify_candidates(
    similarity: SimilarityConfig, members: DataFrame, seats: DataFrame
) -> DataFrame:
    """Compare ``side`` -1 with side 1, and side 0 with itself, tile by tile within each ``part`` of a bucket."""
    tiles = lookup_join(_tiles(seats, similarity), members.hint("merge"), ["node"])
    earlier_buckets = F.filter(
        "agenda", lambda entry: entry["meeting"] < F.col("meeting")
    ).alias("past")
    tiles = repartition_by_keys(
        tiles.select("tile", "side", "node", "text", earlier_buckets), "tile"
    ).sortWithinPartitions("tile", "node")
    return tiles.mapInArrow(partial(_find_edges_in_tiles, similarity), "a long, b long")


def _tiles(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash each side into strips and return one row per node for every ``tile`` (pair of strips) it belongs to."""
    group_keys = ["meeting", "part", "side"]
    sides = (
        seats.groupBy(*group_keys)
        .agg(_strips(similarity), F.count("*").alias("seats"))
        .filter("side != 0 OR seats > 1")
    )
    opposite_sides = sides.selectExpr(
        "meeting", "part", "-side AS side", "strips AS other_strips"
    )
    own_strip = F.struct("side", F.pmod(F.xxhash64("node"), "strips").alias("strip"))
    other_strip = F.struct((-F.col("side")).alias("side"), "strip")
    return (
        lookup_join(seats, sides.join(opposite_sides, group_keys), group_keys)
        .withColumn("strip", F.explode(F.sequence(F.lit(0), F.col("other_strips") - 1)))
        .select(
            F.xxhash64(
                "meeting",
                "part",
                F.least(own_strip, other_strip),
                F.greatest(own_strip, other_strip),
            ).alias("tile"),
            F.when(own_strip < other_strip, -1)
            .when(own_strip > other_strip, 1)
            .otherwise(0)
            .alias("side"),
            "meeting",
            "node",
        )
    )


def _find_edges_in_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    threshold = similarity.ratio
    for rows in rebatch_by_key(batches, "tile"):
        nodes = rows["node"].to_numpy()
        sides = rows["side"].to_numpy()
        edges = []
        for start, end in pairwise(get_run_offsets(rows["tile"].to_numpy()).tolist()):
            texts, earlier_buckets = (
                rows[name][start:end].combine_chunks() for name in ("text", "past")
            )
            sets = ShingleSets.of(texts, similarity.shingle_words)
            tile_edges = find_spanning_edges(
                sets, sides[start:end], threshold, ComparisonHistory(earlier_buckets)
            )
            edges += [(start + left, start + right) for left, right in tile_edges]
        yield pa.record_batch(
            list(nodes[np.array(edges, np.int64).reshape(-1, 2).T]), ["a", "b"]
        )
