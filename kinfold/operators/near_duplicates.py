"""Near-duplicate detection: a self-join on the Jaccard similarity of character trigrams."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.operators.frames import select_without_pushdown, repartition_by_keys
from kinfold.operators.joins import lookup_join, pair_join
from kinfold.session import get_shuffle_partitions
from kinfold.workspace import materialize

MIN_SIMILARITY = 0.8

# Two texts at MIN_SIMILARITY share at least one band with probability 1 - (1 - 0.8**8)**32 = 99.7%.
_NUM_BANDS = 32
_HASHES_PER_BAND = 8

SMALL_BUCKET_SIZE = 32

# One bucket member: the low bits of the bucket key and of the text ID. The enclosing packed row stores the key's shard
# and the ID's high bits (page). Key collisions only merge buckets, which adds about one candidate per 10,000 members.
_MEMBER_DTYPE = np.dtype([("key", "<u4"), ("id", "<u2")])
_MEMBERS_PER_SHARD = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_similar_pairs(
    texts: DataFrame, small_bucket_size: int = SMALL_BUCKET_SIZE
) -> DataFrame:
    """Return the pairs (``left_text``, ``right_text``) whose exact ``similarity`` is at least ``MIN_SIMILARITY``.

    ``texts`` must contain distinct ``text`` values of at least three characters. Candidates come from MinHash LSH,
    so a few pairs per thousand are missed, but there are no false positives. Buckets with more than
    ``small_bucket_size`` texts use prefix filtering to compare only texts that share a rare trigram, which loses
    no additional pairs.
    """
    indexed_texts = materialize(
        texts.select("text", F.monotonically_increasing_id().alias("id"))
    )
    colliding_buckets = materialize(_find_colliding_buckets(indexed_texts))

    small_buckets = colliding_buckets.filter(F.col("count") <= small_bucket_size)
    left_df, right_df = (
        small_buckets.select("bucket", F.col("id").alias(f"{side}_id"))
        for side in ("left", "right")
    )
    candidates = (
        left_df.join(right_df, "bucket")
        .filter(F.col("left_id") < F.col("right_id"))
        .drop("bucket")
    )
    large_buckets = colliding_buckets.filter(F.col("count") > small_bucket_size)
    if not large_buckets.isEmpty():
        candidates = candidates.union(
            _generate_prefix_candidates(
                large_buckets.join(indexed_texts.select("id", "text"), "id")
            )
        )

    pairs = candidates.distinct()
    for side in ("left", "right"):
        text_lookup = indexed_texts.select(
            F.col("id").alias(f"{side}_id"), F.col("text").alias(f"{side}_text")
        )
        pairs = lookup_join(pairs, text_lookup, [f"{side}_id"])
    pairs = pairs.withColumns(
        {
            "left": _extract_trigrams("left_text"),
            "right": _extract_trigrams("right_text"),
        }
    )
    similarity = F.size(F.array_intersect("left", "right")) / F.size(
        F.array_union("left", "right")
    )
    scored_pairs = select_without_pushdown(
        pairs, "left_text", "right_text", similarity.alias("similarity")
    )
    return scored_pairs.filter(F.col("similarity") >= MIN_SIMILARITY)


def _extract_trigrams(text_col: str) -> Column:
    """Return every substring of three code points, including duplicates."""
    return F.regexp_extract_all(text_col, F.lit("(?s)(?=(...))."))


def _generate_prefix_candidates(members: DataFrame) -> DataFrame:
    """Return the pairs within each bucket that share one of their rarest trigrams in that bucket (prefix filtering).

    Similar texts have so many trigrams in common that their prefixes must overlap under any fixed ordering, and
    an even shorter prefix suffices for the smaller text (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). Trigrams common to the whole bucket sort last and so generate no candidates.
    """
    trigram_sets = select_without_pushdown(
        members,
        "bucket",
        "id",
        F.array_distinct(_extract_trigrams("text")).alias("grams"),
    )
    trigrams = materialize(
        trigram_sets.selectExpr(
            "bucket", "id", "size(grams) AS size", "explode(grams) AS gram"
        )
    )
    frequency_window = Window.partitionBy("bucket", "id").orderBy("count", "gram")
    ranked_trigrams = lookup_join(
        trigrams, trigrams.groupBy("bucket", "gram").count(), ["bucket", "gram"]
    ).withColumn(
        "share_left",
        (F.col("size") - F.row_number().over(frequency_window) + 1) / F.col("size")
        + 1e-9,
    )
    prefixes = materialize(
        ranked_trigrams.filter(
            (F.col("share_left") >= MIN_SIMILARITY) & (F.col("count") > 1)
        )
    )
    shorter_prefixes = prefixes.filter(
        F.col("share_left") >= 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    )
    prefix_matches = pair_join(
        shorter_prefixes.select(
            "bucket", "gram", F.struct("size", "id").alias("smaller")
        ),
        prefixes.select("bucket", "gram", F.struct("size", "id").alias("larger")),
        ["bucket", "gram"],
    )
    return prefix_matches.filter(F.col("smaller") < F.col("larger")).select(
        F.least("smaller.id", "larger.id").alias("left_id"),
        F.greatest("smaller.id", "larger.id").alias("right_id"),
    )


def _find_colliding_buckets(indexed_texts: DataFrame) -> DataFrame:
    """Return one row per ``id`` in each ``bucket`` with more than one text, along with the bucket's ``count``.

    Nearly all buckets contain a single text, so members are shuffled once, packed into binary by shard, and only
    the colliding ones are expanded into rows.
    """
    shards = max(
        get_shuffle_partitions(indexed_texts.sparkSession),
        indexed_texts.count() * _NUM_BANDS // _MEMBERS_PER_SHARD,
    )
    packed_df = indexed_texts.mapInArrow(
        partial(_pack_members, shards), "shard bigint, page bigint, members binary"
    )
    by_shard = repartition_by_keys(packed_df, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        _unpack_colliding_buckets, "bucket bigint, id bigint, count bigint"
    )


def _pack_members(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        band_keys = _compute_band_keys(batch["text"].to_pylist())
        for page in np.unique(ids >> 16):
            page_mask = ids >> 16 == page
            page_keys = band_keys[page_mask].ravel()
            members = np.empty(len(page_keys), _MEMBER_DTYPE)
            members["key"], members["id"] = page_keys & 0xFFFFFFFF, np.repeat(
                ids[page_mask] & 0xFFFF, _NUM_BANDS
            )
            member_shards = (page_keys >> 32) % shards
            sort_order = np.argsort(member_shards)
            shard_ids, start_offsets = np.unique(
                member_shards[sort_order], return_index=True
            )
            payloads = [
                chunk.tobytes()
                for chunk in np.split(members[sort_order], start_offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "page": np.full(len(shard_ids), page),
                    "members": payloads,
                }
            )


def _unpack_colliding_buckets(packs: pa.Table) -> pa.Table:
    payloads = packs["members"].to_pylist()
    members = np.frombuffer(b"".join(payloads), _MEMBER_DTYPE)
    pages = np.repeat(
        packs["page"].to_numpy(),
        [len(payload) // _MEMBER_DTYPE.itemsize for payload in payloads],
    )
    _, bucket_indices, counts = np.unique(
        members["key"], return_inverse=True, return_counts=True
    )
    collision_mask = counts[bucket_indices] > 1
    buckets = packs["shard"][0].as_py() << 32 | members["key"][collision_mask].astype(
        np.int64
    )
    ids = pages[collision_mask] << 16 | members["id"][collision_mask]
    return pa.table(
        {"bucket": buckets, "id": ids, "count": counts[bucket_indices[collision_mask]]}
    )


def _compute_band_keys(texts: list[str]) -> np.ndarray:
    """Compute one LSH bucket key per text and band, vectorized over the whole batch."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    end_offsets = np.cumsum([len(text) for text in texts])
    trigrams = (
        code_points << np.uint64(42)
        | np.roll(code_points, -1) << np.uint64(21)
        | np.roll(code_points, -2)
    )
    # Drop the trigrams at the last two positions of each text, which would span into the next text.
    trigrams = (
        np.delete(trigrams, np.concatenate([end_offsets - 2, end_offsets - 1]))
        * _HASH_MULTIPLIER
    )
    trigrams = (
        (trigrams ^ trigrams >> np.uint64(32)) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.uint32)
    start_offsets = np.append(0, end_offsets[:-1]) - 2 * np.arange(len(texts))

    multipliers = (
        np.random.RandomState(0).randint(
            2**32, size=(_NUM_BANDS, _HASHES_PER_BAND), dtype=np.uint32
        )
        | 1
    )
    band_keys = np.empty((len(texts), _NUM_BANDS), np.uint64)
    for band in range(_NUM_BANDS):
        band_key = np.full(len(texts), band, np.uint64)
        for multiplier in multipliers[band]:
            band_key = band_key * _HASH_MULTIPLIER + np.minimum.reduceat(
                trigrams * multiplier, start_offsets
            )
        band_keys[:, band] = band_key
    return band_keys.view(np.int64)
