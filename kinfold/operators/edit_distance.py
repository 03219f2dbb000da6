"""An exact edit-distance self-join that avoids all-pairs comparison within a block."""

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.frames import repartition_by_keys, union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.operators.screens import Screen
from kinfold.workspace import materialize

# The ways two edits can produce a text of equal or greater length, as (length increase, shift of the substring
# between the edits). The last three apply only if there is such a substring.
_ALIGNMENTS = ((0, 0), (1, 0), (2, 1), (0, -1), (0, 1), (1, 1))


def find_pairs_within_two_edits(
    texts: DataFrame, block_keys: Sequence[str], hot_key_factor: int = 12
) -> DataFrame:
    """Return all pairs ``left_text`` < ``right_text`` in the same block with an edit distance of at most two.

    ``texts`` must contain distinct rows of ``block_keys`` and ``text``, and is read several times.

    When a text is split into segments, two edits change at most two of them. Each way of masking two segments
    gives a signature, and only texts that share a signature are compared. The first pass uses three segments, which
    gives a few coarse signatures. Texts that share a hot signature are split again into twice as many segments until
    comparing is cheaper than splitting further, at about ``hot_key_factor * num_segments**2`` texts per signature.

    Most signatures match no other text. They are filtered out by hash alone, before any text is shuffled.
    """
    pair_dfs, num_segments = [], 3
    while True:
        index = _generate_signatures(
            texts, block_keys, num_segments, _ALIGNMENTS[:1]
        ).drop("way")
        shifted = (
            _generate_signatures(texts, block_keys, num_segments, _ALIGNMENTS)
            .filter(F.col("way") > 0)
            .drop("way")
        )
        counts = materialize(
            index.groupBy("signature").count().filter(F.col("count") > 1)
        )
        index_filter = Screen.of(
            index, ["signature"], texts.count() * comb(num_segments, 2)
        )
        probes = materialize(
            union_by_name(
                [
                    Screen.of(counts, ["signature"]).passed(index),
                    index_filter.passed(shifted),
                ]
            )
        )
        index = Screen.of(probes, ["signature"]).passed(index)
        hot_keys = materialize(
            counts.filter(F.col("count") > hot_key_factor * num_segments**2).select(
                "signature"
            )
        )
        if hot_keys.isEmpty():
            return union_by_name(
                [*pair_dfs, _join_and_verify_candidates(index, probes, block_keys)]
            ).distinct()
        pair_dfs.append(
            _join_and_verify_candidates(
                lookup_join(index, hot_keys, ["signature"], "anti"), probes, block_keys
            )
        )
        remaining = lookup_join(probes, hot_keys, ["signature"], "semi").select(
            *block_keys, "text"
        )
        texts = materialize(
            repartition_by_keys(remaining, *block_keys, "text").distinct()
        )
        num_segments *= 2


def _generate_signatures(
    texts: DataFrame,
    block_keys: Sequence[str],
    num_segments: int,
    alignments: Sequence[tuple[int, int]],
) -> DataFrame:
    """Pair each text with the signatures of every text it could be derived from under the given alignments."""
    length_deltas, shifts = (F.lit(list(values)) for values in zip(*alignments))
    num_alignments = F.when(
        F.col("second") > F.col("first") + 1, len(alignments)
    ).otherwise(min(len(alignments), 3))
    exploded = (
        texts.withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 2)))
        )
        .withColumn(
            "second", F.explode(F.sequence(F.col("first") + 1, F.lit(num_segments - 1)))
        )
        .withColumn("way", F.explode(F.sequence(F.lit(0), num_alignments - 1)))
    )
    length_delta = F.get(length_deltas, "way")
    shift = F.get(shifts, "way")
    length = F.length("text") - length_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / num_segments).cast("int")

    def slice_text(start: Column, end: Column, offset: Column | int) -> Column:
        return F.substring("text", start + offset + 1, end - start)

    first, second = F.col("first"), F.col("second")
    unmasked = (
        slice_text(F.lit(0), segment_start(first), 0),
        slice_text(segment_start(first + 1), segment_start(second), shift),
        slice_text(segment_start(second + 1), length, length_delta),
    )
    return exploded.filter(length >= 0).select(
        *block_keys,
        "text",
        "way",
        F.xxhash64(*block_keys, length, first, second, *unmasked).alias("signature")
    )


def _join_and_verify_candidates(
    index: DataFrame, probes: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: size estimates count each text once, not per signature, and could trigger a broadcast.
    candidates = probes.join(
        index.withColumnRenamed("text", "shorter").hint("merge"),
        ["signature", *block_keys],
    )
    is_ordered = (F.length("shorter") < F.length("text")) | (
        F.col("shorter") < F.col("text")
    )
    return candidates.filter(
        is_ordered & (F.levenshtein("shorter", "text", 2) > 0)
    ).select(
        *block_keys,
        F.least("shorter", "text").alias("left_text"),
        F.greatest("shorter", "text").alias("right_text")
    )
