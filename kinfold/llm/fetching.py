"""Fetch the text of selected documents without shuffling the whole corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.columns import DOCUMENT_KEY_COLUMNS
from kinfold.operators.joins import lookup_join

# Maximum number of 64-bit words in the bitmap, which bounds the broadcast size.
_BITMAP_WORDS = 1 << 19


def fetch_texts(texts_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Join texts to the materialized rows of ``requested_df`` on the ``document_key`` columns.

    A broadcast bitmap of the requested key hashes (a single-hash Bloom filter) prefilters the texts before the shuffle.
    Its false positive rate rises as it fills, but the subsequent join is exact.
    """
    word_index = F.pmod(
        F.shiftright(F.xxhash64(*DOCUMENT_KEY_COLUMNS), 6), F.lit(_BITMAP_WORDS)
    )
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS), F.lit(64)).cast("int"),
    )
    bitmap_df = F.broadcast(
        requested_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    prefiltered_df = texts_df.join(
        bitmap_df,
        (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )
    return lookup_join(prefiltered_df, requested_df.hint("merge"), DOCUMENT_KEY_COLUMNS)
