"""Bloom filters for map-side pre-filtering, so that only rows that may match a set of keys are shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cap the filter at 32 MB to bound its broadcast size. Beyond that, the false positive rate increases.
MAX_PAGES = 1 << 19
_WORDS_PER_PAGE = 8
_KEYS_PER_PAGE = 32

_FILTER_HASH_COLUMN = "_screen_hash"


@dataclass(frozen=True)
class Screen:
    """A Bloom filter stored as a broadcast table, with no false negatives and about 1% false positives.

    It must therefore be followed by an exact match. Key column types must be the same in all tables.
    """

    key: Sequence[str]
    pages: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, key: Sequence[str], count: int | None = None
    ) -> "Screen":
        """Build a filter from the keys in ``keys_df``. Its rows are counted unless an estimated ``count`` is given."""
        count = keys_df.count() if count is None else count
        size = min(1 << (count // _KEYS_PER_PAGE).bit_length(), MAX_PAGES)
        words = (
            F.bit_or(F.when(_word_index() == index, _bits()).otherwise(0))
            for index in range(_WORDS_PER_PAGE)
        )
        pages = (
            _with_filter_hash(keys_df, key)
            .groupBy(_page(size).alias("_page"))
            .agg(F.array(*words).alias("_words"))
        )
        return cls(key, pages, size)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(rows, passing=True)

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(rows, passing=False)

    def _sift(self, rows: DataFrame, passing: bool) -> DataFrame:
        joined_df = _with_filter_hash(rows, self.key).join(
            F.broadcast(self.pages), _page(self.size) == F.col("_page"), "left"
        )
        might_contain = (
            F.get("_words", _word_index()).bitwiseAND(_bits()).eqNullSafe(_bits())
        )
        return joined_df.filter(might_contain if passing else ~might_contain).drop(
            _FILTER_HASH_COLUMN, "_page", "_words"
        )


def _with_filter_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        _FILTER_HASH_COLUMN, F.xxhash64(F.lit(_FILTER_HASH_COLUMN), *key)
    )


def _extract_hash_bits(shift: int, modulus: int) -> Column:
    return F.shiftright(_FILTER_HASH_COLUMN, shift).bitwiseAND(modulus - 1).cast("int")


def _page(size: int) -> Column:
    return _extract_hash_bits(32, size)


def _word_index() -> Column:
    return _extract_hash_bits(18, _WORDS_PER_PAGE)


def _bits() -> Column:
    masks = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_hash_bits(shift, 64)
        )
        for shift in (0, 6, 12)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
