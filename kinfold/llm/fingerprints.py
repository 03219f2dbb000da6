"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997), using only built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest 64-bit hashes of a set. It is a uniform sample of the set, and
sketches can be merged to get the sketch of a union. A set with fewer than ``k`` elements is stored in full, so
all statistics for such sets are exact. Otherwise their standard error is at most about 1/sqrt(k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.columns import bind_once, with_struct_fields, extract_words
from kinfold.llm.ordering import with_next_value
from kinfold.session import get_shuffle_partitions

# For rank limits up to this threshold, Spark drops a window's excess rows before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of ``k`` hashes over shingles of ``shingle_words`` words. Settings must match to compare sketches."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle at least one word."
            )

    def fingerprint(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``sketch`` of each full text and ``n_shingles``, its estimated number of distinct shingles.

        Rows are sketched independently, so identical texts and duplicate rows get identical sketches. Text that is
        null or has no words gets an empty sketch. The new columns replace any with the same name; other columns and
        empty DataFrames pass through.
        """

        def build_fields(sketch: Column) -> Column:
            return F.struct(
                sketch.alias("sketch"), self.distinct_count(sketch).alias("n_shingles")
            )

        return with_struct_fields(docs_df, bind_once(self.sketch(text), build_fields))

    def compare_with_next(
        self, docs_df: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add each text's ``sketch``, the ``next_text`` in ``key`` order, and ``near_next``, their Jaccard similarity.

        This shows where successive versions of a text change. Ordering, including for null and duplicate keys, follows
        :func:`with_next_value`. Null text is treated as empty. Columns named ``own`` and ``next`` are dropped.
        """

        def build_text_and_sketch(text_col: Column) -> Column:
            return F.struct(
                F.coalesce(text_col, F.lit("")).alias("text"),
                self.sketch(text_col).alias("sketch"),
            )

        similarity = self.resemblance(F.col("own.sketch"), F.col("next.sketch"))
        new_columns = {
            "sketch": F.col("own.sketch"),
            "next_text": F.col("next.text"),
            "near_next": similarity,
        }
        return (
            with_next_value(docs_df, build_text_and_sketch, key, text)
            .withColumns(new_columns)
            .drop("own", "next")
        )

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's sketch, ignoring case and spacing. Text shorter than a shingle counts as one shingle."""

        def hash_shingles(word_hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            )
            shingle_hashes = F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.slice(word_hashes, start + 1, self.shingle_words)
                ),
            )
            return F.when(F.size(word_hashes) > 0, shingle_hashes).otherwise(
                word_hashes
            )

        return self._lowest(
            bind_once(
                F.transform(
                    extract_words(F.lower(text)), lambda word: F.xxhash64(word)
                ),
                hash_shingles,
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of their union, ignoring nulls.

        Merging the sketches of a text's chunks gives the full text's sketch if they overlap by ``shingle_words - 1`` words.
        """
        return self._lowest(F.flatten(F.array_compact(F.array(*sketches))))

    def merge_by(
        self, sketches_df: DataFrame, group_cols: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """Return one merged sketch per group, such as a book or a source. Null keys form their own group.

        Each partition of a group emits only its ``k`` smallest hashes, so groups can be arbitrarily large.
        """

        def select_bottom_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
            rank = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("hash"))
            )
            return df.withColumn("place", rank).filter(F.col("place") <= self.k)

        spark = sketches_df.sparkSession
        hashes_df = sketches_df.select(
            F.struct(*group_cols).alias("group"), F.explode_outer(sketch).alias("hash")
        ).distinct()
        if self.k > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
            hashes_df = select_bottom_k(
                hashes_df, "group", F.pmod("hash", F.lit(get_shuffle_partitions(spark)))
            )
        merged_df = (
            select_bottom_k(hashes_df, "group")
            .groupBy("group")
            .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        )
        return merged_df.select("group.*", F.col("hashes").alias(sketch))

    def distinct_count(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the set's cardinality, based on its k-th smallest hash."""
        normalized_kth_hash = F.get(sketch, self.k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), normalized_kth_hash),
            F.size(sketch).cast("double"),
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity. Returns 1 for two empty sets and null if either sketch is null."""

        def estimate_jaccard(union: Column) -> Column:
            intersection_size = F.size(
                F.array_intersect(F.array_intersect(a, b), union)
            )
            return F.when(a == b, 1.0).otherwise(
                F.try_divide(intersection_size, F.size(union))
            )

        return bind_once(self.merge(a, b), estimate_jaccard)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``: 1 for an empty query, null if a sketch is null.

        Only hashes small enough to appear in the ``reference`` sketch can be tested. If the ``query`` set is so
        much smaller that it has no such hashes, the result is also null.
        """
        hash_threshold = F.coalesce(F.get(reference, self.k - 1), F.lit(2**63 - 1))
        testable_count = bind_once(
            hash_threshold,
            lambda max_hash: F.size(F.filter(query, lambda value: value <= max_hash)),
        )
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)), testable_count
        )
        return F.when((F.size(query) == 0) & reference.isNotNull(), 1.0).otherwise(
            fraction
        )

    def _lowest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def sketch_from_hex(hex_string: Column | str) -> Column:
    """Decode a sketch encoded by :func:`sketch_to_hex`."""
    return F.transform(
        F.regexp_extract_all(hex_string, F.lit(".{16}"), 0),
        lambda hex_hash: F.conv(hex_hash, 16, -10).cast("long"),
    )
