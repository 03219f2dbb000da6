"""Corpus-wide prefix sums and next-document lookups that scale to groups and ties of any size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, pack_row, unpack_row
from kinfold.operators.frames import repartition_by_keys, union_by_name
from kinfold.operators.joins import lookup_join
from kinfold.session import get_shuffle_partitions
from kinfold.workspace import materialize

_TIE_COLUMNS = ["group", "draw"]

# A key with 10,000 rows has 20 expected hits in the sample, and gets fewer than 5 once in 50,000 runs.
_SAMPLE_FRACTION = 0.002
_HOT_KEY_MIN_HITS = 5

# Range partitioning: the number of ranges per shuffle partition, and of sampled keys per range boundary.
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 8


def with_exclusive_prefix_sum(df: DataFrame) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over preceding rows in the same ``group``, ordered by ``draw``.

    ``draw`` is a 64-bit hash, and ties are ordered arbitrarily. A hot key (many tied rows) is aggregated into one
    row to compute its offset, then ordered internally by a salt so that no single task processes all its rows.
    The sampling that detects hot keys only affects the execution plan. All three input columns must be non-null,
    and ``df`` is scanned more than once.
    """
    sample_counts_df = (
        df.select(*_TIE_COLUMNS)
        .sample(fraction=_SAMPLE_FRACTION, seed=1)
        .groupBy(*_TIE_COLUMNS)
        .count()
    )
    hot_keys_df = sample_counts_df.filter(F.col("count") >= _HOT_KEY_MIN_HITS).drop(
        "count"
    )
    if hot_keys_df.isEmpty():
        return _compute_bucketed_prefix_sum(df, ["group"], "draw")

    hot_keys_df = materialize(hot_keys_df)
    # Materialize the salt before use so that retried tasks see the same values.
    salt = F.xxhash64(F.monotonically_increasing_id())
    hot_rows_df = materialize(
        lookup_join(df, hot_keys_df, _TIE_COLUMNS, "semi").withColumn("redraw", salt)
    )
    hot_totals_df = hot_rows_df.groupBy(*_TIE_COLUMNS).agg(
        F.sum("amount").alias("amount"), F.lit(True).alias("is_crowd")
    )
    cumulative_df = _compute_bucketed_prefix_sum(
        union_by_name(
            [lookup_join(df, hot_keys_df, _TIE_COLUMNS, "anti"), hot_totals_df]
        ),
        ["group"],
        "draw",
    )
    offsets_df = materialize(
        cumulative_df.filter("is_crowd").select(
            *_TIE_COLUMNS, F.col("before").alias("offset")
        )
    )
    hot_cumulative_df = lookup_join(
        _compute_bucketed_prefix_sum(hot_rows_df, _TIE_COLUMNS, "redraw"),
        offsets_df,
        _TIE_COLUMNS,
    )
    result_dfs = [
        cumulative_df.filter(F.isnull("is_crowd")),
        hot_cumulative_df.withColumn("before", F.col("offset") + F.col("before")),
    ]
    return union_by_name(
        result_df.select(*df.columns, "before") for result_df in result_dfs
    )


def _compute_bucketed_prefix_sum(
    df: DataFrame, group_cols: list[str], hash_col: str
) -> DataFrame:
    """Bucket each group evenly by the leading hash bits, then offset each bucket's prefix sum by the preceding subtotals."""
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucket_cols = [*group_cols, "cell"]
    bucketed_df = df.withColumn("cell", F.shiftright(hash_col, 64 - bucket_bits))
    subtotals_df = bucketed_df.groupBy(*bucket_cols).agg(
        F.sum("amount").alias("amount")
    )
    running_total = F.sum("amount").over(
        Window.partitionBy(*group_cols).orderBy("cell")
    )
    offsets_df = subtotals_df.select(
        *bucket_cols, (running_total - F.col("amount")).alias("start")
    )
    bucket_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("start") + F.sum("amount").over(bucket_window) - F.col("amount")
    return bucketed_df.join(offsets_df, bucket_cols).select(
        *df.columns, prefix_sum.alias("before")
    )


def deduplicate_by_document_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per :func:`document_key`. Only rows with duplicate ids are shuffled."""
    unique_df, duplicates_df = _split_by_duplicate_ids(df)
    return (
        unique_df
        if duplicates_df is None
        else union_by_name(
            [unique_df, duplicates_df.dropDuplicates(DOCUMENT_KEY_COLUMNS)]
        )
    )


def with_next_value(
    docs: DataFrame,
    value: Callable[[Column], Column],
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``own``, the result of ``value`` on each text, and ``next``, the result for the next row. The last row wraps to the first.

    Rows are ordered by the integer ``key`` (nulls last), then by text hash. Among rows tied on both, all but one are
    followed by a duplicate. Texts are shuffled once, into balanced ranges regardless of key skew. The new columns
    overwrite existing columns of the same name; other columns and empty DataFrames pass through.
    """
    unique_df, duplicates_df = _split_by_duplicate_ids(
        pack_row(docs, **document_key(key, text))
    )
    current_value = value(F.col("row")[text])
    tied_dfs = []
    if duplicates_df is not None:
        # Row ids distinguish identical rows. Materialize them before use so that retried tasks see the same values.
        duplicates_df = materialize(
            duplicates_df.withColumn("number", F.monotonically_increasing_id())
        )
        last_row_ids_df = (
            duplicates_df.groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.max("number").alias("number"))
            .select("number")
        )
        unique_df = union_by_name(
            [unique_df, duplicates_df.join(last_row_ids_df, "number", "semi")]
        )
        tied_dfs = [
            duplicates_df.join(last_row_ids_df, "number", "anti")
            .withColumn("own", current_value)
            .withColumn("next", F.col("own"))
        ]
    range_window = Window.partitionBy("range").orderBy(
        "is_guest", "is_wrapped", *DOCUMENT_KEY_COLUMNS
    )
    paired_df = (
        _assign_range_partitions(unique_df)
        .withColumn("own", current_value)
        .withColumn("next", F.lead("own").over(range_window))
    )
    return unpack_row(
        union_by_name([paired_df.filter("NOT is_guest"), *tied_dfs]), "own", "next"
    )


def _split_by_duplicate_ids(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    duplicate_ids_df = df.groupBy("id").count().filter(F.col("count") > 1).select("id")
    if duplicate_ids_df.isEmpty():
        return df, None
    duplicate_ids_df = materialize(duplicate_ids_df)
    return lookup_join(df, duplicate_ids_df, ["id"], "anti"), lookup_join(
        df, duplicate_ids_df, ["id"], "semi"
    )


def _assign_range_partitions(df: DataFrame) -> DataFrame:
    """Range-partition distinct documents with wraparound, replicating each range's first row into the previous range as ``is_guest``."""
    sample_size = (
        _SAMPLES_PER_RANGE
        * _RANGES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    # Keys are distinct, so hash sampling selects about sample_size rows regardless of table size.
    sampled_keys = (
        df.select(*DOCUMENT_KEY_COLUMNS)
        .filter(
            F.xxhash64(*DOCUMENT_KEY_COLUMNS) % max(df.count() // sample_size, 1) == 0
        )
        .collect()
    )
    boundary_keys = sorted(sampled_keys)[::_SAMPLES_PER_RANGE] or [(0, 0)]
    # Passing one string to Spark is faster than passing a literal per value.
    key_arrays = (
        F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
        for values in zip(*boundary_keys)
    )
    boundaries = F.arrays_zip(
        *(
            key_array.alias(name)
            for key_array, name in zip(key_arrays, DOCUMENT_KEY_COLUMNS)
        )
    )
    row_key = F.struct(*DOCUMENT_KEY_COLUMNS)

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) <= row_key, index + stride
        ).otherwise(index)

    strides = F.lit(
        [1 << power for power in reversed(range(len(boundary_keys).bit_length()))]
    )
    assigned_df = df.withColumn(
        "home", F.aggregate(strides, F.lit(0), binary_search_step) - 1
    )
    replica_flags = F.when(
        F.get(boundaries, F.col("home")) == row_key, F.lit([False, True])
    ).otherwise(F.lit([False]))
    assigned_df = assigned_df.select(
        "*",
        (F.col("home") < 0).alias("is_wrapped"),
        F.explode(replica_flags).alias("is_guest"),
    )
    return repartition_by_keys(
        assigned_df.withColumn(
            "range", F.pmod(F.expr("home - int(is_guest)"), F.lit(len(boundary_keys)))
        ),
        "range",
    )
