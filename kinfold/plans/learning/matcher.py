"""A classifier trained on manual reviews to predict whether two accounts belong to the same person."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, NAME_COLUMNS
from kinfold.functions.text import drop_diacritics, drop_punctuation, empty_to_null
from kinfold.operators.joins import (
    apply_with_skew_handling,
    has_hot_key,
    lookup_join,
    pair_join,
)
from kinfold.operators.screens import Screen
from kinfold.plans.identity.records import account, reviewed_accounts
from kinfold.plans.learning.models import TEST, TRAIN, LinearModel, number, with_label
from kinfold.workspace import materialize

TRAINING_CUTOFF = date(2023, 7, 1)

# Each feature is 1 if any record pair from the two accounts satisfies all of the listed conditions.
_FEATURES = {
    "both_known": (),
    "same_first": ("first_equal",),
    "like_first": ("first_alike",),
    "short_first": ("first_shortened",),
    "same_last": ("last_equal",),
    "like_last": ("last_alike",),
    "same_street": ("street_equal",),
    "like_street": ("street_alike",),
    "same_postcode": ("postcode_equal",),
    "same_district": ("district_equal", "NOT lives_elsewhere"),
    "like_name": ("name_alike",),
    "name_and_street": ("name_alike", "street_alike"),
    "name_and_postcode": ("name_alike", "postcode_equal"),
    "name_without_street": ("name_alike", "street_missing"),
    "name_elsewhere": ("name_alike", "lives_elsewhere"),
    "first_and_street": ("first_alike", "street_alike"),
    "first_and_postcode": ("first_alike", "postcode_equal"),
    "last_and_street": ("last_alike", "street_alike"),
    "last_without_first": ("last_alike", "first_missing"),
}

# Each feature is the log of the number of postcodes the name occurs in, for record pairs that satisfy the conditions.
_NAME_FREQUENCY_FEATURES = {
    "common_name": ("name_alike",),
    "common_name_elsewhere": ("name_alike", "lives_elsewhere"),
}

_ALL_FEATURES = (*_FEATURES, *_NAME_FREQUENCY_FEATURES)


def normalize_for_matching(records: DataFrame) -> DataFrame:
    """Return each ``account``'s distinct identities, without diacritics or punctuation and with standardized street notation.

    ``namesakes`` counts the postcodes in which an identity's name occurs, ignoring the order of first and last name.
    """
    street = F.regexp_replace(
        F.replace("street_address", F.lit(" M. "), F.lit("/")), r"\bULICA ", "UL. "
    )
    normalized = records.withColumn("street_address", street).select(
        account(),
        *(
            empty_to_null(drop_punctuation(drop_diacritics(name))).alias(name)
            for name in IDENTITY_COLUMNS
        )
    )

    def count_with_window(df: DataFrame) -> DataFrame:
        postcode_count = F.size(
            F.collect_set("postcode").over(Window.partitionBy("name"))
        )
        return (
            df.repartition("name")
            .distinct()
            .withColumn("namesakes", postcode_count.cast("long"))
        )

    def count_with_join(df: DataFrame) -> DataFrame:
        postcode_counts = df.groupBy("name").agg(
            F.count_distinct("postcode").alias("namesakes")
        )
        return lookup_join(df.distinct(), postcode_counts, ["name"])

    with_name_key = materialize(normalized).withColumn(
        "name", F.sort_array(F.array(*NAME_COLUMNS))
    )
    with_counts = apply_with_skew_handling(
        with_name_key, ["name"], count_with_window, count_with_join
    ).drop("name")
    return materialize(
        with_counts.withColumn("namesakes", F.greatest("namesakes", F.lit(1)))
    )


def record() -> Column:
    """Return a struct of the :func:`normalize_for_matching` columns that the matcher uses."""
    return F.struct(*IDENTITY_COLUMNS, "namesakes").alias("record")


def get_reviewed_pairs(
    reviews: DataFrame, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each review's two accounts as ``a`` and ``b``, with its ``data_role`` (train, test or undecided)."""
    accounts = reviewed_accounts()
    data_role = F.when(F.isnull("same_person"), "undecided").when(
        F.col("reviewed_on") < trained_before, TRAIN
    )
    return reviews.select(
        "review_id",
        data_role.otherwise(TEST).alias("data_role"),
        "same_person",
        F.get(accounts, 0).alias("a"),
        F.get(accounts, 1).alias("b"),
    )


def with_match_features(pairs: DataFrame, normalized_records: DataFrame) -> DataFrame:
    """Add feature columns to pairs of accounts ``a`` and ``b``. All features are 0 if either account is unknown."""
    record_features = with_record_features(
        _expand_to_record_pairs(pairs.select("a", "b").distinct(), normalized_records)
    )
    pair_features = record_features.groupBy("a", "b").agg(
        *(F.max(name).alias(name) for name in _ALL_FEATURES)
    )
    return lookup_join(pairs, pair_features, ["a", "b"], "left").fillna(
        0.0, list(_ALL_FEATURES)
    )


def with_record_features(pairs: DataFrame) -> DataFrame:
    """Add feature columns to pairs of ``one_record`` and ``other_record``."""

    def build_feature(conditions: tuple[str, ...], value: Column | int) -> Column:
        return number(F.when(F.expr(" AND ".join(conditions) or "true"), value))

    comparisons = _compare_fields(F.col("one_record"), F.col("other_record"))
    log_frequency = F.log(F.greatest("one_record.namesakes", "other_record.namesakes"))
    features = {
        name: build_feature(conditions, 1) for name, conditions in _FEATURES.items()
    }
    features |= {
        name: build_feature(conditions, log_frequency)
        for name, conditions in _NAME_FREQUENCY_FEATURES.items()
    }
    return pairs.withColumns(comparisons).withColumns(features).drop(*comparisons)


def fit_matcher(pair_features: DataFrame) -> LinearModel:
    """Fit a logistic regression on the training rows of :func:`get_reviewed_pairs`, with features already added."""
    return LinearModel.fit(
        with_label(pair_features, F.col("same_person")), _ALL_FEATURES, logistic=True
    )


def with_match_predictions(pair_features: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``match_probability`` and the ``predicted`` label to each pair, and drop the feature columns."""
    scored = pair_features.withColumn("match_probability", model.prediction())
    return scored.withColumn("predicted", F.col("match_probability") >= 0.5).drop(
        *_ALL_FEATURES
    )


def _expand_to_record_pairs(
    pairs: DataFrame, normalized_records: DataFrame
) -> DataFrame:
    """Expand each account pair into the full cross product of the two accounts' records, handling skewed accounts."""
    records = normalized_records.select("account", record())
    is_skewed = has_hot_key(normalized_records, "account")
    pairs = materialize(pairs)
    a_records = Screen.of(pairs, ["a"]).passed(records.toDF("a", "one_record"))
    b_records = Screen.of(pairs, ["b"]).passed(records.toDF("b", "other_record"))
    with_a_records = pair_join(pairs, a_records, ["a"], crowded=is_skewed)
    return pair_join(
        materialize(with_a_records) if is_skewed else with_a_records,
        b_records,
        ["b"],
        crowded=is_skewed,
    )


def _compare_fields(a: Column, b: Column) -> dict[str, Column]:
    def within_edits(max_edits: int, left: Column, right: Column) -> Column:
        return F.levenshtein(left, right, max_edits) >= 0

    def is_prefix_match(field: str) -> Column:
        return a[field].startswith(b[field]) | b[field].startswith(a[field])

    first_name_similar = within_edits(2, a.fname, b.fname) | is_prefix_match("fname")
    last_name_similar = (
        within_edits(2, a.lname, b.lname)
        | a.lname.contains(b.lname)
        | b.lname.contains(a.lname)
    )
    names_swapped = within_edits(2, a.fname, b.lname) & within_edits(
        2, a.lname, b.fname
    )
    street_similar = within_edits(
        2, a.street_address, b.street_address
    ) | is_prefix_match("street_address")
    return {
        "first_equal": a.fname == b.fname,
        "first_alike": first_name_similar,
        "first_shortened": is_prefix_match("fname") & (a.fname != b.fname),
        "first_missing": a.fname.isNull() | b.fname.isNull(),
        "last_equal": a.lname == b.lname,
        "last_alike": last_name_similar,
        "name_alike": (first_name_similar & last_name_similar) | names_swapped,
        "street_equal": a.street_address == b.street_address,
        "street_alike": street_similar,
        "street_missing": a.street_address.isNull() | b.street_address.isNull(),
        "postcode_equal": a.postcode == b.postcode,
        "district_equal": a.district == b.district,
        "lives_elsewhere": F.coalesce(
            (a.postcode != b.postcode) & ~street_similar, F.lit(False)
        ),
    }
