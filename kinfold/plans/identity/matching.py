"""Approximate matching of accounts across sources by name and address.

Similarity is always computed between distinct strings. Accounts are joined back last, so a placeholder name
shared by a million accounts is compared only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import (
    ADDRESS_COLUMNS,
    FIELD_SEPARATOR,
    IDENTITY_COLUMNS,
    NAME_COLUMNS,
    build_composite_key,
)
from kinfold.functions.nulls import all_not_null
from kinfold.functions.text import drop_diacritics, drop_punctuation
from kinfold.operators.edit_distance import find_pairs_within_two_edits
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import has_hot_key, lookup_join, pair_join
from kinfold.operators.near_duplicates import find_similar_pairs
from kinfold.plans.identity.records import SOURCE_LAYOUTS, is_complete
from kinfold.sources.layouts import A_CUSTOMERS
from kinfold.workspace import materialize

NAME_AND_STREET = (*NAME_COLUMNS, "street_address")
ACCOUNT_PAIR_COLUMNS = ("left_source", "left_id", "right_source", "right_id")

# Shop A has the narrowest fields, so every source preserves at least this many characters of a value.
_TRUNCATION_WIDTHS = {
    field.name: field.width
    for field in A_CUSTOMERS.fields
    if field.name in NAME_AND_STREET
}


def find_relaxed_matches(records: DataFrame) -> DataFrame:
    """Return account pairs with the lowest ``tier`` at which their complete records match.

    Tier 1 is an exact match. Tier 2 ignores Polish diacritics, tier 3 also truncation and punctuation, and
    tier 4 also swapped first and last names. Each tier includes the previous ones, so one join on the loosest
    key finds all pairs. The stricter keys only determine the tier, so they are shuffled as hashes.
    """
    match_keys = materialize(build_relaxed_match_keys(records))
    left = _explode_later_sources(_prefix_columns(match_keys, "left", "forms"))
    pairs = pair_join(
        left, _prefix_columns(match_keys, "right", "forms"), ["loosest", "right_source"]
    )
    matching_tiers = [
        F.when(F.get("left_forms", index) == F.get("right_forms", index), index + 1)
        for index in range(3)
    ]
    return pairs.groupBy(*ACCOUNT_PAIR_COLUMNS).agg(
        F.min(F.coalesce(*matching_tiers, F.lit(4))).alias("tier")
    )


def build_relaxed_match_keys(records: DataFrame) -> DataFrame:
    """Return the account, join key (``loosest``) and stricter key hashes (``forms``) of each distinct complete record."""
    without_diacritics = {name: drop_diacritics(name) for name in IDENTITY_COLUMNS}
    truncated_without_punctuation = {
        name: drop_punctuation(
            F.substring(name, 1, _TRUNCATION_WIDTHS[name])
            if name in _TRUNCATION_WIDTHS
            else name
        )
        for name in IDENTITY_COLUMNS
    }
    return (
        records.filter(is_complete())
        .distinct()
        .withColumn("exact", F.xxhash64(*IDENTITY_COLUMNS))
        .withColumns(without_diacritics)
        .withColumn("plain", F.xxhash64(*IDENTITY_COLUMNS))
        .withColumns(truncated_without_punctuation)
        .select(
            "source",
            "id",
            F.array("exact", "plain", F.xxhash64(*IDENTITY_COLUMNS)).alias("forms"),
            build_composite_key(
                [F.least(*NAME_COLUMNS), F.greatest(*NAME_COLUMNS), *ADDRESS_COLUMNS]
            ).alias("loosest"),
        )
    )


def find_fuzzy_matches(records: DataFrame) -> DataFrame:
    """Return account pairs in the same postcode whose names and street have a total edit distance of at most two."""
    account_texts = _distinct_account_texts(
        records, build_composite_key(NAME_AND_STREET), ["postcode"]
    )
    texts = materialize(account_texts.select("postcode", "text").distinct())
    # An edit could shift a field boundary in the concatenated text, so recompute the distance per field.
    left_fields = F.split("left_text", FIELD_SEPARATOR)
    right_fields = F.split("right_text", FIELD_SEPARATOR)
    distance = sum(
        F.levenshtein(F.get(left_fields, index), F.get(right_fields, index))
        for index in range(3)
    )
    fuzzy_pairs = (
        find_pairs_within_two_edits(texts, ["postcode"])
        .withColumn("distance", distance)
        .filter(F.col("distance") <= 2)
    )
    exact_pairs = texts.select(
        "postcode", *(F.col("text").alias(f"{side}_text") for side in ("left", "right"))
    )
    text_pairs = union_by_name(
        [_symmetrize_pairs(fuzzy_pairs), exact_pairs.withColumn("distance", F.lit(0))]
    )
    return (
        _expand_to_account_pairs(text_pairs, account_texts, ["postcode"])
        .groupBy(*ACCOUNT_PAIR_COLUMNS)
        .agg(F.min("distance").alias("distance"))
    )


def find_similar_matches(records: DataFrame) -> DataFrame:
    """Return account pairs whose concatenated names and street are near duplicates, regardless of postcode or district."""
    account_texts = _distinct_account_texts(
        records, F.concat_ws(" ", *NAME_AND_STREET), []
    )
    text_pairs = _symmetrize_pairs(
        find_similar_pairs(account_texts.select("text").distinct())
    )
    return _expand_to_account_pairs(text_pairs, account_texts, []).select(
        "left_source",
        "left_id",
        "left_text",
        "right_source",
        "right_id",
        "right_text",
        "similarity",
    )


def find_address_completions(records: DataFrame) -> DataFrame:
    """Match records with a full name and a partial address to complete identities on their non-null fields.

    Each complete identity is masked with every null pattern found among partial records of the same name (14
    at most). This turns "equal where not null" into an equi-join against pre-aggregated counts.
    """
    records = materialize(records.filter(all_not_null(NAME_COLUMNS)).distinct())
    null_pattern = F.array(*(F.isnull(name) for name in ADDRESS_COLUMNS))
    partial_records = records.filter(
        ~is_complete() & F.coalesce(*ADDRESS_COLUMNS).isNotNull()
    )
    patterns_by_name = partial_records.groupBy(*NAME_COLUMNS).agg(
        F.collect_set(null_pattern).alias("patterns")
    )
    masked_address = [
        F.when(~F.get("gaps", index), F.col(name))
        for index, name in enumerate(ADDRESS_COLUMNS)
    ]
    candidates = (
        lookup_join(
            records.filter(is_complete()).select(*IDENTITY_COLUMNS).distinct(),
            patterns_by_name,
            NAME_COLUMNS,
        )
        .withColumn("gaps", F.explode("patterns"))
        .groupBy(
            build_composite_key([*NAME_COLUMNS, *masked_address]).alias("known_part")
        )
        .agg(
            F.count("*").alias("found"),
            F.min(F.struct(*ADDRESS_COLUMNS)).alias("address"),
        )
    )
    candidate_count = F.coalesce("found", F.lit(0))
    keyed_records = partial_records.withColumn(
        "known_part", build_composite_key(IDENTITY_COLUMNS)
    )
    return lookup_join(keyed_records, candidates, ["known_part"], "left").select(
        "source",
        "id",
        *IDENTITY_COLUMNS,
        candidate_count.alias("candidates"),
        F.when(candidate_count == 0, "unmatched")
        .when(candidate_count == 1, "resolved")
        .otherwise("ambiguous")
        .alias("status"),
        *(
            F.when(candidate_count == 1, F.col("address")[name]).alias(f"full_{name}")
            for name in ADDRESS_COLUMNS
        ),
    )


def _distinct_account_texts(
    records: DataFrame, text: Column, blocking_keys: Sequence[str]
) -> DataFrame:
    valid_records = records.filter(all_not_null([*NAME_AND_STREET, *blocking_keys]))
    return materialize(
        valid_records.select(
            "source", "id", *blocking_keys, text.alias("text")
        ).distinct()
    )


def _expand_to_account_pairs(
    text_pairs: DataFrame, account_texts: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Expand each ordered text pair into the account pairs with those texts, where ``left_source < right_source``."""
    is_skewed = has_hot_key(account_texts, F.xxhash64(*blocking_keys, "text"))

    def join_accounts(
        pairs: DataFrame, accounts: DataFrame, *join_keys: str
    ) -> DataFrame:
        return pair_join(
            materialize(pairs) if is_skewed else pairs,
            accounts,
            [*blocking_keys, *join_keys],
            crowded=is_skewed,
        )

    with_left_accounts = join_accounts(
        text_pairs,
        _explode_later_sources(_prefix_columns(account_texts, "left", "text")),
        "left_text",
    )
    return join_accounts(
        with_left_accounts,
        _prefix_columns(account_texts, "right", "text"),
        "right_text",
        "right_source",
    )


def _prefix_columns(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in ("source", "id", *columns)}
    )


def _explode_later_sources(left: DataFrame) -> DataFrame:
    """Add each later source as the ``right_source`` join key, so the join never produces same-source pairs."""
    exploded = left.withColumn("right_source", F.explode(F.lit(list(SOURCE_LAYOUTS))))
    return exploded.filter(F.col("left_source") < F.col("right_source"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = F.expr(
        "stack(2, left_text, right_text, right_text, left_text)"
    ).alias("left_text", "right_text")
    return pairs.select(
        both_directions,
        *(name for name in pairs.columns if name not in ("left_text", "right_text")),
    )
