"""Evaluate each account match rule against manual review labels.

The rules are applied only to reviewed pairs, so matches between all other accounts are never enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.nulls import all_not_null
from kinfold.operators.frames import max_row_per_key, union_by_name
from kinfold.operators.joins import pair_join
from kinfold.operators.screens import Screen
from kinfold.plans.identity.matching import NAME_AND_STREET, build_relaxed_match_keys
from kinfold.plans.identity.people import build_identity_clusters
from kinfold.plans.identity.records import (
    account,
    clean_customer_records,
    reviewed_accounts,
    union_customer_records,
)
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize

MATCH_RULES = ("exact", "relaxed", "fuzzy", "clustered")


def evaluate_match_rules(tables: Tables) -> DataFrame:
    """Return each rule's confusion matrix, precision and recall over the labelled pairs.

    Only reviews that reference exactly two accounts are used, and each pair counts once, with its latest label.
    """
    reviews = tables["match_reviews"].withColumn("accounts", reviewed_accounts())
    valid_reviews = reviews.filter(
        F.isnotnull("same_person") & (F.size("accounts") == 2)
    ).selectExpr(
        "accounts[0] AS a",
        "accounts[1] AS b",
        "reviewed_on",
        "review_id",
        "same_person",
    )
    labels = materialize(
        max_row_per_key(valid_reviews, ["a", "b"], ["reviewed_on", "review_id"])
    )
    reviewed_filter = Screen.of(
        labels.select(F.inline(F.array("a", "b"))), ["source", "id"]
    )
    pairs = (
        union_by_name(
            [
                labels,
                _links(
                    labels.select("a", "b"),
                    materialize(_build_match_keys(tables, reviewed_filter)),
                ),
            ]
        )
        .groupBy("a", "b")
        .agg(
            F.bool_or("same_person").alias("same_person"),
            F.collect_set("rule").alias("rules"),
        )
    )
    return pairs.agg(F.array(*map(_rule_metrics, MATCH_RULES)).alias("scores")).select(
        F.inline("scores")
    )


def _build_match_keys(tables: Tables, reviewed_filter: Screen) -> DataFrame:
    """Build each ``rule``'s exact match key (``form``) and fuzzy fields (``texts``, at most two edits apart in total).

    Only reviewed accounts need keys. Clustering still uses all records, as a transitive link can go through any of them.
    """

    def select_match_keys(
        df: DataFrame,
        rule: str,
        key_columns: list[Column | str],
        fuzzy_columns: tuple[str, ...] = (),
    ) -> DataFrame:
        arrays = (
            F.array(*columns).cast("array<string>")
            for columns in (key_columns, fuzzy_columns)
        )
        return df.select(account(), F.lit(rule), *arrays).toDF(
            "account", "rule", "form", "texts"
        )

    records = materialize(clean_customer_records(tables))
    reviewed_records = reviewed_filter.passed(records)
    reviewed_clusters = reviewed_filter.passed(build_identity_clusters(records))
    rule_keys = [
        select_match_keys(
            reviewed_filter.passed(union_customer_records(tables)).filter(
                all_not_null(IDENTITY_COLUMNS)
            ),
            "exact",
            exact_identity_columns(),
        ),
        select_match_keys(
            build_relaxed_match_keys(reviewed_records), "relaxed", ["loosest"]
        ),
        select_match_keys(
            reviewed_records.filter(all_not_null([*NAME_AND_STREET, "postcode"])),
            "fuzzy",
            ["postcode"],
            NAME_AND_STREET,
        ),
        select_match_keys(
            reviewed_clusters,
            "clustered",
            [F.concat("person_source", F.col("person_id").cast("string"))],
        ),
    ]
    return union_by_name(rule_keys).distinct()


def _links(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    with_left_keys = materialize(
        pair_join(pairs, forms.withColumnRenamed("account", "a"), ["a"])
    )
    candidates = pair_join(
        with_left_keys,
        forms.toDF("b", "rule", "form", "other_texts"),
        ["b", "rule", "form"],
    )
    edit_distances = F.zip_with(
        "texts", "other_texts", lambda left, right: F.levenshtein(left, right)
    )
    return candidates.filter(
        F.aggregate(edit_distances, F.lit(0), lambda acc, x: acc + x) <= 2
    ).select("a", "b", "rule")


def _rule_metrics(rule: str) -> Column:
    is_linked = F.array_contains("rules", rule)
    is_same_person = F.col("same_person")
    true_positives = F.count_if(is_linked & is_same_person)
    return F.struct(
        F.lit(rule).alias("match_rule"),
        true_positives.alias("true_links"),
        F.count_if(is_linked & ~is_same_person).alias("false_links"),
        F.count_if(~is_linked & is_same_person).alias("missed_links"),
        F.count_if(~is_linked & ~is_same_person).alias("true_rejects"),
        F.try_divide(true_positives, F.count_if(is_linked)).alias("link_precision"),
        F.try_divide(true_positives, F.count_if(is_same_person)).alias("link_recall"),
    )
