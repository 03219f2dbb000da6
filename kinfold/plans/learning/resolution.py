"""Model-based entity resolution and a person-level audience that combines spend across misspelt accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import (
    IDENTITY_COLUMNS,
    NAME_COLUMNS,
    build_composite_key,
)
from kinfold.functions.nulls import all_not_null, null_count
from kinfold.functions.text import empty_to_null
from kinfold.operators.edit_distance import find_pairs_within_two_edits
from kinfold.operators.frames import select_without_pushdown, union_by_name
from kinfold.operators.graphs import build_star_edges
from kinfold.operators.joins import lookup_join, pair_join
from kinfold.operators.screens import Screen
from kinfold.plans.audience import income
from kinfold.plans.audience.selection import DEFAULT_PREFERRED, UNKNOWN_TENURE
from kinfold.plans.identity.matching import NAME_AND_STREET
from kinfold.plans.identity.people import assign_accounts_to_people
from kinfold.plans.identity.records import clean_customer_records
from kinfold.plans.learning.matcher import record, with_record_features
from kinfold.plans.learning.models import LinearModel
from kinfold.plans.ledger.entries import account_spend, entries
from kinfold.settings import Thresholds
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize

# Links are transitive, so one false positive can merge two people's clusters. Require more than a 0.5 probability.
MIN_LINK_PROBABILITY = 0.8

# Name/district blocks larger than this skip all-pairs comparison and only pair identities with compatible addresses.
FEW_NAMESAKES = 32
_NAME_DISTRICT_BLOCK = ("one_name", "other_name", "district")

# Identities that match on all columns of any blocking key are candidate pairs for the matcher.
_BLOCKING_KEYS = (
    ("one_name", "other_name", "street_address"),
    ("one_name", "other_name", "postcode"),
    _NAME_DISTRICT_BLOCK,
    ("fname", "street_address", "postcode"),
    ("initial", "lname", "street_address"),
)


def resolve_people(records_df: DataFrame, matcher: LinearModel) -> DataFrame:
    """Assign each account to a person, defined as a connected component of the matcher's links.

    The matcher scores distinct identities and accounts are attached afterwards, so IDs do not affect matching.
    Accounts that share an identity are merged if that identity links to itself or to any other identity.

    The same name at two clearly different addresses is never linked. In reviewed pairs this is often a change of
    address, but within a block it would merge different people with the same name. People who move are instead
    linked through accounts that have both addresses.
    """
    star_edges_df = materialize(
        build_star_edges(
            records_df.select("account", record()), "record", "account", loops=True
        )
    )
    identities_df = star_edges_df.filter("a = b").select(
        "record", F.col("a").alias("account")
    )
    candidates_df = union_by_name(
        [
            _find_block_candidates(identities_df, _find_shared_blocks(identities_df)),
            _find_typo_candidates(identities_df),
        ]
    )
    links_df = materialize(
        _classify_pairs(
            candidates_df.filter("one_record != other_record").distinct(), matcher
        ).filter("is_link")
    )
    linked_records_df = links_df.select(
        F.explode(F.array("one_record", "other_record")).alias("record")
    )

    duplicate_edges_df = star_edges_df.filter("a != b")
    blocked_edges_df = _with_block_keys(duplicate_edges_df).filter(F.size("blocks") > 0)
    self_pairs_df = _classify_pairs(
        blocked_edges_df.selectExpr(
            "a", "b", "record AS one_record", "record AS other_record"
        ),
        matcher,
    )
    indirect_links_df = lookup_join(
        Screen.of(linked_records_df, ["record"]).passed(duplicate_edges_df),
        linked_records_df.distinct(),
        ["record"],
        "semi",
    )
    return assign_accounts_to_people(
        records_df,
        union_by_name(
            [links_df, self_pairs_df.filter("is_link"), indirect_links_df]
        ).select("a", "b"),
    )


def build_person_audience(
    tables: Tables, people_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return one row per qualifying person, with spend summed over their accounts and each account counted once.

    The exact-match audience's rules apply: shop B spend with no customer row qualifies without a name, and top
    earners qualify only by spend. The identity columns come from the person's most complete record.
    """
    spend_df = account_spend(entries(tables)).withColumnRenamed("custid", "id")
    vips_df = income.top_earners(
        tables["cust_info"],
        income.get_vip_income_threshold(thresholds),
        thresholds.max_reject,
    )
    records_df = clean_customer_records(
        tables, "preferred", "est_income", "own_or_rent"
    ).select(
        "source",
        "id",
        F.struct(null_count(IDENTITY_COLUMNS), "source", "id").alias("record"),
        empty_to_null(F.upper("preferred")).alias("preferred"),
        F.struct("est_income", F.upper("own_or_rent").alias("own_or_rent")).alias(
            "estimate"
        ),
    )
    account_facts_df = union_by_name(
        [
            lookup_join(
                records_df,
                vips_df.withColumn("source", F.lit("C")),
                ["source", "id"],
                "left",
            ),
            spend_df,
        ]
    )
    person_summary_df = (
        lookup_join(account_facts_df, people_df, ["source", "id"], "left")
        .filter(F.isnotnull("person_id") | (F.col("source") == "B"))
        .groupBy(
            F.coalesce("person_id", "id").alias("id"),
            F.coalesce("person_source", "source").alias("source"),
        )
        .agg(
            F.min("record").alias("fullest"),
            F.min("preferred").alias("preferred"),
            F.when(F.count("best_rank") == 0, F.max("estimate")).alias("estimate"),
            F.sum("spend").alias("purchases"),
            F.coalesce(F.max("accounts"), F.lit(1)).alias("accounts"),
        )
    )
    qualifies_by_spend = F.col("purchases") > thresholds.transaction_threshold
    qualifies_by_income = F.col("estimate.est_income") > thresholds.income_threshold
    return _with_identities(
        materialize(person_summary_df.filter(qualifies_by_spend | qualifies_by_income)),
        tables,
    ).select(
        "id",
        "source",
        "identity.*",
        F.coalesce("preferred", F.lit(DEFAULT_PREFERRED)).alias("preferred"),
        "estimate.est_income",
        F.coalesce("estimate.own_or_rent", F.lit(UNKNOWN_TENURE)).alias("own_or_rent"),
        "purchases",
        "accounts",
        F.when(qualifies_by_spend & qualifies_by_income, "both")
        .when(qualifies_by_spend, "spend")
        .otherwise("income")
        .alias("qualified_by"),
    )


def _with_identities(members: DataFrame, tables: Tables) -> DataFrame:
    """Add the most complete ``identity`` of each member's ``fullest`` account, prefiltering records to limit the shuffle."""
    join_keys = ["holder_source", "holder_id"]
    members = members.withColumns(
        {"holder_source": F.col("fullest.source"), "holder_id": F.col("fullest.id")}
    )
    ranked_identity = F.struct(
        null_count(IDENTITY_COLUMNS), F.struct(*IDENTITY_COLUMNS).alias("identity")
    )
    records_df = (
        clean_customer_records(tables)
        .select("source", "id", ranked_identity)
        .toDF(*join_keys, "ranked")
    )
    prefiltered_df = Screen.of(members, join_keys).passed(records_df)
    best_identities_df = prefiltered_df.groupBy(*join_keys).agg(
        F.min("ranked")["identity"].alias("identity")
    )
    return union_by_name(
        [
            members.join(best_identities_df, join_keys),
            members.filter(F.isnull("holder_id")),
        ]
    )


def _classify_pairs(pairs: DataFrame, matcher: LinearModel) -> DataFrame:
    is_link = (
        F.when(F.col("name_elsewhere") == 0, matcher.prediction())
        >= MIN_LINK_PROBABILITY
    )
    return select_without_pushdown(
        with_record_features(pairs), *pairs.columns, is_link.alias("is_link")
    )


def _block_key(block: tuple[str, ...]) -> Column:
    return F.when(
        all_not_null(block), F.xxhash64(F.lit(_BLOCKING_KEYS.index(block)), *block)
    )


def _with_block_keys(rows: DataFrame) -> DataFrame:
    """Add each ``record``'s hashed blocking keys as ``blocks``, along with the columns they are derived from."""
    flattened_df = rows.select("*", "record.*").withColumns(
        {
            "one_name": F.when(all_not_null(NAME_COLUMNS), F.least(*NAME_COLUMNS)),
            "other_name": F.greatest(*NAME_COLUMNS),
            "initial": F.substring("fname", 1, 1),
        }
    )
    return flattened_df.withColumn(
        "blocks", F.array_compact(F.array(*map(_block_key, _BLOCKING_KEYS)))
    )


def _explode_blocks(identities_df: DataFrame) -> DataFrame:
    return (
        _with_block_keys(identities_df)
        .select("record", "account", F.explode_outer("blocks").alias("block"))
        .dropna()
    )


def _find_shared_blocks(identities_df: DataFrame) -> Screen:
    """Build a prefilter for blocks with multiple identities. Most blocks are singletons and can skip the join shuffle."""
    block_sizes_df = _explode_blocks(identities_df).groupBy("block").count()
    return Screen.of(
        materialize(block_sizes_df.filter(F.col("count") > 1).select("block")),
        ["block"],
    )


def _find_block_candidates(
    identities_df: DataFrame, block_filter: Screen | None = None
) -> DataFrame:
    """Return candidate pairs of identities that share a block, including self-pairs. Apply ``block_filter`` if given."""
    members_df = (
        block_filter.passed(_explode_blocks(identities_df))
        if block_filter
        else _explode_blocks(identities_df)
    )
    block_sizes_df = (
        _with_block_keys(identities_df)
        .groupBy(_block_key(_NAME_DISTRICT_BLOCK).alias("block"))
        .count()
        .dropna()
    )
    oversized_blocks_df = materialize(
        block_sizes_df.filter(F.col("count") > FEW_NAMESAKES).select("block")
    )
    candidate_dfs = []
    if not oversized_blocks_df.isEmpty():
        candidate_dfs.append(
            _pair_by_similar_address(
                materialize(
                    lookup_join(members_df, oversized_blocks_df, ["block"], "semi")
                )
            )
        )
        members_df = lookup_join(members_df, oversized_blocks_df, ["block"], "anti")
    return union_by_name(
        [
            *candidate_dfs,
            _join_on_block(members_df, members_df).filter(
                F.col("one_record") <= F.col("other_record")
            ),
        ]
    )


def _join_on_block(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    sides = left_df.select("record", "account", "block"), right_df.select(
        "record", "account", "block"
    )
    joined_df = pair_join(
        sides[0].toDF("one_record", "a", "block"),
        sides[1].toDF("other_record", "b", "block"),
        ["block"],
    )
    return joined_df.drop("block")


def _pair_by_similar_address(members_df: DataFrame) -> DataFrame:
    """Pair each identity with itself and with members of its block that have a similar street address.

    An identity with no street or postcode is paired with its whole block. Pairs with the same postcode or an
    identical street are covered by other blocking keys. All remaining pairs have clearly different addresses.
    """
    self_pairs_df = members_df.selectExpr(
        "record AS one_record", "account AS a", "record AS other_record", "account AS b"
    )
    missing_address_pairs_df = _join_on_block(
        members_df.filter(~all_not_null(["record.street_address", "record.postcode"])),
        members_df,
    )

    with_street_df = members_df.withColumn(
        "text", F.col("record.street_address")
    ).dropna(subset="text")
    streets_df = materialize(with_street_df.select("block", "text").distinct())
    lengths_df = streets_df.groupBy("block").agg(
        F.collect_set(F.length("text")).alias("lengths")
    )
    prefix_length = F.explode(
        F.filter("lengths", lambda length: length < F.length("text"))
    ).alias("length")
    prefixes_df = lookup_join(streets_df, lengths_df, ["block"]).select(
        "block", "text", prefix_length
    )
    prefixes_df = prefixes_df.select(
        "block",
        F.left("text", "length").alias("left_text"),
        F.col("text").alias("right_text"),
    )
    prefix_pairs_df = lookup_join(
        prefixes_df,
        streets_df.toDF("block", "left_text"),
        ["block", "left_text"],
        "semi",
    )
    return union_by_name(
        [
            self_pairs_df,
            missing_address_pairs_df,
            _expand_to_identity_pairs(
                union_by_name(
                    [
                        prefix_pairs_df,
                        find_pairs_within_two_edits(streets_df, ["block"]),
                    ]
                ),
                with_street_df,
            ),
        ]
    )


def _find_typo_candidates(identities_df: DataFrame) -> DataFrame:
    """Return all identity pairs in the same postcode whose combined name and street are within two edits."""
    complete_df = identities_df.select("*", "record.*").filter(
        all_not_null([*NAME_AND_STREET, "postcode"])
    )
    texts_df = complete_df.withColumns(
        {"block": F.col("postcode"), "text": build_composite_key(NAME_AND_STREET)}
    )
    return _expand_to_identity_pairs(
        find_pairs_within_two_edits(
            materialize(texts_df.select("block", "text").distinct()), ["block"]
        ),
        texts_df,
    )


def _expand_to_identity_pairs(pairs: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join each ``left_text``/``right_text`` pair back to the identities that have those texts in the same ``block``."""
    for side_cols in (
        ("one_record", "a", "block", "left_text"),
        ("other_record", "b", "block", "right_text"),
    ):
        pairs = materialize(pairs)
        identities_df = texts_df.select("record", "account", "block", "text").toDF(
            *side_cols
        )
        pairs = pair_join(
            pairs, Screen.of(pairs, side_cols[2:]).passed(identities_df), side_cols[2:]
        )
    return pairs.select("one_record", "a", "other_record", "b")
