"""Count duplicate accounts (same source, shared identity) without enumerating every pair.

A *hot* identity is one shared by many accounts. Accounts with the same set of hot identities, identified by the
``kind`` hash, get the same duplicates from them, so the count is computed once per set. Duplicates from the remaining
identities are counted pairwise, excluding pairs already counted through a hot identity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, build_composite_key
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join, pair_join
from kinfold.plans.identity.records import account, is_complete
from kinfold.workspace import materialize

# An identity shared by more accounts than this is treated as hot.
MAX_PAIRWISE_ACCOUNTS = 32

# Sets with up to this many identities are counted by inclusion-exclusion over at most 63 subsets.
MAX_SUBSET_IDENTITIES = 6


def duplicate_accounts(
    records: DataFrame,
    max_subset_identities: int = MAX_SUBSET_IDENTITIES,
    max_pairwise_accounts: int = MAX_PAIRWISE_ACCOUNTS,
) -> DataFrame:
    """Return each account that shares a complete identity with a lower id in the same source.

    ``keep_id`` is the lowest such id, and ``twins`` is the number of distinct duplicates, with lower or higher ids.
    """
    account_identities = materialize(
        records.filter(is_complete())
        .select(
            account(),
            build_composite_key(["source", *IDENTITY_COLUMNS]).alias("identity"),
        )
        .distinct()
    )
    duplicate_identities = (
        account_identities.groupBy("identity")
        .agg(F.min("account.id").alias("lowest"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared = materialize(
        lookup_join(account_identities, duplicate_identities, ["identity"])
    )
    hot = shared.filter(F.col("holders") > max_pairwise_accounts)
    rare = shared.filter(F.col("holders") <= max_pairwise_accounts)
    other_accounts = rare.select("identity", F.col("account").alias("twin"))
    pairs = (
        rare.join(other_accounts, "identity")
        .filter("account != twin")
        .select("account", "twin")
        .distinct()
    )
    hot_counts = (
        []
        if hot.isEmpty()
        else _count_hot_identity_duplicates(hot, pairs, max_subset_identities)
    )
    by_account = union_by_name(
        [shared, pairs.withColumn("twins", F.lit(1)), *hot_counts]
    ).groupBy("account")
    counts = by_account.agg(
        F.min("lowest").alias("keep_id"), F.sum("twins").alias("twins")
    )
    return counts.filter(F.col("keep_id") < F.col("account.id")).select(
        "account.*", "keep_id", "twins"
    )


def _count_hot_identity_duplicates(
    crowded: DataFrame, pairs: DataFrame, max_subset_identities: int
) -> list[DataFrame]:
    """Return partial ``twins`` counts to sum per account: its hot-identity duplicates, minus those also in ``pairs``."""
    # A 128-bit XOR hash identifies a set of any size without collecting its elements.
    set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "identity")) for seed in range(2))
    ).alias("kind")
    hottest_identity = F.max(F.struct("holders", "identity"))["identity"].alias("head")
    account_sets = materialize(
        crowded.groupBy("account").agg(
            set_hash,
            hottest_identity,
            (F.count("*") > max_subset_identities).alias("is_wide"),
        )
    )
    by_set_and_identity = lookup_join(crowded, account_sets, ["account"]).groupBy(
        "kind", "identity", "head", "is_wide"
    )
    identity_sets = materialize(by_set_and_identity.agg(F.count("*").alias("accounts")))
    counts = _count_accounts_by_subsets(identity_sets.filter("NOT is_wide"))
    if not identity_sets.filter("is_wide").isEmpty():
        counts = union_by_name([counts, _count_accounts_for_wide_sets(identity_sets)])
    account_counts = lookup_join(
        account_sets,
        counts.groupBy("kind").agg((F.sum("holders") - 1).alias("twins")),
        ["kind"],
    )

    set_pair_key = ["kind", "twin_kind"]
    pairs_with_sets = lookup_join(
        pairs, account_sets.select("account", "kind"), ["account"]
    )
    pairs_with_sets = materialize(
        lookup_join(
            pairs_with_sets,
            account_sets.select("account", "kind").toDF("twin", "twin_kind"),
            ["twin"],
        )
    )
    set_members = identity_sets.select("kind", "identity")
    candidates = lookup_join(
        pairs_with_sets.select(*set_pair_key).distinct(), set_members, ["kind"]
    )
    overlapping = lookup_join(
        candidates,
        set_members.toDF("twin_kind", "identity"),
        ["twin_kind", "identity"],
        "semi",
    )
    double_counted = lookup_join(
        pairs_with_sets,
        overlapping.select(*set_pair_key).distinct(),
        set_pair_key,
        "semi",
    )
    return [account_counts, double_counted.withColumn("twins", F.lit(-1))]


def _count_accounts_by_subsets(identity_sets: DataFrame) -> DataFrame:
    """Return inclusion-exclusion terms: account counts to add for odd-sized subsets and subtract for even-sized ones."""
    subset = F.filter("held", lambda _, position: F.bit_get("choice", position) == 1)
    subsets = materialize(
        identity_sets.groupBy("kind", "accounts")
        .agg(F.sort_array(F.collect_list("identity")).alias("held"))
        .withColumn(
            "choice",
            F.explode(F.sequence(F.lit(1), F.pow(2, F.size("held")).cast("int") - 1)),
        )
        .select("kind", "accounts", subset.alias("subset"))
    )
    subset_counts = lookup_join(
        subsets,
        subsets.groupBy("subset").agg(F.sum("accounts").alias("holders")),
        ["subset"],
    )
    return subset_counts.select(
        "kind", (F.col("holders") * (F.size("subset") % 2 * 2 - 1)).alias("holders")
    )


def _count_accounts_for_wide_sets(identity_sets: DataFrame) -> DataFrame:
    """Count accounts by joining each wide set (too many subsets to enumerate) to all overlapping sets, itself included.

    Sets with the same ``head``, their hottest identity, always overlap, so they are summed instead of joined pairwise.
    """
    distinct_sets = identity_sets.drop("identity").distinct()
    head_totals = distinct_sets.groupBy("head").agg(
        F.sum("accounts").alias("of_all"),
        F.sum(F.when(F.col("is_wide"), F.col("accounts"))).alias("of_wide"),
    )
    same_head_counts = lookup_join(distinct_sets, head_totals, ["head"]).selectExpr(
        "kind", "if(is_wide, of_all, of_wide) AS holders"
    )

    set_with_count = F.struct("kind", "accounts")
    wide_sets = identity_sets.filter("is_wide").select(
        "identity", "head", set_with_count.alias("wide")
    )
    other_sets = identity_sets.select(
        "identity",
        F.col("head").alias("twin_head"),
        set_with_count.alias("twin"),
        "is_wide",
    )
    different_heads = pair_join(
        wide_sets, other_sets.select("identity", "twin_head").distinct(), ["identity"]
    ).filter("head != twin_head")
    overlapping = pair_join(
        materialize(different_heads), other_sets, ["identity", "twin_head"]
    )
    count_for_wide, count_for_other = (
        F.struct(f"{side}.kind", F.col(f"{other_side}.accounts").alias("holders"))
        for side, other_side in (("wide", "twin"), ("twin", "wide"))
    )
    # A pair of wide sets appears twice in the join, once in each direction, so each row counts for one side only.
    contributions = F.when(F.col("is_wide"), F.array(count_for_wide)).otherwise(
        F.array(count_for_wide, count_for_other)
    )
    return union_by_name(
        [
            same_head_counts,
            overlapping.drop("identity").distinct().select(F.inline(contributions)),
        ]
    )
