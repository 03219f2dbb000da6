"""Incremental entity resolution of accounts into people, preserving person ids wherever possible.

``rows`` maps each account to its person. Its ``change_kind`` is 'same' or 'merged' for a stored account, and
'joined' or 'new' for a delivered one. ``holders`` maps each complete identity seen so far to one representative
account. One is enough because all accounts that share an identity already resolve to the same person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.frames import union_by_name
from kinfold.operators.graphs import connected_components, build_star_edges
from kinfold.operators.joins import lookup_join
from kinfold.plans.identity.people import (
    cluster_account_identities,
    get_account_identities,
    person_columns,
)
from kinfold.plans.identity.records import account, clean_customer_records
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion
from kinfold.workspace import materialize

_ACCOUNT_KEY = ["source", "id"]


def start_people(draft: DraftVersion, stored: Tables) -> None:
    """Initialize the account-to-person mapping by clustering the stored accounts."""
    identities = get_account_identities(clean_customer_records(stored))
    draft.upsert(
        "rows",
        cluster_account_identities(identities)
        .drop("accounts")
        .withColumn("change_kind", F.lit("same")),
        _ACCOUNT_KEY,
    )
    _upsert_identity_accounts(draft, identities)


def merge_people(draft: DraftVersion, delivered: Tables) -> None:
    """Upsert the accounts that the delivered records add or reassign to another person.

    Each existing person is collapsed to a single node and included only if the delivery affects them, so the graph
    scales with the delivery size. People with a stored account sort before all others, which keeps their ids stable.
    """
    incoming = get_account_identities(clean_customer_records(delivered))
    identities = materialize(
        union_by_name([incoming, draft.lookup("holders", incoming)]).select(
            "account.*", "identity"
        )
    )
    existing_nodes = draft.lookup("rows", identities).select(
        *_ACCOUNT_KEY, _graph_node().alias("known")
    )
    node = F.coalesce(
        "known", F.struct(F.lit(True).alias("is_new"), account().alias("label"))
    )
    identities = materialize(
        lookup_join(identities, existing_nodes, _ACCOUNT_KEY, "left").withColumn(
            "node", node
        )
    )
    components = connected_components(
        build_star_edges(identities.filter(F.isnotnull("identity")), "identity", "node")
    )
    reassignments = materialize(components.filter(F.col("node") != F.col("component")))

    reassigned = lookup_join(
        draft.read("rows").withColumn("node", _graph_node()), reassignments, ["node"]
    )
    added = lookup_join(
        identities.filter(F.isnull("known")).select(*_ACCOUNT_KEY, "node").distinct(),
        reassignments,
        ["node"],
        "left",
    )
    root = F.coalesce("component", "node")
    change_kind = (
        F.when(F.col("change_kind").isin("same", "merged"), "merged")
        .when(root.is_new, "new")
        .otherwise("joined")
    )
    changed = union_by_name([reassigned, added]).select(
        *_ACCOUNT_KEY, *person_columns(root.label), change_kind.alias("change_kind")
    )
    draft.upsert("rows", changed, _ACCOUNT_KEY)
    _upsert_identity_accounts(draft, incoming)


def _graph_node() -> Column:
    label = F.struct(
        F.col("person_source").alias("source"), F.col("person_id").alias("id")
    )
    return F.struct(
        (F.col("change_kind") == "new").alias("is_new"), label.alias("label")
    )


def _upsert_identity_accounts(draft: DraftVersion, identities: DataFrame) -> None:
    draft.upsert(
        "holders",
        identities.dropna().groupBy("identity").agg(F.min("account").alias("account")),
        ["identity"],
    )
