"""Clustering of accounts into people, linked transitively through shared complete identities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, build_composite_key
from kinfold.operators.graphs import connected_components, build_star_edges
from kinfold.operators.joins import lookup_join
from kinfold.plans.identity.records import account, is_complete
from kinfold.workspace import materialize


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Return each account with its person, identified by the cluster's first account, and the cluster size."""
    return cluster_account_identities(get_account_identities(records))


def get_account_identities(records: DataFrame) -> DataFrame:
    """Return distinct ``account`` and ``identity`` pairs, with a null identity for incomplete records."""
    identity = F.when(is_complete(), build_composite_key(IDENTITY_COLUMNS)).alias(
        "identity"
    )
    return materialize(records.select(account(), identity).distinct())


def cluster_account_identities(account_identities: DataFrame) -> DataFrame:
    """Compute :func:`build_identity_clusters` from the output of :func:`get_account_identities`."""
    return assign_accounts_to_people(
        account_identities,
        build_star_edges(account_identities.dropna(), "identity", "account"),
    )


def assign_accounts_to_people(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each distinct ``account`` to a person using the connected components of the edges (``a``, ``b``)."""
    components = connected_components(edges).withColumnRenamed("node", "account")
    return lookup_join(
        accounts.select("account").distinct(), components, ["account"], "left"
    ).select(
        "account.*",
        *person_columns(F.coalesce("component", "account")),
        F.coalesce("size", F.lit(1)).alias("accounts"),
    )


def person_columns(person: Column) -> list[Column]:
    """Split the account struct that identifies a person into ``person_source`` and ``person_id``."""
    return [person["source"].alias("person_source"), person["id"].alias("person_id")]
