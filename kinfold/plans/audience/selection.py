"""The stages of the audience selection pipeline.

::

    a_transactions -> a_totals -> a_side --+
                                           +-> matched -> spenders --+
    b_transactions -> b_totals -> b_side --+                         +-> qualified -> members
    cust_info ------------------------------------------> earners ---+

Nothing is deduplicated: a duplicate identity fans out in the joins, repeating the other side's spend on each row.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.nulls import all_not_null
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import Crowds, JoinFunction, RowFilter, has_hot_key
from kinfold.plans.audience import income, spend
from kinfold.plans.ledger.entries import LEDGER_TABLES
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.layouts import CUSTOMER_FEEDS
from kinfold.sources.tables import Tables
from kinfold.workspace import shared_folder

# Default codes used when no source provides a value.
DEFAULT_PREFERRED = "2"
UNKNOWN_TENURE = "U"


class Audience:
    """The audience pipeline, with each stage exposed as a lazily built DataFrame.

    Args:
        tables: the customer and ledger tables of both shops, and ``cust_info``.
        thresholds: the thresholds for qualifying for the audience.
        totals: precomputed ``spend`` per ``source`` and ``custid``. If provided, the ledgers are not read.
        earners: precomputed :attr:`earners` stage. If provided, ``cust_info`` only needs to contain those rows.
    """

    def __init__(
        self,
        tables: Tables,
        thresholds: Thresholds = DEFAULTS,
        totals: DataFrame | None = None,
        earners: DataFrame | None = None,
    ):
        self.tables = tables
        self.thresholds = thresholds
        self._totals = totals
        if earners is not None:
            self.earners = earners

    @cached_property
    def a_totals(self) -> DataFrame:
        """Spend net of returns per shop A customer id."""
        return self._shop_totals("A")

    @cached_property
    def b_totals(self) -> DataFrame:
        """Spend per shop B customer id."""
        return self._shop_totals("B")

    @cached_property
    def a_side(self) -> DataFrame:
        """Shop A's customer rows inner-joined to their totals."""
        return spend.join_a_customer_totals(
            self.tables["a_customers"], self.a_totals, self.crowded
        )

    @cached_property
    def b_side(self) -> DataFrame:
        """Shop B's totals left-joined to their customer rows."""
        return spend.join_b_customer_totals(
            self.tables["b_customers"], self.b_totals, self.crowded
        )

    @cached_property
    def matched(self) -> DataFrame:
        """Full outer join of both shops' buyers on identity, with their combined spend."""
        return self.crowds.in_parts(self.matched_part)

    @cached_property
    def spenders(self) -> DataFrame:
        """Matched rows whose combined spend exceeds the threshold, even if neither shop's spend does alone."""
        return self._passing(self.matched)

    @cached_property
    def earners(self) -> DataFrame:
        """Income rows above the income threshold, excluding VIPs."""
        return income.earners(self.tables["cust_info"], self.thresholds)

    @cached_property
    def qualified(self) -> DataFrame:
        """Full outer join of spenders and earners on identity. Either criterion is enough to qualify."""
        return self.crowds.in_parts(
            lambda row_filter, join_fn: join_spenders_to_earners(
                self._passing(self.matched_part(row_filter, join_fn)),
                row_filter(self.earners),
                join_fn,
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        """The audience projected to its twelve output columns."""
        return self.qualified.select(*member_columns())

    @cached_property
    def crowded(self) -> bool:
        """Whether any id or non-null identity is a hot key in the customer tables and needs skew handling."""
        # Only skew handling needs the shared folder, but a session without one should fail regardless of the data.
        shared_folder(self.tables["a_customers"].sparkSession)
        customer_keys = union_by_name(
            self.tables[layout.table].select(
                F.xxhash64(F.lit(layout.table), layout.columns[0]).alias("id"),
                *IDENTITY_COLUMNS
            )
            for layout in CUSTOMER_FEEDS
        )
        return has_hot_key(
            customer_keys,
            "id",
            F.when(
                all_not_null(IDENTITY_COLUMNS), F.xxhash64(*exact_identity_columns())
            ),
        )

    @cached_property
    def crowds(self) -> Crowds:
        """Hot identity keys, such as placeholder names, that have too many rows for a single task."""
        if not self.crowded:
            return Crowds(IDENTITY_COLUMNS)
        customer_dfs = [
            self.tables[layout.table].select(
                layout.columns[0], *exact_identity_columns()
            )
            for layout in CUSTOMER_FEEDS
        ]
        return Crowds.find(customer_dfs, IDENTITY_COLUMNS)

    def matched_part(self, row_filter: RowFilter, join_fn: JoinFunction) -> DataFrame:
        """Return the :attr:`matched` rows for one key subset of the skew join defined by :attr:`crowds`."""
        return spend.join_buyers_by_identity(
            row_filter(self.a_side), row_filter(self.b_side), join_fn
        )

    def best_spenders(self, count: int) -> DataFrame:
        """Return :attr:`spenders` rows that include at least each identity's top ``count`` distinct account pairs."""
        if self.crowds.tiled is None:
            return self.spenders
        a_side = spend.top_buyers_per_identity(self.a_side, "sum_a", count)
        b_side = spend.top_buyers_per_identity(self.b_side, "sum_b", count)
        return self._passing(
            Crowds(IDENTITY_COLUMNS).in_parts(
                lambda _, join_fn: spend.join_buyers_by_identity(
                    a_side, b_side, join_fn
                )
            )
        )

    def narrowed(self, row_filter: RowFilter) -> "Audience":
        """Return the audience restricted to identities that pass ``row_filter``, which is applied before matching."""
        subset = Audience(
            self.tables, self.thresholds, self._totals, row_filter(self.earners)
        )
        subset.a_side, subset.b_side, subset.crowds = (
            row_filter(self.a_side),
            row_filter(self.b_side),
            self.crowds,
        )
        return subset

    def _passing(self, matched: DataFrame) -> DataFrame:
        return matched.filter(
            F.col("purchases") > self.thresholds.transaction_threshold
        )

    def _shop_totals(self, source: str) -> DataFrame:
        if self._totals is None:
            return spend.net_spend_by_customer(
                self.tables[LEDGER_TABLES[source]], source
            )
        return self._totals.filter(F.col("source") == source).select("custid", "spend")


def join_spenders_to_earners(
    spenders: DataFrame, earners: DataFrame, join_fn: JoinFunction, *extra_keys: str
) -> DataFrame:
    """Full outer join spenders to earners on the identity columns and any ``extra_keys``."""
    return join_fn(
        spenders,
        earners.withColumnRenamed("id", "c_id"),
        [*extra_keys, *IDENTITY_COLUMNS],
        "full",
    )


def member_id() -> Column:
    """Return the first non-null id in source order A, B, C. The id ranges overlap, so this is not a unique key."""
    return F.coalesce("a_id", "b_id", "c_id").alias("id")


def member_source() -> Column:
    """Return the source that :func:`member_id` was taken from."""
    return (
        F.when(F.isnotnull("a_id"), "A")
        .when(F.isnotnull("b_id"), "B")
        .otherwise("C")
        .alias("source")
    )


def member_preference() -> Column:
    """Return shop A's ``preferred`` flag, or the default if it is null or empty."""
    return (
        F.when(F.col("preferred") != "", F.col("preferred"))
        .otherwise(DEFAULT_PREFERRED)
        .alias("preferred")
    )


def member_columns() -> list[Column | str]:
    """Return the output columns for a qualified row. ``own_or_rent`` is defaulted only when null, not when empty."""
    return [
        member_id(),
        member_source(),
        *IDENTITY_COLUMNS,
        member_preference(),
        "est_income",
        F.coalesce("own_or_rent", F.lit(UNKNOWN_TENURE)).alias("own_or_rent"),
        "purchases",
    ]
