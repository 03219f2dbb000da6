"""Streaming jobs that incrementally maintain the audience and its list of top earners."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.functions.dates import iso_day
from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.nulls import all_not_null
from kinfold.functions.numbers import MONEY_TYPE
from kinfold.operators.frames import union_by_name
from kinfold.operators.ranking import top_n_rows
from kinfold.plans.audience.selection import Audience
from kinfold.plans.identity.records import SOURCE_LAYOUTS, union_customer_records
from kinfold.plans.ledger.entries import (
    ACCOUNT_KEY,
    LEDGER_TABLES,
    account_spend,
    entries,
)
from kinfold.settings import Thresholds
from kinfold.sources.filesystem import get_input_size
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion, Version
from kinfold.streaming.base import StreamJob
from kinfold.workspace import materialize, materialize_partitioned, short_lived_tables


class TopEarners(StreamJob):
    """Publish the top earners, ranked by the latest income estimate for each ID.

    A lowered estimate can promote any other ID, so all IDs above the income threshold are stored in ``candidates``.
    Each micro-batch upserts only the changed IDs and ranks only ``reserve``: the rows above the cutoff in ``bar``,
    chosen to leave a buffer of ``runners_up`` rows. The candidates are rescanned only when that buffer is exhausted.
    """

    inputs = ("cust_info",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds,
        runners_up: int = 1_000,
    ):
        super().__init__(spark, folder)
        self._thresholds = thresholds
        self._reserve_size = max(thresholds.max_reject, 0) + runners_up

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        candidates_df = (
            streams["cust_info"]
            .select(
                "id", iso_day(F.col("info_date")).alias("estimated_on"), "est_income"
            )
            .dropna()
            .groupBy("id")
            .agg(
                F.max(F.struct("estimated_on", "est_income")).alias("current"),
                F.max("est_income").alias("highest"),
            )
            .filter(F.col("highest") > self._thresholds.vip_income)
            .select("id", "current.est_income", "current.estimated_on")
        )
        return {"top_earners": self.publish(candidates_df, "update", self._rank)}

    def _rank(self, draft: DraftVersion, batch_df: DataFrame) -> None:
        changes_df = materialize(batch_df)
        limit = self._thresholds.max_reject
        draft.upsert("candidates", changes_df, ["id"], gone=~self._beats(None))
        if "reserve" in draft.tables:
            cutoff = draft.read("bar").first()
            evicted_df = changes_df.filter(~self._beats(cutoff)).join(
                draft.read("reserve"), "id", "semi"
            )
            reserve_updates_df = union_by_name(
                [changes_df.filter(self._beats(cutoff)), evicted_df]
            )
            if reserve_updates_df.isEmpty():
                return
            draft.upsert(
                "reserve", reserve_updates_df, ["id"], gone=~self._beats(cutoff)
            )
            reserve_count = draft.read("reserve").count()
            if cutoff and reserve_count < limit:
                self._refill(draft, draft.read("candidates"))
            elif reserve_count > 2 * self._reserve_size:
                self._refill(draft, draft.read("reserve"))
        else:
            self._refill(draft, draft.read("candidates"))
        draft.write("rows", _rank_top_earners(draft.read("reserve"), limit))

    def _beats(self, cutoff: Row | None) -> Column:
        """Return whether a row ranks above the cutoff or, if there is none, exceeds the income threshold."""
        income = F.col("est_income")
        if cutoff is None:
            return income > self._thresholds.vip_income
        return (income > cutoff.est_income) | (
            (income == cutoff.est_income) & (F.col("id") < cutoff.id)
        )

    def _refill(self, draft: DraftVersion, earners: DataFrame) -> None:
        """Rebuild the reserve. The highest-ranked earner that does not fit becomes the new cutoff."""
        ranked_df = materialize(_rank_top_earners(earners, self._reserve_size + 1))
        in_reserve = F.col("vip_rank") <= self._reserve_size
        draft.write("bar", ranked_df.filter(~in_reserve))
        draft.drop("reserve")
        draft.upsert("reserve", ranked_df.filter(in_reserve).drop("vip_rank"), ["id"])


class LiveAudience(StreamJob):
    """Incrementally maintain the audience from both ledger streams and the static customer tables.

    The customer tables are read once, on the first start, and stored by *group*: a blocking key shared by rows that
    can match. Each micro-batch rematches only the groups of accounts whose spend changed and upserts their members.

    Two accounts can exceed the threshold together only if one exceeds half of it. Until a group has had such an
    account, its members are its top earners and it is skipped. After that, all its accounts are kept in ``watched``.
    """

    inputs = tuple(LEDGER_TABLES.values())

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: Tables,
        thresholds: Thresholds,
    ):
        super().__init__(spark, folder)
        self._customers = customers
        self._thresholds = thresholds

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        if not self.versions.current().tables:
            with short_lived_tables(), self.versions.draft() as draft:
                self._prepare(draft)
        return {
            "audience": self.publish(
                account_spend(entries(streams)), "update", self._update
            )
        }

    def result(self) -> DataFrame:
        return super().result().drop("group")

    def _prepare(self, draft: DraftVersion) -> None:
        shop_tables = {
            name: self._customers[name] for name in ("a_customers", "b_customers")
        }
        customers_df = union_customer_records(
            {
                **shop_tables,
                "cust_info": Audience(self._customers, self._thresholds).earners,
            }
        )
        identities_df = customers_df.withColumns(
            dict(zip(IDENTITY_COLUMNS, exact_identity_columns()))
        )
        records_df = draft.upsert(
            "records",
            identities_df.select("*", _group_key()),
            ["group"],
            size=get_input_size(identities_df),
        )
        draft.upsert(
            "groups", _get_shop_accounts(records_df, "group").distinct(), ACCOUNT_KEY
        )
        empty_totals_df = (
            _get_shop_accounts(records_df)
            .filter(F.lit(False))
            .withColumn("spend", F.lit(0).cast(MONEY_TYPE))
        )
        draft.upsert("watched", empty_totals_df.select(*ACCOUNT_KEY), ACCOUNT_KEY)
        audience = self._audience(
            records_df.filter(F.col("source") == "C"), empty_totals_df
        )
        # No rows are paired without spend, so skip the check for skewed keys.
        audience.crowded = False
        draft.upsert("rows", _get_members_with_group(audience), ["group"])

    def _update(self, draft: DraftVersion, batch_df: DataFrame) -> None:
        before = self.versions.current()
        new_totals_df = draft.upsert("totals", batch_df, ACCOUNT_KEY)
        changes_df = self._decisive(before, new_totals_df)
        # A shop B account without a customer record forms its own group, which is missing from the lookup table.
        fallback_groups_df = changes_df.filter(F.col("source") == "B").select(
            F.xxhash64(*ACCOUNT_KEY).alias("group")
        )
        affected_groups_df = materialize(
            union_by_name(
                [draft.lookup("groups", changes_df).select("group"), fallback_groups_df]
            ).distinct()
        )
        # Partition by source because matching reads records and totals one source at a time.
        records_df = materialize_partitioned(
            draft.lookup("records", affected_groups_df), "source"
        )
        accounts_df = union_by_name(
            [_get_shop_accounts(records_df), changes_df]
        ).distinct()
        if "watched" in draft.tables:
            accounts_df = draft.upsert("watched", accounts_df, ACCOUNT_KEY)
        totals_df = materialize_partitioned(
            _latest_totals(before, new_totals_df, accounts_df), "source"
        )
        members_df = _get_members_with_group(self._audience(records_df, totals_df))
        draft.upsert(
            "rows",
            union_by_name([members_df, affected_groups_df]),
            ["group"],
            gone=F.isnull("source"),
        )

    def _decisive(self, before: Version, changes_df: DataFrame) -> DataFrame:
        """Return the changed accounts that can affect the audience, or all of them if there is no ``watched`` table."""
        if "watched" not in before.tables:
            return changes_df.select(*ACCOUNT_KEY)
        threshold = self._thresholds.transaction_threshold
        is_high_spend = F.col("spend") > min(threshold, threshold // 2)
        relevant_df = changes_df.filter(is_high_spend).select(*ACCOUNT_KEY)
        # The watched table is empty until some spend has been recorded.
        if "totals" in before.tables:
            relevant_df = union_by_name(
                [
                    relevant_df,
                    before.lookup("watched", changes_df.filter(~is_high_spend)),
                ]
            )
        return materialize(relevant_df)

    def _audience(self, records_df: DataFrame, totals: DataFrame) -> Audience:
        tables = {
            layout.table: records_df.filter(
                F.col("source") == source
            ).withColumnRenamed("id", layout.columns[0])
            for source, layout in SOURCE_LAYOUTS.items()
        }
        earners_df = tables["cust_info"].select(
            "id", *IDENTITY_COLUMNS, "est_income", "own_or_rent"
        )
        return Audience(tables, self._thresholds, totals, earners_df)


def _get_members_with_group(audience: Audience) -> DataFrame:
    return audience.members.select("*", _group_key())


def _latest_totals(
    before: Version, new_totals_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Return each account's total from the micro-batch, falling back to its previously stored total, if any."""
    changed_df = new_totals_df.join(accounts_df, list(ACCOUNT_KEY), "semi")
    if "totals" not in before.tables:
        return changed_df
    stored_df = before.lookup("totals", accounts_df).withColumnRenamed(
        "spend", "stored"
    )
    return changed_df.join(stored_df, list(ACCOUNT_KEY), "full").select(
        *ACCOUNT_KEY, F.coalesce("spend", "stored").alias("spend")
    )


def _rank_top_earners(earners: DataFrame, count: int) -> DataFrame:
    return top_n_rows(earners, [F.desc("est_income"), "id"], count, "vip_rank")


def _group_key() -> Column:
    """Build the blocking key. Identities with nulls never match and are keyed by account. Collisions only merge groups."""
    return (
        F.when(all_not_null(IDENTITY_COLUMNS), F.xxhash64(*IDENTITY_COLUMNS))
        .otherwise(F.xxhash64("source", "id"))
        .alias("group")
    )


def _get_shop_accounts(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    return records_df.filter(F.col("source") != "C").select(
        "source", F.col("id").alias("custid"), *extra_columns
    )
