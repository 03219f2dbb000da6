"""Streaming aggregations over both ledgers: net spend per account, daily totals and threshold alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.functions.numbers import MONEY_TYPE, total
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import lookup_join, upsert_by_key
from kinfold.plans.ledger.entries import (
    ACCOUNT_KEY,
    LEDGER_TABLES,
    get_account_entries,
    is_return,
    get_shop_entries,
)
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion, Version
from kinfold.streaming.base import StreamJob
from kinfold.workspace import materialize, short_lived_tables


class NetSpend(StreamJob):
    """Maintain each account's net spend and whether it exceeds the threshold. Late entries are never dropped."""

    inputs = tuple(LEDGER_TABLES.values())

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        super().__init__(spark, folder)
        self._threshold = threshold

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        totals_df = (
            get_account_entries(streams)
            .groupBy(*ACCOUNT_KEY)
            .agg(
                F.count("*").alias("entries"),
                total("amount").alias("spend"),
                F.max("received_on").alias("last_received"),
            )
            .withColumn("qualifies", F.col("spend") > self._threshold)
        )
        return {"totals": self.keep_current(totals_df, ACCOUNT_KEY)}


class DailyTotals(StreamJob):
    """Aggregate sales and returns by shop and transaction date.

    Entries received within ``lateness_days`` of their transaction date are counted; all others go to ``untimely``.
    This depends only on the entry's own dates, so rows may arrive in any order. State is one row per shop and day,
    so a watermark would save very little and would silently drop on-time entries from a file that is loaded late.
    """

    inputs = tuple(LEDGER_TABLES.values())

    def __init__(self, spark: SparkSession, folder: str, lateness_days: int = 7):
        super().__init__(spark, folder)
        self._lateness_days = lateness_days

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        entries_df = union_by_name(
            get_shop_entries(streams[ledger], source)
            for source, ledger in LEDGER_TABLES.items()
        )
        is_on_time = F.coalesce(
            F.datediff("received_on", "trans_day").between(0, self._lateness_days),
            F.lit(False),
        )
        on_time_df = entries_df.filter(is_on_time)
        totals_df = on_time_df.groupBy("source", "trans_day").agg(
            F.count("*").alias("entries"),
            total(F.when(~is_return(), F.col("amount"))).alias("bought"),
            total(F.when(is_return(), -F.col("amount"))).alias("returned"),
            total("amount").alias("net_amount"),
        )
        return {
            "totals": self.keep_current(totals_df, ["source", "trans_day"]),
            "untimely": self.append_files(entries_df.filter(~is_on_time), "untimely"),
        }


class ThresholdAlerts(StreamJob):
    """Raise one alert per account, for the first day on which its end-of-day balance exceeds the threshold.

    Rows should arrive in ``received_on`` order. A day may span micro-batches, and a return can offset a purchase
    from the same day, so each shop's latest day stays open until a later one arrives. Its totals are buffered in
    the ``open`` table. When the day closes, only its accounts are updated in ``balances``.

    An account that receives a late row for a closed day is recomputed from its history in ``closed``. Only new alerts
    are added to the single output table; if a late row changes or retracts an alert, it is corrected in place.
    """

    inputs = tuple(LEDGER_TABLES.values())
    prefers_order = True

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        super().__init__(spark, folder)
        self._threshold = threshold

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        amounts_df = get_account_entries(streams).select(
            *ACCOUNT_KEY, F.col("received_on").alias("day"), "amount"
        )
        return {"alerts": self.publish(amounts_df, "append", self._add_batch)}

    def expected_alerts(self) -> DataFrame:
        """Return the alerts the output will contain once the open days close, assuming no more rows arrive."""
        version = self.versions.current()
        pending_df = _extract_new_alerts(self._settled(version, version.read("open")))
        return upsert_by_key(version.read("rows"), pending_df, ACCOUNT_KEY).filter(
            F.isnotnull("alert_on")
        )

    def close_day(self) -> None:
        """Finalize the open days and raise their alerts. Call this only while no query is running."""
        with short_lived_tables(), self.versions.draft() as draft:
            daily_df = draft.read("open")
            draft.append(
                "next_days",
                daily_df.groupBy("source").agg(
                    F.date_add(F.max("day"), 1).alias("day")
                ),
            )
            self._close(draft, daily_df, is_open=F.lit(False))

    def _add_batch(self, draft: DraftVersion, batch_df: DataFrame) -> None:
        amounts_df = (
            union_by_name([draft.read("open"), batch_df]) if draft.tables else batch_df
        )
        daily_df = materialize(
            amounts_df.groupBy(*ACCOUNT_KEY, "day").agg(total("amount").alias("amount"))
        )
        # Include next_days so that a finalized day is never reopened.
        started_days_df = (
            union_by_name([daily_df, draft.read("next_days")])
            if "next_days" in draft.tables
            else daily_df
        )
        self._close(
            draft, daily_df, is_open=F.col("day") == _latest_day(started_days_df)
        )

    def _close(self, draft: DraftVersion, daily_df: DataFrame, is_open: Column) -> None:
        draft.write("open", daily_df.filter(is_open))
        closing_df = daily_df.filter(~is_open)
        balances_df = draft.upsert(
            "balances", self._settled(draft, closing_df), ACCOUNT_KEY
        )
        draft.append("closed", closing_df)
        draft.upsert(
            "rows",
            _extract_new_alerts(balances_df),
            ACCOUNT_KEY,
            gone=F.isnull("alert_on"),
        )

    def _settled(self, version: Version, daily_df: DataFrame) -> DataFrame:
        """Return the new balance, ``alert`` and previously ``raised`` alert for each account in ``daily_df``."""
        null_alert = F.lit(None).cast(f"struct<day: date, balance: {MONEY_TYPE}>")
        amounts_df = daily_df.withColumns({"alert": null_alert, "raised": null_alert})
        if "balances" in version.tables:
            amounts_df = union_by_name([amounts_df, self._carried(version, daily_df)])
        running_balance = F.sum("amount").over(
            Window.partitionBy(*ACCOUNT_KEY).orderBy("day")
        )
        candidate_alert = F.when(
            F.col("balance") > self._threshold, F.struct("day", "balance")
        )
        return (
            amounts_df.withColumn("balance", running_balance)
            .groupBy(*ACCOUNT_KEY)
            .agg(
                F.max("day").alias("day"),
                total("amount").alias("amount"),
                F.coalesce(F.min("alert"), F.min(candidate_alert)).alias("alert"),
                F.min("raised").alias("raised"),
            )
        )

    def _carried(self, version: Version, daily_df: DataFrame) -> DataFrame:
        """Return the prior state of each account in ``daily_df``: its balance, or all closed days if it has late data."""
        accounts_df = materialize(
            daily_df.groupBy(*ACCOUNT_KEY).agg(F.min("day").alias("first"))
        )
        balances_df = materialize(version.lookup("balances", accounts_df)).withColumn(
            "raised", F.col("alert")
        )
        late_df = accounts_df.join(
            balances_df.select(*ACCOUNT_KEY, F.col("day").alias("last")),
            list(ACCOUNT_KEY),
        ).filter("first <= last")
        if late_df.isEmpty():
            return balances_df
        late_df = materialize(late_df.select(*ACCOUNT_KEY))
        history_df = lookup_join(
            union_by_name(
                [version.read("closed"), balances_df.select(*ACCOUNT_KEY, "raised")]
            ),
            late_df,
            ACCOUNT_KEY,
            "semi",
        )
        return union_by_name(
            [lookup_join(balances_df, late_df, ACCOUNT_KEY, "anti"), history_df]
        )


def _latest_day(days_df: DataFrame) -> Column:
    """Return the latest day for each row's shop. Collected once, since a join would be recomputed by each later step."""
    # Collects only one row per shop to the driver.
    latest_by_shop = dict(
        days_df.groupBy("source").agg(F.unix_date(F.max("day"))).collect()
    )
    return F.date_from_unix_date(
        F.coalesce(
            *(
                F.when(F.col("source") == shop, latest_by_shop.get(shop))
                for shop in LEDGER_TABLES
            )
        )
    )


def _extract_new_alerts(balances_df: DataFrame) -> DataFrame:
    changed_df = balances_df.filter(~F.col("alert").eqNullSafe(F.col("raised")))
    return changed_df.select(
        *ACCOUNT_KEY, F.col("alert.day").alias("alert_on"), "alert.balance"
    )
