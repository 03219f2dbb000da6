"""Transaction-level streaming jobs: ingestion, deduplication and matching returns to purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.operators.frames import union_by_name, uppercase_string_columns
from kinfold.operators.joins import lookup_join
from kinfold.plans.ledger.entries import (
    LEDGER_TABLES,
    TRANSACTION_FIELDS,
    is_return,
    get_shop_entries,
    normalize_shop_rows,
)
from kinfold.sources.layouts import A_TRANSACTIONS, LEDGER_FEEDS
from kinfold.sources.records import get_loaded_rows, parse_records, get_rejected_records
from kinfold.sources.tables import Tables
from kinfold.sources.versions import DraftVersion
from kinfold.streaming.base import StreamJob, deduplicate_stream
from kinfold.workspace import materialize

# Columns used to join a return to its purchase.
_PURCHASE_JOIN_KEY = ["purchase_transid", "custid"]


class LedgerIngest(StreamJob):
    """Parse both shops' raw ledger feeds, appending typed rows to ``ledger`` and rejected records to ``quarantine``."""

    inputs = tuple(layout.feed for layout in LEDGER_FEEDS)

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        valid_dfs, rejected_dfs = [], []
        for source, layout in zip(LEDGER_TABLES, LEDGER_FEEDS):
            parsed_df = parse_records(streams[layout.feed], layout)
            valid_dfs.append(normalize_shop_rows(get_loaded_rows(parsed_df), source))
            rejected_dfs.append(get_rejected_records(parsed_df, layout))
        ledger_df = union_by_name(valid_dfs).select(
            "source", "line_id", "received_on", "transid", *TRANSACTION_FIELDS
        )
        return {
            name: self.append_files(df, name)
            for name, df in (
                ("ledger", ledger_df),
                ("quarantine", union_by_name(rejected_dfs)),
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/ledger")


class TransactionDedup(StreamJob):
    """Deduplicate shop A's transactions. A row that differs in any field is a correction and is also emitted.

    There is no watermark, because duplicates must be detected however late they arrive.
    """

    inputs = (A_TRANSACTIONS.table,)

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        deduplicated_df = deduplicate_stream(
            uppercase_string_columns(
                streams[A_TRANSACTIONS.table].select(*A_TRANSACTIONS.columns)
            )
        )
        return {
            "transactions": self.publish(
                deduplicated_df,
                "update",
                lambda draft, batch_df: draft.append("rows", batch_df),
            )
        }


class ReturnMatching(StreamJob):
    """Match shop A's returns to the same customer's purchases, regardless of which arrives first.

    Rows that were more than ``lateness_days`` old when received are ignored, and a return must be dated within
    ``return_days`` of its purchase. Both checks use only the dates in the rows, so rows may arrive out of order.

    Each micro-batch is joined with the rows of the ``seen`` table within ``return_days`` of its date range, which
    also identifies redelivered rows. Older table layers are not read. A stream-stream join would send all returns
    that reference one purchase to a single task, and its watermark would drop late-arriving files.
    """

    inputs = (A_TRANSACTIONS.table,)
    prefers_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        return_days: int = 30,
        lateness_days: int = 30,
    ):
        super().__init__(spark, folder)
        self._return_days = return_days
        self._lateness_days = lateness_days

    def writers(self, streams: Tables) -> dict[str, DataStreamWriter]:
        eligible_df = (
            get_shop_entries(streams[A_TRANSACTIONS.table], "A")
            .filter(
                F.datediff("received_on", "trans_day").between(0, self._lateness_days)
            )
            .select(
                F.when(is_return(), F.col("transid")).alias("return_transid"),
                F.when(is_return(), F.col("returnid"))
                .otherwise(F.col("transid"))
                .alias("purchase_transid"),
                "custid",
                "trans_day",
            )
            .dropna(subset=_PURCHASE_JOIN_KEY)
        )
        return {"matches": self.publish(eligible_df, "append", self._match)}

    def _match(self, draft: DraftVersion, batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.distinct())
        flagged_df = incoming_df.withColumn("is_new", F.lit(True))
        min_day, max_day = incoming_df.agg(
            F.min("trans_day"), F.max("trans_day")
        ).first()
        if min_day and "seen" in draft.tables:
            window_start = min_day - timedelta(self._return_days)
            window_end = max_day + timedelta(self._return_days)
            history_df = draft.read("seen", since=window_start.isoformat()).filter(
                F.col("trans_day").between(window_start, window_end)
            )
            matched_history_df = lookup_join(
                history_df,
                incoming_df.select(*_PURCHASE_JOIN_KEY).distinct(),
                _PURCHASE_JOIN_KEY,
                "semi",
            )
            grouped = union_by_name(
                [flagged_df, matched_history_df.withColumn("is_new", F.lit(False))]
            ).groupBy(*incoming_df.columns)
            flagged_df = materialize(grouped.agg(F.bool_and("is_new").alias("is_new")))
        if max_day:
            draft.append(
                "seen",
                flagged_df.filter("is_new").drop("is_new"),
                until=max_day.isoformat(),
            )
        returns_df = flagged_df.filter(F.isnotnull("return_transid")).withColumnRenamed(
            "trans_day", "return_day"
        )
        purchases_df = flagged_df.filter(F.isnull("return_transid")).selectExpr(
            "purchase_transid",
            "custid",
            "trans_day AS purchase_day",
            "is_new AS new_purchase",
        )
        matches_df = (
            lookup_join(returns_df, purchases_df, _PURCHASE_JOIN_KEY)
            .filter(F.col("is_new") | F.col("new_purchase"))
            .filter(
                F.datediff("return_day", "purchase_day").between(0, self._return_days)
            )
        )
        draft.append(
            "rows",
            matches_df.select(
                "return_transid",
                "purchase_transid",
                "custid",
                "purchase_day",
                "return_day",
            ),
        )
