"""Run the streaming jobs on historical data. Rerunning with the same ``output`` processes only new rows."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.tables import StoredTables
from kinfold.streaming.audience import LiveAudience, TopEarners
from kinfold.streaming.backfill import backfill
from kinfold.streaming.base import StreamJob
from kinfold.streaming.totals import DailyTotals, NetSpend, ThresholdAlerts
from kinfold.streaming.transactions import (
    LedgerIngest,
    ReturnMatching,
    TransactionDedup,
)
from kinfold.workspace import resolve_output_folder


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest both shops' raw ledger lines into one typed table, exactly once."""
    return _run_backfill(
        spark, data_dir, output, "ledger_ingest", LedgerIngest
    ).result()


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate shop A's transactions, dropping re-sent copies but keeping corrections."""
    return _run_backfill(
        spark, data_dir, output, "transaction_dedup", TransactionDedup
    ).result()


def stream_return_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match shop A's returns to purchases from the preceding 30 days as both arrive."""
    return _run_backfill(
        spark, data_dir, output, "return_matching", ReturnMatching
    ).result()


def stream_net_spend(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each account's net spend from both ledger streams."""
    job = _run_backfill(
        spark,
        data_dir,
        output,
        "net_spend",
        NetSpend,
        threshold=thresholds.transaction_threshold,
    )
    return job.result()


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily sales and returns per shop, accepting rows up to a week late and quarantining the rest."""
    return _run_backfill(spark, data_dir, output, "daily_totals", DailyTotals).result()


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
    close_day: bool = False,
) -> DataFrame:
    """Raise an alert for the first day on which each account's cumulative spend exceeds the threshold.

    The latest day may be incomplete, so its provisional alerts are returned but not yet appended to the output. They
    are appended if ``close_day`` is set, or if no ``output`` is given, since such a run cannot be resumed.
    """
    threshold = thresholds.transaction_threshold
    job = _run_backfill(
        spark,
        data_dir,
        output,
        "threshold_alerts",
        ThresholdAlerts,
        threshold=threshold,
    )
    if output and not close_day:
        return job.expected_alerts()
    job.close_day()
    return job.result()


def stream_top_vips(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain the list of top earners as new and revised income estimates arrive."""
    return _run_backfill(
        spark, data_dir, output, "top_earners", TopEarners, thresholds=thresholds
    ).result()


def stream_audience(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain the audience from both ledger streams, adding and removing members as their spend changes."""
    settings = {"customers": StoredTables(spark, data_dir), "thresholds": thresholds}
    return _run_backfill(
        spark, data_dir, output, "live_audience", LiveAudience, **settings
    ).result()


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    kind: type[StreamJob],
    **settings: object
) -> StreamJob:
    job = kind(spark, resolve_output_folder(spark, output, name), **settings)
    backfill(job, StoredTables(spark, data_dir))
    return job
