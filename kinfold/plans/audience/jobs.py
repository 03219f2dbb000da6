"""Jobs that build, export and report on the audience."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators.frames import union_by_name
from kinfold.plans.audience import answers, campaigns, income, reports
from kinfold.plans.audience.recurring import run_deliveries
from kinfold.plans.audience.selection import Audience
from kinfold.plans.audience.tallies import count_member_rows
from kinfold.plans.ledger.entries import account_spend, entries
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources import layouts
from kinfold.sources.export import (
    add_empty_partitions,
    read_export,
    read_export_records,
    write_export,
)
from kinfold.sources.files import read_feed, restore_feed
from kinfold.sources.staging import stage_feeds
from kinfold.sources.tables import StoredTables, Tables, write_table
from kinfold.workspace import (
    materialize,
    resolve_output_folder,
    new_scratch_path,
    shared_folder,
    run_concurrently,
    create_temp_folder,
)


def export_audience(
    spark: SparkSession,
    input_dir: str,
    output: str,
    thresholds: Thresholds = DEFAULTS,
    *,
    strict: bool = False,
    newline_column: bool = False,
    record_length: int = layouts.RECORD_LENGTH,
) -> DataFrame:
    """Build the audience from the five feeds' files, export it, and return the export as a DataFrame.

    Args:
        spark: the Spark session.
        input_dir: directory containing ``a-customers*``, ``a-transactions*``, ``b-customers*``, ``b-transactions*``
            and ``cust-info*``, each as files or as a folder of files.
        output: output directory. The audience is written to ``export``, loaded rows and bad records to ``staged``.
        thresholds: the thresholds for qualifying for the audience.
        strict: fail on a bad record instead of quarantining it. On failure, the previous export is left unchanged.
        newline_column: add the thirteenth field that legacy readers expect.
        record_length: bytes per income record, including any trailing line break.
    """
    members = Audience(
        _load_files(spark, input_dir, output, strict, record_length), thresholds
    ).members
    write_export(members, f"{output}/export", newline_column=newline_column)
    return read_export(spark, f"{output}/export", members.schema)


def answer_questions(
    spark: SparkSession,
    input_dir: str,
    output: str,
    thresholds: Thresholds = DEFAULTS,
    *,
    strict: bool = False,
    newline_column: bool = False,
    record_length: int = layouts.RECORD_LENGTH,
) -> DataFrame:
    """Export the audience as :func:`export_audience` does, then overwrite and return the ``answers`` table."""
    tables = _load_files(spark, input_dir, output, strict, record_length)
    audience = Audience(tables, thresholds, materialize(account_spend(entries(tables))))
    write_export(audience.members, f"{output}/export", newline_column=newline_column)
    return write_table(answers.answers(audience), f"{output}/answers")


def audience_from_files(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
    strict: bool = False,
    newline_column: bool = False,
    record_length: int = layouts.RECORD_LENGTH,
) -> DataFrame:
    """Restore the archived deliveries as raw files and run the export job on them end to end."""
    folders = _restore_files(spark, data_dir), output or new_scratch_path(
        spark, "audience"
    )
    return export_audience(
        spark,
        *folders,
        thresholds,
        strict=strict,
        newline_column=newline_column,
        record_length=record_length,
    )


def answers_from_files(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
    strict: bool = False,
    newline_column: bool = False,
    record_length: int = layouts.RECORD_LENGTH,
) -> DataFrame:
    """Restore the deliveries as files and compute the top earner, top spender, join audits and audience size."""
    folders = _restore_files(spark, data_dir, dated=True), output or new_scratch_path(
        spark, "answers"
    )
    return answer_questions(
        spark,
        *folders,
        thresholds,
        strict=strict,
        newline_column=newline_column,
        record_length=record_length,
    )


def recurring_audience_run(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
    strict: bool = False,
    newline_column: bool = False,
) -> DataFrame:
    """Replay the archived deliveries by day, using one file name per feed, and return the membership history.

    The first run stops at the median delivery date, to verify that the job can resume before it is scheduled.
    """
    tables = StoredTables(spark, data_dir)
    input_dir = create_temp_folder(spark, "restored")

    def restore_daily_files(layout: layouts.Layout) -> None:
        restore_feed(
            tables[layout.feed],
            input_dir,
            layout,
            dated=True,
            as_name=f"{layout.file_prefix}.dat",
        )

    run_concurrently(spark, restore_daily_files, layouts.FEEDS)
    records = union_by_name(tables[layout.feed] for layout in layouts.FEEDS)
    (median_date,) = records.agg(F.percentile_approx("received_on", 0.5)).first()
    folders = (input_dir, output or new_scratch_path(spark, "recurring"))
    options = {"stored": tables, "strict": strict}
    run_deliveries(
        spark,
        *folders,
        thresholds,
        until=median_date,
        newline_column=newline_column,
        **options,
    )
    return run_deliveries(
        spark, *folders, thresholds, newline_column=newline_column, **options
    )


def customer_audience(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the audience table with the customers who qualify by spend or by income."""
    members = Audience(StoredTables(spark, data_dir), thresholds).members
    return write_table(members, resolve_output_folder(spark, output, "audience"))


def sink_pipe_export(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
    newline_column: bool = False,
) -> DataFrame:
    """Export the audience as pipe-delimited text and return the records that were written."""
    folder = resolve_output_folder(spark, output, "export")
    write_export(
        Audience(StoredTables(spark, data_dir), thresholds).members,
        folder,
        newline_column=newline_column,
    )
    return read_export_records(spark, folder)


def campaign_audiences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build every campaign's audience in one run, and export each to ``campaigns/campaign_id=<id>``."""
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "campaigns")
    members = materialize(campaigns.campaign_audiences(tables))
    write_export(
        members.hint("rebalance", "campaign_id"), folder, split_by="campaign_id"
    )
    # Write an empty partition for each campaign with no members, so it is not mistaken for a failed export.
    add_empty_partitions(tables["campaigns"], folder, split_by="campaign_id")
    return members


def deduplicated_audience(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export each person once to ``mailing/list``, and members who cannot be mailed to ``mailing/set_aside``."""
    folder = resolve_output_folder(spark, output, "mailing")
    tables = StoredTables(spark, data_dir)
    audience = Audience(tables, thresholds, materialize(account_spend(entries(tables))))
    write_table(campaigns.get_unreachable_members(audience), f"{folder}/set_aside")
    mailing_list = campaigns.build_mailing_list(audience)
    write_export(mailing_list, f"{folder}/list")
    return read_export(spark, f"{folder}/list", mailing_list.schema)


def audience_control_group(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS, seed: int = 0
) -> DataFrame:
    """Assign a reproducible random 10% of each source's members to a campaign control group."""
    return campaigns.assign_control_group(
        count_member_rows(Audience(StoredTables(spark, data_dir), thresholds)), seed
    )


def audience_funnel(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Report the row count after each stage of the audience pipeline."""
    return reports.build_funnel_report(StoredTables(spark, data_dir), thresholds)


def spend_reconciliation(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Report where spend is dropped or double-counted between the ledgers and the audience."""
    return reports.build_reconciliation_report(
        StoredTables(spark, data_dir), thresholds
    )


def earner_decisions(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Report why each income row is included in or excluded from the audience."""
    return income.earner_decisions(
        StoredTables(spark, data_dir)["cust_info"], thresholds
    )


def audience_by_region(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Summarize the audience per district, per province and overall."""
    return reports.summarize_by_region(
        Audience(StoredTables(spark, data_dir), thresholds)
    )


def audience_threshold_grid(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    incomes: Sequence[int] = range(10_000, 200_001, 10_000),
    spends: Sequence[int] = range(50_000, 1_000_001, 50_000),
) -> DataFrame:
    """Compute the audience size for a grid of income and spend thresholds, to help tune them."""
    return reports.build_threshold_grid(
        StoredTables(spark, data_dir), thresholds, incomes, spends
    )


def top_spenders_by_region(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` spenders per province, ranked by combined spend."""
    return reports.top_spenders_by_region(
        Audience(StoredTables(spark, data_dir), thresholds), count
    )


def spend_by_income_band(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    bands: int = 10,
) -> DataFrame:
    """Report spend per income band, to assess whether income is a useful selection criterion."""
    return reports.spend_by_income_band(
        Audience(StoredTables(spark, data_dir), thresholds), bands
    )


def _restore_files(spark: SparkSession, data_dir: str, dated: bool = False) -> str:
    tables = StoredTables(spark, data_dir)
    input_dir = create_temp_folder(spark, "restored")
    run_concurrently(
        spark,
        lambda layout: restore_feed(tables[layout.feed], input_dir, layout, dated),
        layouts.FEEDS,
    )
    return input_dir


def _load_files(
    spark: SparkSession, input_dir: str, output: str, strict: bool, record_length: int
) -> Tables:
    """Stage all five feeds after checking that none is missing and that the session has a shared folder."""
    shared_folder(spark)
    feeds = layouts.with_record_length(record_length)
    records = dict(
        zip(
            feeds,
            run_concurrently(
                spark, lambda layout: read_feed(spark, input_dir, layout), feeds
            ),
        )
    )
    return stage_feeds(spark, records, f"{output}/staged", strict)
