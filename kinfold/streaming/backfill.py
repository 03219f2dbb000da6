"""Replay historical data through a streaming job in arrival order, so that it can go live with complete state."""

from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.dates import iso_day
from kinfold.operators.frames import union_by_name
from kinfold.sources.filesystem import list_names, make_marker
from kinfold.sources.tables import Tables, write_table
from kinfold.streaming.base import StreamJob
from kinfold.workspace import run_concurrently

ROWS_PER_PERIOD = 500_000_000
BYTES_PER_BATCH = 16 << 30

# Dates are represented as days since the Unix epoch. Null dates sort first.
_NULL_DAY_SENTINEL = -(2**31)


def backfill(job: StreamJob, tables: Tables) -> None:
    """Write new rows to the job's landing folder one period at a time, running the job after each period.

    The job stops after every period and resumes from its checkpoint, like a scheduled job. New rows are found by
    comparing with the landed data, so the backfill can be interrupted at any point, and rows for any date can be
    added between runs.
    """
    spark = job.spark
    landing_dir = f"{job.folder}/landing"
    history = {name: tables[name] for name in job.inputs}
    landed_periods = list_names(spark, f"{landing_dir}/_landed")
    landed_tables = {
        name: spark.read.schema(df.schema).parquet(
            *(f"{landing_dir}/{name}/{period}" for period in landed_periods)
        )
        for name, df in history.items()
        if landed_periods
    }
    landed_counts = _count_rows_per_day(landed_tables)
    missing_counts = _count_rows_per_day(history) - landed_counts
    last_landed_days = dict(sorted(landed_counts))

    def write_period(name: str, first_day: int, last_day: int, period: str) -> None:
        in_period = _is_between(_arrival_day(history[name]), first_day, last_day)
        df = history[name].filter(in_period)
        if name in last_landed_days and first_day <= last_landed_days[name]:
            df = df.exceptAll(landed_tables[name].filter(in_period))
        write_table(df, f"{landing_dir}/{name}/{period}")

    def catch_up() -> None:
        job.catch_up(
            {
                name: _read_backfill_stream(df, f"{landing_dir}/{name}", job)
                for name, df in history.items()
            }
        )

    if landed_periods and not missing_counts:
        catch_up()
        return
    # Use at least two periods on the first run, to test checkpoint recovery before the job goes live.
    for index, day_range in enumerate(
        _split_into_periods(missing_counts, at_least=1 if landed_periods else 2),
        len(landed_periods),
    ):
        period = f"period-{index:05d}"
        run_concurrently(
            spark,
            lambda args: write_period(*args),
            [(name, *day_range, period) for name in history],
        )
        make_marker(spark, f"{landing_dir}/_landed/{period}")
        catch_up()


def _count_rows_per_day(tables: Tables) -> Counter[tuple[str, int]]:
    day_dfs = [
        df.select(F.lit(name).alias("name"), _arrival_day(df).alias("day"))
        for name, df in tables.items()
    ]
    epoch_day = F.coalesce(F.unix_date("day"), F.lit(_NULL_DAY_SENTINEL))
    row_counts = (
        union_by_name(day_dfs).groupBy("name", epoch_day).count().collect()
        if day_dfs
        else []
    )
    return Counter({(name, day): count for name, day, count in row_counts})


def _split_into_periods(
    row_counts: Counter[tuple[str, int]], at_least: int
) -> list[tuple[int, int]]:
    """Return the first and last day of each period, balanced by row count. Empty input gives one empty period."""
    rows_per_day = Counter({} if row_counts else {_NULL_DAY_SENTINEL: 0})
    for (_, day), count in row_counts.items():
        rows_per_day[day] += count
    days = sorted(rows_per_day)
    period_size = min(row_counts.total() // at_least + 1, ROWS_PER_PERIOD)
    period_by_day = dict(
        zip(
            days,
            (
                running_total // period_size
                for running_total in accumulate(rows_per_day[day] for day in days)
            ),
        )
    )
    return [
        (min(period), max(period))
        for period in (list(group) for _, group in groupby(days, period_by_day.get))
    ]


def _read_backfill_stream(df: DataFrame, folder: str, job: StreamJob) -> DataFrame:
    """Stream the landed files. A period's files are unordered, so jobs that prefer order get one micro-batch."""
    rate_limit = {} if job.prefers_order else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    return (
        df.sparkSession.readStream.schema(df.schema)
        .options(**rate_limit)
        .parquet(folder, recursiveFileLookup=True)
    )


def _arrival_day(df: DataFrame) -> Column:
    """Return the arrival date. Income estimates have none, so their estimate date is used instead."""
    return (
        F.col("received_on")
        if "received_on" in df.columns
        else iso_day(F.col("info_date"))
    )


def _is_between(day: Column, first_day: int, last_day: int) -> Column:
    """Build a date range filter that compares the column directly with dates, to allow predicate pushdown."""
    start, end = (
        F.date_from_unix_date(F.lit(None if bound == _NULL_DAY_SENTINEL else bound))
        for bound in (first_day, last_day)
    )
    return (
        day.isNull() | (day <= end)
        if first_day == _NULL_DAY_SENTINEL
        else day.between(start, end)
    )
