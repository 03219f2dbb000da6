"""Audience membership history, computed for all days at once instead of rebuilding the audience for each day.

The inputs are two change logs. ``records`` holds the customer and income rows by arrival ``day``, and ``spending``
holds each account's daily net spend. An account's state is valid for the half-open interval [``since``, ``until``).
Membership and an account's maximum metrics depend only on each source's maximum for its identity, so intervals are
aggregated per identity and the audience's joined rows are never built.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, exact_identity_columns
from kinfold.functions.nulls import all_not_null
from kinfold.functions.numbers import MONEY_TYPE, total
from kinfold.operators.frames import union_by_name
from kinfold.operators.joins import apply_with_skew_handling, lookup_join
from kinfold.plans.audience.income import get_vip_income_threshold
from kinfold.plans.identity.records import union_customer_records
from kinfold.plans.ledger.entries import get_account_entries
from kinfold.session import get_shuffle_partitions
from kinfold.settings import Thresholds
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize

# Sentinels in days since the Unix epoch. Stored tables are valid from OUTSET, and open intervals end at FOR_EVER.
OUTSET, FOR_EVER = -(2**31), 2**31 - 1

_ACCOUNT_KEY = ["source", "id"]
_IDENTITY_HASH_COLUMNS = ["high", "low"]
_INTERVAL_COLUMNS = ["since", "until"]
_METRIC_COLUMNS = ["purchases", "est_income"]


def build_record_log(tables: Tables, day: Column) -> DataFrame:
    """Return customer and income rows with a 128-bit hash of their exact ``identity``, null if any field is null."""
    identity = F.when(
        all_not_null(IDENTITY_COLUMNS), _identity_hash(*exact_identity_columns())
    ).alias("identity")
    return union_customer_records(tables).select(
        *_ACCOUNT_KEY, day.alias("day"), identity, "est_income"
    )


def build_spend_log(tables: Tables, day: Column) -> DataFrame:
    """Return the net ``amount`` of purchases and returns per account and day."""
    by_day = get_account_entries(tables).groupBy(
        "source", F.col("custid").alias("id"), day.alias("day")
    )
    return by_day.agg(total("amount").alias("amount"))


def compact_spend_log(spend_log: DataFrame) -> DataFrame:
    """Compact a spend log to one row per account, with its total ``amount`` and earliest ``day``."""
    return spend_log.groupBy(*_ACCOUNT_KEY).agg(
        F.min("day").alias("day"), total("amount").alias("amount")
    )


def spending_from(start: int, totals: DataFrame, recent: DataFrame) -> DataFrame:
    """Build a spend log that gives every account's balance from ``start`` on, without reading earlier history.

    ``recent`` must contain all days after ``start``. Subtracting them from ``totals`` gives the opening balances.
    """
    after_start = recent.filter(F.col("day") > start)
    opening_balances = compact_spend_log(
        union_by_name([totals, after_start.withColumn("amount", -F.col("amount"))])
    )
    return union_by_name([opening_balances.filter(F.col("day") <= start), after_start])


def build_membership_periods(
    records: DataFrame,
    spend_log: DataFrame,
    thresholds: Thresholds,
    start: int = OUTSET,
    existing_periods: DataFrame | None = None,
) -> DataFrame:
    """Return one row per account and continuous membership period, numbered from 1 by ``stay_no``.

    ``entered_on`` is null for a period that starts at ``OUTSET``. ``left_on`` is exclusive, and null for an open
    period. ``purchases`` and ``est_income`` are the account's maxima on the period's last day. Only days from
    ``start`` on are computed; earlier history is taken from ``existing_periods``.
    """
    intervals = _build_member_intervals(
        materialize(_build_account_intervals(records, spend_log, thresholds, start)),
        thresholds,
    )
    if existing_periods is not None:
        since = F.coalesce(F.unix_date("entered_on"), F.lit(OUTSET)).alias("since")
        until = F.least(F.unix_date("left_on"), F.lit(start)).alias("until")
        intervals = union_by_name(
            [
                intervals,
                existing_periods.select(
                    *_ACCOUNT_KEY, since, until, *_METRIC_COLUMNS
                ).filter("since < until"),
            ]
        )
    return _merge_intervals(intervals)


def _identity_hash(*columns: Column | str) -> Column:
    return F.struct(
        *(
            F.xxhash64(F.lit(name), *columns).alias(name)
            for name in _IDENTITY_HASH_COLUMNS
        )
    )


def _build_account_intervals(
    records: DataFrame, spend_log: DataFrame, thresholds: Thresholds, start: int
) -> DataFrame:
    """Return the intervals in which an account is a buyer or earner, with its identity and ``spend`` or ``est_income``."""
    versions = records.select(*_ACCOUNT_KEY, "day", F.col("day").alias("edition"))
    events = union_by_name(
        [
            versions,
            spend_log,
            _top_earner_deltas(records.filter("source = 'C'"), thresholds, start),
        ]
    )
    daily_changes = events.groupBy(
        *_ACCOUNT_KEY, F.greatest("day", F.lit(start)).alias("since")
    ).agg(
        F.max("edition").alias("edition"),
        F.sum("amount").alias("amount"),
        F.sum("removals").alias("removals"),
    )
    account_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("since")
    states = daily_changes.select(
        *_ACCOUNT_KEY,
        "since",
        F.lead("since", default=FOR_EVER).over(account_window).alias("until"),
        F.max("edition").over(account_window).alias("day"),
        F.sum("amount").over(account_window).alias("spend"),
        F.sum(F.coalesce("removals", F.lit(0))).over(account_window).alias("removals"),
    )
    deduplicated = records.groupBy(*_ACCOUNT_KEY, "day", "identity").agg(
        F.max("est_income").alias("est_income")
    )
    is_earner = (F.col("est_income") > thresholds.income_threshold) & (
        F.col("removals") == 0
    )
    is_buyer = F.isnotnull("spend") & (F.isnotnull("day") | (F.col("source") == "B"))
    # Flatten the hash: two numeric columns sort much faster than a struct.
    hash_columns = (
        F.coalesce("identity", _identity_hash(*_ACCOUNT_KEY))[name].alias(name)
        for name in _IDENTITY_HASH_COLUMNS
    )
    active = lookup_join(states, deduplicated, [*_ACCOUNT_KEY, "day"], "left").filter(
        is_earner | is_buyer
    )
    return active.select(
        *_ACCOUNT_KEY, *_INTERVAL_COLUMNS, *hash_columns, "spend", "est_income"
    )


def _top_earner_deltas(
    incomes: DataFrame, thresholds: Thresholds, start: int
) -> DataFrame:
    """Emit +1 for each row ranked as a top earner on an income delivery day, and -1 on the next delivery day."""
    # Collects only one row per delivery day.
    delivery_days = sorted(
        day
        for (day,) in incomes.select(F.greatest("day", F.lit(start)))
        .distinct()
        .collect()
    )
    replaced_on = F.lead("day", default=FOR_EVER).over(
        Window.partitionBy("id").orderBy("day")
    )
    versions = (
        incomes.select("id", "day").distinct().withColumn("replaced_on", replaced_on)
    )
    candidates = lookup_join(
        incomes.filter(F.col("est_income") > get_vip_income_threshold(thresholds)),
        versions,
        ["id", "day"],
    )
    ranked = candidates.select(
        "*", _explode_intervals(F.lit([*delivery_days, FOR_EVER]), "day", "replaced_on")
    )
    # Take the top N per hash bucket and then overall, so no single task ranks all of a day's candidates.
    for bucket in (
        F.pmod(F.xxhash64("id"), F.lit(get_shuffle_partitions(incomes.sparkSession))),
        F.lit(0),
    ):
        rank = F.row_number().over(
            Window.partitionBy("since", bucket).orderBy(F.desc("est_income"), "id")
        )
        ranked = ranked.withColumn("rank", rank).filter(
            F.col("rank") <= thresholds.max_reject
        )
    deltas = ranked.select(
        *_ACCOUNT_KEY, F.expr("stack(2, since, 1, until, -1) AS (day, removals)")
    )
    return deltas.filter(F.col("day") < FOR_EVER)


def _explode_intervals(boundaries: Column, start_col: str, end_col: str) -> Column:
    """Generate a row per interval between consecutive sorted ``boundaries``, from ``start_col`` to ``end_col``."""
    intervals = F.transform(
        boundaries,
        lambda boundary, i: F.struct(
            boundary.alias("since"), F.get(boundaries, i + 1).alias("until")
        ),
    )
    return F.inline(
        F.filter(
            intervals,
            lambda interval: (interval["since"] >= F.col(start_col))
            & (interval["until"] <= F.col(end_col)),
        )
    )


def _build_member_intervals(intervals: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Split each identity's intervals at all of their boundaries, and keep those in which the account is a member."""
    source = F.col("source")
    max_exprs = {
        f"best_{shop.lower()}": F.max(F.when(source == shop, F.col("spend")))
        for shop in "AB"
    }
    max_exprs["best_income"] = F.max("est_income")

    def split_intervals(df: DataFrame) -> DataFrame:
        renamed = df.withColumnsRenamed({"since": "first", "until": "last"})
        return renamed.select(
            "*", _explode_intervals(F.col("cuts"), "first", "last")
        ).select(*intervals.columns)

    def aggregate_with_windows(df: DataFrame) -> DataFrame:
        endpoints = (
            F.collect_set(name).over(Window.partitionBy(*_IDENTITY_HASH_COLUMNS))
            for name in _INTERVAL_COLUMNS
        )
        segments = split_intervals(
            df.withColumn("cuts", F.sort_array(F.array_union(*endpoints)))
        )
        segment_window = Window.partitionBy(*_IDENTITY_HASH_COLUMNS, "since")
        return segments.withColumns(
            {name: expr.over(segment_window) for name, expr in max_exprs.items()}
        )

    def aggregate_with_joins(df: DataFrame) -> DataFrame:
        endpoints = df.select(
            *_IDENTITY_HASH_COLUMNS, F.explode(F.array(*_INTERVAL_COLUMNS)).alias("day")
        )
        boundaries = endpoints.groupBy(*_IDENTITY_HASH_COLUMNS).agg(
            F.sort_array(F.collect_set("day")).alias("cuts")
        )
        segments = materialize(
            split_intervals(lookup_join(df, boundaries, _IDENTITY_HASH_COLUMNS))
        )
        maxima = segments.groupBy(*_IDENTITY_HASH_COLUMNS, "since").agg(
            *(expr.alias(name) for name, expr in max_exprs.items())
        )
        return lookup_join(segments, maxima, [*_IDENTITY_HASH_COLUMNS, "since"])

    def add_max_b_spend(spend_col: str) -> Column:
        return F.coalesce(F.col(spend_col) + F.col("best_b"), spend_col, "best_b").cast(
            MONEY_TYPE
        )

    # A matched row takes the id of its first source, so an account appears only if no earlier source covers it.
    purchases = F.when(source == "A", add_max_b_spend("spend")).when(
        F.isnull("best_a"), F.col("spend")
    )
    has_spender = F.coalesce(
        add_max_b_spend("best_a") > thresholds.transaction_threshold, F.lit(False)
    )
    is_member = F.when(source == "C", ~has_spender).otherwise(
        purchases > thresholds.transaction_threshold
    )
    members = apply_with_skew_handling(
        intervals, _IDENTITY_HASH_COLUMNS, aggregate_with_windows, aggregate_with_joins
    ).filter(is_member)
    income = F.coalesce("est_income", "best_income").alias("est_income")
    return members.select(
        *_ACCOUNT_KEY, *_INTERVAL_COLUMNS, purchases.alias("purchases"), income
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each account's adjacent or overlapping intervals, deduplicating them first to bound their number."""
    deduplicated = intervals.groupBy(*_ACCOUNT_KEY, *_INTERVAL_COLUMNS).agg(
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS)
    )
    account_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy(*_INTERVAL_COLUMNS)
    is_contiguous = F.col("since") <= F.max("until").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = deduplicated.withColumn("opens", ~F.coalesce(is_contiguous, F.lit(False)))
    periods = flagged.withColumn(
        "stay_no", F.count_if("opens").over(account_window).cast("int")
    ).groupBy(*_ACCOUNT_KEY, "stay_no")
    return periods.agg(
        F.date_from_unix_date(F.when(F.min("since") > OUTSET, F.min("since"))).alias(
            "entered_on"
        ),
        F.date_from_unix_date(F.when(F.max("until") < FOR_EVER, F.max("until"))).alias(
            "left_on"
        ),
        *(F.max(F.struct("until", name))[name].alias(name) for name in _METRIC_COLUMNS),
    )
