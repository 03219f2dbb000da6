"""Summary metrics reported for every run: the top earner, the top spender and the row count of each step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, NAME_COLUMNS
from kinfold.functions.numbers import MONEY_TYPE, sum_or_zero
from kinfold.operators.frames import union_by_name
from kinfold.plans.audience import income, spend
from kinfold.plans.audience.selection import Audience, member_source
from kinfold.plans.audience.tallies import count_member_rows


def get_top_earner(audience: Audience) -> DataFrame:
    """Return the highest income row remaining after the top earners are excluded, if any."""
    return (
        audience.earners.drop("own_or_rent")
        .orderBy(F.desc("est_income"), "id", *IDENTITY_COLUMNS)
        .limit(1)
    )


def top_spender(audience: Audience) -> DataFrame:
    """Return the row with the highest combined spend, if any exceeds the threshold."""
    tie_breakers = [
        F.asc_nulls_last(name) for name in ("a_id", "b_id", *IDENTITY_COLUMNS)
    ]
    candidates = audience.best_spenders(1).select(
        "a_id", "b_id", *IDENTITY_COLUMNS, "purchases"
    )
    return candidates.orderBy(F.desc("purchases"), *tie_breakers).limit(1)


def answers(audience: Audience) -> DataFrame:
    """Return eight ``question``/``answer`` rows. The top income and top spender rows also identify the person, if any."""
    tables = audience.tables
    thresholds = audience.thresholds

    def build_person_answer(question: str, df: DataFrame) -> DataFrame:
        top_record = F.max(
            F.struct(F.col("answer").cast(MONEY_TYPE), "source", "id", *NAME_COLUMNS)
        ).alias("only")
        return (
            df.agg(top_record)
            .select(F.lit(question), "only.*")
            .toDF("question", "answer", "source", "id", *NAME_COLUMNS)
        )

    def count_join_rows(shop: str, totals: DataFrame) -> DataFrame:
        join_counts = spend.compare_join_types(
            totals,
            tables[f"{shop}_customers"],
            thresholds.transaction_threshold,
            shop == "b",
        )
        return join_counts.select(
            *(
                F.col(name).alias(f"{shop}_{name}")
                for name in ("inner_rows", "outer_rows")
            )
        )

    earner_columns = {"answer": F.col("est_income"), "source": F.lit("C")}
    spender_columns = {
        "answer": F.col("purchases"),
        "source": member_source(),
        "id": F.coalesce("a_id", "b_id"),
    }
    vip_count = F.count_if(
        F.col("est_income") > income.get_vip_income_threshold(thresholds)
    )
    count_dfs = [
        count_join_rows("a", audience.a_totals),
        count_join_rows("b", audience.b_totals),
        tables["cust_info"].agg(
            F.least(vip_count, F.lit(max(thresholds.max_reject, 0))).alias("vip_rows")
        ),
        count_member_rows(audience).agg(sum_or_zero("rows").alias("audience_rows")),
    ]
    return union_by_name(
        [
            build_person_answer(
                "top_income", get_top_earner(audience).withColumns(earner_columns)
            ),
            build_person_answer(
                "top_spender", top_spender(audience).withColumns(spender_columns)
            ),
            *(
                count_df.unpivot([], count_df.columns, "question", "answer")
                for count_df in count_dfs
            ),
        ]
    )
