"""Predict income, home ownership and future spend, each with a 20% holdout for evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import IDENTITY_COLUMNS, normalized_identity_columns
from kinfold.functions.numbers import total
from kinfold.operators.frames import select_without_pushdown
from kinfold.operators.joins import lookup_join
from kinfold.plans.learning.models import (
    LinearModel,
    log_scale,
    number,
    train_test_role,
    with_label,
    with_target_encoding,
)
from kinfold.plans.ledger.entries import (
    ACCOUNT_KEY,
    get_account_entries,
    is_return,
    get_shop_entries,
)
from kinfold.plans.quality.addresses import with_street_parts
from kinfold.sources.tables import Tables
from kinfold.workspace import materialize

FEATURE_CUTOFF = date(2023, 1, 1)

_LOCATION_COLUMNS = ("postcode", "post_town", "district")
_RECENT_DAYS = 91


def predict_missing_incomes(tables: Tables) -> DataFrame:
    """Return each shop A customer's known income, if any, and the income predicted from location and purchases."""
    customers_df = select_without_pushdown(
        tables["a_customers"], "custid", *normalized_identity_columns(), "preferred"
    )
    incomes_df = (
        select_without_pushdown(
            tables["cust_info"].filter(F.col("est_income") > 0),
            *normalized_identity_columns(),
            "est_income",
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.max("est_income").alias("est_income"))
    )
    profiles_df = (
        with_street_parts(
            lookup_join(customers_df, incomes_df, IDENTITY_COLUMNS, "left")
        )
        .groupBy("custid")
        .agg(
            F.max("est_income").alias("known_income"),
            F.bool_or(F.col("preferred") == "1").alias("is_preferred"),
            *_address_aggregates(),
        )
    )
    purchase_stats_df = (
        get_shop_entries(tables["a_transactions"], "A")
        .filter(~is_return() & (F.col("price") > 0))
        .groupBy("custid")
        .agg(
            F.count("*").alias("visits"),
            F.avg(F.log("price")).alias("price_level"),
            total("amount").alias("spend"),
        )
    )
    data_role = F.when(F.isnull("known_income"), "unknown").otherwise(
        train_test_role("custid")
    )
    dataset_df = with_label(
        profiles_df.join(purchase_stats_df, "custid", "left").withColumn(
            "data_role", data_role
        ),
        F.log("known_income"),
    )
    # The mean price is noisy for customers with few purchases, so weight it by the purchase count.
    price_weight = F.col("visits") / (F.col("visits") + 5)
    features = {
        **_address_features(),
        "is_preferred": F.col("is_preferred"),
        "trust": price_weight,
        "trusted_price_level": price_weight * F.col("price_level"),
        "log_visits": log_scale("visits"),
        "log_spend": log_scale("spend"),
        "has_bought": F.isnotnull("visits"),
    }
    return _fit_and_predict(
        dataset_df, features, _LOCATION_COLUMNS, logistic=False
    ).select(
        "custid",
        "data_role",
        "known_income",
        F.exp("prediction").alias("predicted_income"),
    )


def predict_home_ownership(cust_info_df: DataFrame) -> DataFrame:
    """Return each ID's known tenure, if its records agree, and its ownership probability given income and address."""
    tenure = F.upper("own_or_rent")
    owns = F.bool_or(tenure == "O")
    rents = F.bool_or(tenure == "R")
    profiles_df = (
        with_street_parts(
            select_without_pushdown(
                cust_info_df,
                "id",
                *normalized_identity_columns(),
                "est_income",
                "own_or_rent",
            )
        )
        .groupBy("id")
        .agg(
            F.when(owns & ~rents, "O").when(rents & ~owns, "R").alias("known_status"),
            F.avg(F.log("est_income")).alias("income_level"),
            *_address_aggregates(),
        )
    )
    data_role = F.when(F.isnull("known_status"), "unknown").otherwise(
        train_test_role("id")
    )
    dataset_df = with_label(
        profiles_df.withColumn("data_role", data_role), F.col("known_status") == "O"
    )
    features = {
        **_address_features(),
        "log_income": F.col("income_level"),
        "has_income": F.isnotnull("income_level"),
    }
    return _fit_and_predict(
        dataset_df, features, _LOCATION_COLUMNS, logistic=True
    ).select(
        "id", "data_role", "known_status", F.col("prediction").alias("own_probability")
    )


def predict_future_spenders(
    tables: Tables, threshold: int, cutoff_date: date
) -> DataFrame:
    """Predict whether accounts at or below the threshold at the cutoff go on to exceed it, alongside the actual outcome."""
    days_before_cutoff = F.datediff(F.lit(cutoff_date), "received_on")
    is_before_cutoff = days_before_cutoff > 0
    amount = F.col("amount")
    is_prior_purchase = is_before_cutoff & ~is_return()
    accounts_df = (
        get_account_entries(tables)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum(F.when(is_before_cutoff, amount)).alias("early_spend"),
            (total(amount) > threshold).alias("passed"),
            F.count_if(is_prior_purchase).alias("visits"),
            F.count_if(is_prior_purchase & (days_before_cutoff <= _RECENT_DAYS)).alias(
                "recent_visits"
            ),
            F.avg(F.when(is_prior_purchase, log_scale(amount))).alias("basket"),
            F.min(F.when(is_before_cutoff, days_before_cutoff)).alias("idle_days"),
            F.max(F.when(is_before_cutoff, days_before_cutoff)).alias("known_days"),
        )
        .filter(F.col("early_spend") <= threshold)
        .withColumn("data_role", train_test_role("custid"))
    )
    log_scaled_cols = (
        "early_spend",
        "visits",
        "recent_visits",
        "idle_days",
        "known_days",
    )
    features = {
        **{f"log_{name}": log_scale(name) for name in log_scaled_cols},
        "log_shortfall": log_scale(threshold - F.col("early_spend")),
        "log_basket": F.col("basket"),
        "in_shop_a": F.col("source") == "A",
    }
    return _fit_and_predict(
        with_label(accounts_df, F.col("passed")), features, (), logistic=True
    ).select(
        *ACCOUNT_KEY,
        "data_role",
        "early_spend",
        "passed",
        F.col("prediction").alias("pass_probability"),
    )


def _address_aggregates() -> list[Column]:
    """Return aggregate expressions for an account's location and the address components its records contain."""
    return [
        *(F.max(col_name).alias(col_name) for col_name in _LOCATION_COLUMNS),
        F.bool_or("parsed").alias("has_house_no"),
        F.bool_or(F.isnotnull("flat_no")).alias("has_flat_no"),
        F.bool_or(F.isnotnull("street_kind")).alias("has_street"),
    ]


def _address_features() -> dict[str, Column]:
    return {name: F.col(name) for name in ("has_house_no", "has_flat_no", "has_street")}


def _fit_and_predict(
    df: DataFrame,
    features: dict[str, Column],
    categorical_cols: tuple[str, ...],
    logistic: bool,
) -> DataFrame:
    """Fit a model on the labelled rows and add a ``prediction`` column to every row."""
    df = materialize(
        df.withColumns({name: number(value) for name, value in features.items()})
    )
    if categorical_cols:
        df = materialize(with_target_encoding(df, categorical_cols))
    return df.withColumn(
        "prediction",
        LinearModel.fit(df, [*features, *categorical_cols], logistic).prediction(),
    )
