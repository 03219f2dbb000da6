"""Jobs that fit a model on the stored tables and apply it to the full dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.plans.identity.records import clean_customer_records
from kinfold.plans.learning import matcher, predictions, resolution
from kinfold.plans.learning.match_weights import fit_match_weights
from kinfold.plans.learning.models import LinearModel
from kinfold.plans.learning.segments import with_segments
from kinfold.plans.ledger.accounts import REPORTING_DAY, buying_habits
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.tables import StoredTables
from kinfold.workspace import materialize, resolve_output_folder


def estimate_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate name and street match weights between shop A's customers and income records, without labels."""
    tables = StoredTables(spark, data_dir)
    return fit_match_weights(tables["a_customers"], tables["cust_info"])


def learn_identity_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained_before: date = matcher.TRAINING_CUTOFF,
) -> DataFrame:
    """Fit the matcher on manual reviews before the cutoff, save it as ``matcher``, and score every reviewed pair."""
    tables = StoredTables(spark, data_dir)
    pairs = matcher.get_reviewed_pairs(tables["match_reviews"], trained_before)
    pair_features = materialize(
        matcher.with_match_features(
            pairs, matcher.normalize_for_matching(clean_customer_records(tables))
        )
    )
    model = matcher.fit_matcher(pair_features)
    model.save(spark, resolve_output_folder(spark, output, "matcher"))
    return matcher.with_match_predictions(pair_features, model).drop("a", "b")


def probabilistic_audience(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    saved_matcher: str | None = None,
) -> DataFrame:
    """Build the audience from people resolved by the matcher, fitting one first unless ``saved_matcher`` is given."""
    tables = StoredTables(spark, data_dir)
    normalized_records = matcher.normalize_for_matching(clean_customer_records(tables))
    if saved_matcher:
        model = LinearModel.load(spark, saved_matcher)
    else:
        pairs = matcher.get_reviewed_pairs(tables["match_reviews"])
        model = matcher.fit_matcher(
            materialize(matcher.with_match_features(pairs, normalized_records))
        )
    return resolution.build_person_audience(
        tables, resolution.resolve_people(normalized_records, model), thresholds
    )


def learn_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the income of shop A's customers, including those missing from the income source."""
    return predictions.predict_missing_incomes(StoredTables(spark, data_dir))


def learn_own_or_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's probability of home ownership, including those whose tenure is unknown."""
    return predictions.predict_home_ownership(
        StoredTables(spark, data_dir)["cust_info"]
    )


def learn_future_spenders(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULTS,
    early_before: date = predictions.FEATURE_CUTOFF,
) -> DataFrame:
    """Predict which accounts below the spend threshold will exceed it, based on their early ledger entries."""
    return predictions.predict_future_spenders(
        StoredTables(spark, data_dir), thresholds.transaction_threshold, early_before
    )


def learn_customer_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    seed: int = 0,
    reporting_day: date = REPORTING_DAY,
) -> DataFrame:
    """Cluster accounts with purchases into segments by recency, frequency and spend (RFM)."""
    return with_segments(
        buying_habits(StoredTables(spark, data_dir), reporting_day), segments, seed
    )
