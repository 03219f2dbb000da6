"""Linear models that are trained with Spark ML in a few passes and scored as plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators.joins import lookup_join
from kinfold.sources.tables import write_table

TRAIN, TEST = "train", "test"

# IDs divisible by this value are held out for model evaluation.
HOLDOUT_MODULUS = 5

_L2_PENALTY = 1e-3
_MODEL_SCHEMA = "logistic boolean, intercept double, weights map<string,double>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column. A ``logistic`` model applies a sigmoid to the score."""

    logistic: bool
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], logistic: bool
    ) -> "LinearModel":
        """Fit on rows with a non-null ``label``. Return an intercept-only model if the labels do not vary."""
        train_df = df.filter(F.isnotnull("label"))
        count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            label = min_label or 0.0
            # Add-one smoothing keeps the log-odds finite.
            return cls(
                logistic,
                (
                    math.log((count * label + 1) / (count * (1 - label) + 1))
                    if logistic
                    else label
                ),
                {},
            )
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(
            family=family, regParam=_L2_PENALTY, tol=1e-3
        ).fit(assembled_df)
        return cls(
            logistic,
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row table."""
        weights = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        row = F.struct(F.lit(self.logistic), F.lit(self.intercept), weights).cast(
            f"struct<{_MODEL_SCHEMA}>"
        )
        write_table(
            spark.range(1, numPartitions=1).select(F.inline(F.array(row))), path
        )

    def prediction(self) -> Column:
        """Return a column expression that computes the prediction from the feature columns."""
        terms = (
            F.col(name).cast("double") * weight
            for name, weight in sorted(self.weights.items())
        )
        score = sum(terms, F.lit(self.intercept))
        return 1 / (1 + F.exp(-score)) if self.logistic else score


def train_test_role(id_column: str) -> Column:
    """Assign a row with a known target to the train or test split. The split depends only on the ID, so it is stable."""
    return F.when(F.col(id_column) % HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)


def with_label(df: DataFrame, target: Column) -> DataFrame:
    """Add the target as ``label`` on training rows only. No other model input contains the target."""
    return df.withColumn(
        "label", F.when(F.col("data_role") == TRAIN, target.cast("double"))
    )


def with_target_encoding(
    df: DataFrame, categorical_cols: Sequence[str], prior_weight: float = 10.0
) -> DataFrame:
    """Replace each categorical column with its leave-one-out target encoding, centred on the global mean.

    Rare categories are smoothed towards 0, as if each had ``prior_weight`` extra rows at the mean. A row's own
    label is excluded to prevent target leakage.
    """
    global_mean = df.agg(F.avg("label")).first()[0] or 0.0
    residual = F.col("label") - global_mean
    leave_one_out_sum = F.col("_excess") - F.coalesce(residual, F.lit(0.0))
    leave_one_out_count = F.col("_rows") - F.isnotnull("label").cast("int")
    encoded_df = df
    for col_name in categorical_cols:
        stats_df = df.groupBy(col_name).agg(
            F.sum(residual).alias("_excess"), F.count("label").alias("_rows")
        )
        encoded_df = (
            lookup_join(encoded_df, stats_df, [col_name], "left")
            .withColumn(
                col_name,
                F.coalesce(
                    leave_one_out_sum / (leave_one_out_count + prior_weight), F.lit(0.0)
                ),
            )
            .drop("_excess", "_rows")
        )
    return encoded_df


def number(value: Column) -> Column:
    """Cast a feature to double and fill nulls with 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def log_scale(value: Column | str) -> Column:
    """Apply ``log1p`` to a long-tailed value, treating nulls and negatives as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))
