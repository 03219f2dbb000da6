"""Cluster accounts into segments by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.plans.learning.models import log_scale
from kinfold.workspace import materialize

_RFM_COLUMNS = ("recency_days", "purchase_days", "spend")


def with_segments(rfm_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each account's ``segment`` using k-means on standardised log recency, frequency and spend."""
    rfm_df = materialize(rfm_df)
    log_features = [log_scale(col_name) for col_name in _RFM_COLUMNS]
    stats = rfm_df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    if stats[0][0] is None:
        return rfm_df.withColumn("segment", F.lit(0))
    scaled_features = {
        f"scaled_{col_name}": (feature - mean) / stddev if stddev else F.lit(0.0)
        for col_name, feature, (mean, stddev) in zip(_RFM_COLUMNS, log_features, stats)
    }
    assembled_df = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(rfm_df.withColumns(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(assembled_df)
    return model.transform(assembled_df).select(*rfm_df.columns, "segment")
