"""Unsupervised estimation of Fellegi-Sunter weights for the name and street fields."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.identity import normalized_identity_columns
from kinfold.operators.frames import select_without_pushdown, union_by_name
from kinfold.plans.identity.matching import NAME_AND_STREET

EM_ITERATIONS = 20

# Initial EM parameters, and the clipping margin that keeps probabilities away from 0 and 1.
_START_SHARE, _START_M, _START_U = 0.1, 0.9, 0.1
_EPSILON = 1e-6

# Row i flags the fields that agree in pattern i; the first field is the most significant bit of i.
_AGREEMENT_PATTERNS = np.array(list(product([0, 1], repeat=len(NAME_AND_STREET))))

_WEIGHTS_SCHEMA = (
    "field_name string, m_prob double, u_prob double, match_share double, pairs bigint"
)


def fit_match_weights(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate each field's agreement probability among matches (``m_prob``) and non-matches (``u_prob``).

    Candidate pairs consist of one distinct complete identity from each table, blocked on postcode.
    """
    counts = count_agreement_patterns(left, right)
    if not any(counts):
        return left.sparkSession.createDataFrame([], _WEIGHTS_SCHEMA)
    match_share, m, u = _expectation_maximisation(np.array(counts, float))
    weights = left.sparkSession.createDataFrame(
        pa.table({"field_name": NAME_AND_STREET, "m_prob": m, "u_prob": u})
    )
    return weights.withColumns(
        {
            "match_share": F.lit(float(match_share)),
            "pairs": F.lit(sum(counts)).cast("bigint"),
        }
    )


def count_agreement_patterns(left: DataFrame, right: DataFrame) -> list[int]:
    """Count the pairs with each of the eight agreement patterns, without generating the pairs.

    The number of pairs that agree on at least a given set of fields is the sum, over those fields' values, of the
    left count times the right count. Inclusion-exclusion then gives the number that agree on exactly that set.
    """
    identities = union_by_name(
        select_without_pushdown(
            table, *normalized_identity_columns(), F.lit(is_left).alias("is_left")
        )
        for table, is_left in ((left, True), (right, False))
    )
    field_bits = enumerate(reversed(NAME_AND_STREET))
    masked_fields = [
        F.when(F.bit_get("pattern", F.lit(bit)) == 1, F.col(name))
        for bit, name in field_bits
    ]
    inclusive_counts_df = (
        identities.dropna()
        .distinct()
        .withColumn(
            "pattern",
            F.explode(F.sequence(F.lit(0), F.lit(len(_AGREEMENT_PATTERNS) - 1))),
        )
        .groupBy("pattern", "postcode", *masked_fields)
        .agg((F.count_if("is_left") * F.count_if(~F.col("is_left"))).alias("pairs"))
        .groupBy("pattern")
        .sum("pairs")
    )
    inclusive_counts = dict(inclusive_counts_df.take(len(_AGREEMENT_PATTERNS)))
    return [
        sum(
            (-1) ** (superset ^ pattern).bit_count() * count
            for superset, count in inclusive_counts.items()
            if superset & pattern == pattern
        )
        for pattern in range(len(_AGREEMENT_PATTERNS))
    ]


def _expectation_maximisation(
    counts: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    match_share = _START_SHARE
    m = _START_M
    u = _START_U
    for _ in range(EM_ITERATIONS):
        p_match = match_share * np.where(_AGREEMENT_PATTERNS, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(_AGREEMENT_PATTERNS, u, 1 - u).prod(
            axis=1
        )
        matches, non_matches = (
            counts * likelihood / (p_match + p_non_match)
            for likelihood in (p_match, p_non_match)
        )
        estimates = (
            matches.sum() / counts.sum(),
            np.average(_AGREEMENT_PATTERNS, 0, matches),
            np.average(_AGREEMENT_PATTERNS, 0, non_matches),
        )
        match_share, m, u = (
            np.clip(estimate, _EPSILON, 1 - _EPSILON) for estimate in estimates
        )
    return match_share, m, u
