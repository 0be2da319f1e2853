"""Estimate the weights of the risk score's terms from the data."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coverstar.functions.rating import risk_terms
from coverstar.operators.enrichment import validate_and_clean
from coverstar.plans.models.linear import INTERCEPT
from coverstar.plans.models.moments import Moments, moments_agg, unpack_moments
from coverstar.small import create_small_df
from coverstar.sources.tables import read_table

# Terms are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def solve_least_squares(moments: Moments) -> tuple[list[float], float | None] | None:
    """Regress the last column on the others. Returns ([intercept, *slopes], R squared), or None if not unique."""
    stddevs = moments.deviations[:-1]
    if not stddevs.all():
        return None
    correlation = moments.covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return None
    target_covariances = moments.covariance[:-1, -1]
    target_variance = moments.covariance[-1, -1]
    slopes = np.linalg.solve(correlation, target_covariances / stddevs) / stddevs
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [intercept, *slopes], (
        slopes @ target_covariances / target_variance if target_variance else None
    )


def refit_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress charges on BMI, smoking and age by least squares, to compare with the manually set risk weights.

    Returns one row per term and one for the intercept, in dollars per unit. The coefficients are null
    if there is no unique solution.
    """
    terms = risk_terms()
    features_df = validate_and_clean(
        read_table(spark, data_dir, "raw_rows")
    ).withColumns(terms)
    moments = unpack_moments(
        features_df.agg(moments_agg([*terms, "charges"])).first()[0]
    )
    coefficients, r_squared = solve_least_squares(moments) or (
        [None] * (len(terms) + 1),
        None,
    )
    results = (
        {
            "term": term,
            "coefficient": coefficient,
            "r_squared": r_squared,
            "row_count": moments.count,
        }
        for term, coefficient in zip([INTERCEPT, *terms], coefficients)
    )
    return create_small_df(
        spark,
        results,
        "term string, coefficient double, r_squared double, row_count bigint",
    )
