"""Linear models over named terms, which are non-null numeric or boolean columns."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.plans.models.moments import compute_feature_moments
from coverstar.small import collect_small, create_small_df

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = "term string, coefficient double, training_mean double"


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by term, including `INTERCEPT`, and each term's mean over the training rows.

    A model fitted without usable training data has no terms and predicts null.
    """

    coefficients: Mapping[str, float]
    means: Mapping[str, float]

    def score(self, terms: Mapping[str, Column]) -> Column:
        """Return the linear predictor: the intercept plus the weighted terms."""
        names = sorted(self.coefficients.keys() - {INTERCEPT})
        weighted_terms = (
            terms[name].cast("double") * self.coefficients[name] for name in names
        )
        return sum(
            weighted_terms, F.lit(self.coefficients.get(INTERCEPT)).cast("double")
        )

    def probability(self, terms: Mapping[str, Column]) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score(terms)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with `COEFFICIENT_SCHEMA` for storage."""
        rows = (
            {
                "term": name,
                "coefficient": coefficient,
                "training_mean": self.means[name],
            }
            for name, coefficient in self.coefficients.items()
        )
        return create_small_df(spark, rows, COEFFICIENT_SCHEMA)

    @classmethod
    def from_frame(cls, coefficients_df: DataFrame) -> LinearModel:
        """Load a model from a DataFrame produced by `to_frame`."""
        rows = collect_small(coefficients_df, "coefficients")
        return cls(
            {row.term: row.coefficient for row in rows},
            {row.term: row.training_mean for row in rows},
        )


def fit_logistic(
    df: DataFrame, terms: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a maximum-likelihood logistic regression with MLlib. With only one class, the intercept is infinite."""
    moments = compute_feature_moments(df, {**terms, "_label": label})
    if not moments.count:
        return LinearModel({}, {})
    means = moments.means[:-1]
    has_variance = moments.deviations[:-1] > 0
    slopes = np.zeros(len(terms))
    if not moments.deviations[-1]:
        return build_linear_model(
            terms, math.inf if moments.means[-1] else -math.inf, slopes, means
        )

    values = F.array(
        *(
            column.cast("double")
            for column in itertools.compress(terms.values(), has_variance)
        )
    )
    features = array_to_vector(values.cast("array<double>"))
    training_df = df.select(
        features.alias("features"), label.cast("double").alias("label")
    )
    model = GeneralizedLinearRegression(family="binomial", tol=1e-8, maxIter=30).fit(
        training_df
    )
    slopes[has_variance] = model.coefficients
    return build_linear_model(terms, model.intercept, slopes, means)


def build_linear_model(
    terms: Iterable[str], intercept: float, slopes: np.ndarray, means: np.ndarray
) -> LinearModel:
    """Build a model with one slope and one training mean per named term."""
    names = [INTERCEPT, *terms]
    return LinearModel(
        dict(zip(names, [float(intercept), *slopes.tolist()])),
        dict(zip(names, [1.0, *means.tolist()])),
    )
