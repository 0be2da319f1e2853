"""Means and covariances of a small set of columns, computed in a single scan."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coverstar.small import collect_small


@dataclass(frozen=True)
class Moments:
    """Population moments. A constant column has a variance and covariances of exactly zero."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def moments_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate expression over non-null double columns, to be unpacked by `unpack_moments`.

    Spark accumulates covariances around running means, which is numerically stable for any number of rows.
    """
    pairs = itertools.combinations_with_replacement(columns, 2)
    return F.struct(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
        F.array(*itertools.starmap(F.covar_pop, pairs)).alias("covariances"),
    )


def unpack_moments(summary: Row) -> Moments:
    """Convert the result of `moments_agg` to NumPy arrays."""
    size = len(summary.means)
    if not summary.rows:
        return Moments(0, np.zeros(size), np.zeros((size, size)))
    covariance = build_symmetric_matrix(summary.covariances, size) * np.outer(
        summary.varies, summary.varies
    )
    return Moments(summary.rows, np.array(summary.means), covariance)


def compute_feature_moments(df: DataFrame, features: Mapping[str, Column]) -> Moments:
    """Compute moments of many non-null features: booleans with few combinations, and numerics of moderate magnitude.

    Rows are grouped by the boolean features, so only products of numeric features are summed for each row.
    """
    features_df = df.select(
        *(column.alias(f"x{i}") for i, column in enumerate(features.values()))
    )
    boolean_indices = [
        i for i, (_, dtype) in enumerate(features_df.dtypes) if dtype == "boolean"
    ]
    numeric_indices = [i for i in range(len(features)) if i not in boolean_indices]
    factors = ["1D", *(f"x{i}" for i in numeric_indices)]
    sums_sql = ", ".join(
        f"sum({a} * {b})"
        for a, b in itertools.combinations_with_replacement(factors, 2)
    )
    group_sums_df = features_df.groupBy(*(f"x{i}" for i in boolean_indices)).agg(
        F.expr(f"array({sums_sql})")
    )

    # Within a group, each feature (and the trailing constant term) is a multiple of one of the factors.
    factor_weights = np.zeros((len(features) + 1, len(factors)))
    factor_weights[[-1, *numeric_indices], range(len(factors))] = 1
    gram_matrix = np.zeros((len(features) + 1, len(features) + 1))
    for *group_key, group_sums in sorted(
        collect_small(group_sums_df, "combinations of features")
    ):
        factor_weights[boolean_indices, 0] = group_key
        gram_matrix += (
            factor_weights
            @ build_symmetric_matrix(group_sums, len(factors))
            @ factor_weights.T
        )

    count = gram_matrix[-1, -1]
    means = gram_matrix[-1, :-1] / max(count, 1)
    second_moments = gram_matrix[:-1, :-1] / max(count, 1)
    has_variance = np.diag(second_moments) - means**2 > 1e-12 * np.diag(second_moments)
    return Moments(
        round(count),
        means,
        (second_moments - np.outer(means, means))
        * np.outer(has_variance, has_variance),
    )


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
