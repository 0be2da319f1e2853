"""Linear models with a separate effect per region, for any number of regions.

The effects are shrunk towards zero, and unseen regions default to zero. They are absorbed into the
normal equations through per-region sums, so the fit is exact and only fixed-size aggregates are
collected to the driver. At scoring time, the effects table is joined in as the `REGION` term.
"""

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coverstar.operators.joins import join_dimension
from coverstar.plans.models.linear import INTERCEPT, LinearModel, build_linear_model
from coverstar.plans.models.moments import (
    Moments,
    compute_feature_moments,
    build_symmetric_matrix,
)
from coverstar.scratch import materialize
from coverstar.session import run_in_parallel

REGION = "region_level"
# Candidate shrinkage strengths, as the number of zero-effect pseudo-observations added to each region.
# The candidate with the highest likelihood is selected.
PRIOR_ROWS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
# Each variance is inflated by this fraction, so that collinear terms (summing to a constant) can be fitted.
RIDGE = 1e-6


@dataclass(frozen=True)
class RegionalFit:
    """A model over its terms and `REGION`, with the `levels` lookup table (region, `REGION`) of region effects."""

    model: LinearModel
    levels: DataFrame
    label_mean: float = 0.0
    residual_variance: float = 0.0


def with_region_levels(rows: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Join each row's region effect as the `REGION` column, defaulting to zero for unseen regions."""
    return join_dimension(rows, levels_df, ["region"]).fillna({REGION: 0.0})


def fit_least_squares(
    rows: DataFrame, terms: Mapping[str, Column], label: Column
) -> RegionalFit:
    """Regress the label on the terms and regions, using two parallel scans."""
    values = [F.lit(1), *terms.values(), label]
    aggregated_df = rows.groupBy("region").agg(
        *(F.sum(value.cast("double")).alias(f"s{i}") for i, value in enumerate(values))
    )
    moments, region_sums_df = run_in_parallel(
        rows.sparkSession,
        lambda: compute_feature_moments(rows, {**terms, "_label": label}),
        lambda: materialize(aggregated_df),
    )
    row_count, *sums = map(F.col, region_sums_df.columns[1:])
    if not moments.count:
        return RegionalFit(
            LinearModel({}, {}),
            region_sums_df.select("region", F.lit(0.0).alias(REGION)),
        )

    best_fit = min(
        (
            _solve_normal_equations(moments, absorbed)
            for absorbed in _absorb_region_effects(region_sums_df)
        ),
        key=lambda fit: fit.deviance,
    )
    (offset, *slopes), (*means, label_mean) = best_fit.solution, moments.means.tolist()
    intercept = label_mean + offset - float(np.dot(slopes, means))
    residual_sum = sum(
        (total * -slope for total, slope in zip(sums, slopes)),
        sums[-1] - row_count * intercept,
    )
    return RegionalFit(
        build_linear_model(
            [*terms, REGION],
            intercept,
            np.array([*slopes, 1]),
            np.array([*means, -offset]),
        ),
        region_sums_df.select(
            "region", (residual_sum / (row_count + best_fit.prior_rows)).alias(REGION)
        ),
        label_mean,
        best_fit.variance,
    )


def fit_discriminant(
    rows: DataFrame, terms: Mapping[str, Column], label: Column
) -> RegionalFit:
    """Model the log-odds of a boolean label with Fisher's linear discriminant, a rescaled least-squares fit."""
    fit = fit_least_squares(rows, terms, label)
    positive_rate = fit.label_mean
    if not 0 < positive_rate < 1:
        return RegionalFit(LinearModel({}, {}), fit.levels)
    r_squared = 1 - fit.residual_variance / (positive_rate * (1 - positive_rate))
    midpoint = positive_rate + r_squared * (0.5 - positive_rate)
    coefficients = {
        name: coefficient / fit.residual_variance
        for name, coefficient in fit.model.coefficients.items()
    }
    coefficients[INTERCEPT] += (
        math.log(positive_rate / (1 - positive_rate)) - midpoint / fit.residual_variance
    )
    return RegionalFit(LinearModel(coefficients, fit.model.means), fit.levels)


def _absorb_region_effects(region_sums_df: DataFrame) -> list[Row]:
    """Compute the region effects' explained cross-products and complexity penalty for each of `PRIOR_ROWS`."""
    sums = list(map(F.col, region_sums_df.columns[1:]))
    prior = F.col("prior_rows")
    explained = (
        F.sum(a * b / (sums[0] + prior))
        for a, b in itertools.combinations_with_replacement(sums, 2)
    )
    by_prior = region_sums_df.withColumn(
        "prior_rows", F.explode(F.lit(list(PRIOR_ROWS)))
    ).groupBy(prior)
    totals_df = by_prior.agg(
        F.array(*explained).alias("explained"),
        F.sum(F.log1p(sums[0] / prior)).alias("complexity"),
    )
    return sorted(totals_df.collect())


def _solve_normal_equations(moments: Moments, absorbed: Row) -> Row:
    """Solve the normal equations to regress the centred label on a constant and the centred terms."""
    size = len(moments.means) + 1
    gram_matrix, centring = np.eye(size), np.eye(size)
    gram_matrix[1:, 1:], centring[1:, 0] = moments.covariance, -moments.means
    variances = np.append(0, np.diag(moments.covariance))
    gram_matrix += (
        np.diag(RIDGE * variances)
        - centring
        @ build_symmetric_matrix(absorbed.explained, size)
        @ centring.T
        / moments.count
    )

    fit_mask = np.append(True, variances[1:-1] > 0)
    solution = np.zeros(size - 1)
    solution[fit_mask] = np.linalg.solve(
        gram_matrix[:-1, :-1][fit_mask][:, fit_mask], gram_matrix[:-1, -1][fit_mask]
    )
    variance = max(
        float(gram_matrix[-1, -1] - solution @ gram_matrix[:-1, -1]),
        np.finfo(float).tiny,
    )
    deviance = moments.count * math.log(variance) + absorbed.complexity
    return Row(
        prior_rows=absorbed.prior_rows,
        solution=solution.tolist(),
        variance=variance,
        deviance=deviance,
    )
