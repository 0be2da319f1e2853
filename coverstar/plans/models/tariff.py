"""A multiplicative tariff whose fitted totals match the observed charges at every factor level.

This is the method of marginal totals, equivalent to Poisson maximum likelihood. Given the age, BMI
and smoker factors, each region's factor has a closed form. Newton's method therefore only solves for
those ten levels, using aggregates whose size is independent of the number of regions.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from coverstar.errors import CoverstarError
from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES, smokes
from coverstar.operators.enrichment import validate_and_clean
from coverstar.scratch import materialize, scratch_scope
from coverstar.small import array_literal, create_small_df
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

RATING_FACTORS = "rating_factors"

FACTOR_VALUES = {
    AGE_GROUPS.name: AGE_GROUPS.labels,
    BMI_CATEGORIES.name: BMI_CATEGORIES.labels,
    "is_smoker": (False, True),
}
# A level is one value of a factor; a profile has one level per factor. DESIGN_MATRIX one-hot encodes the profiles.
LEVELS = [
    (column, value) for column, values in FACTOR_VALUES.items() for value in values
]
PROFILES = [
    dict(zip(FACTOR_VALUES, values))
    for values in itertools.product(*FACTOR_VALUES.values())
]
DESIGN_MATRIX = np.array(
    [[profile[column] == value for column, value in LEVELS] for profile in PROFILES],
    dtype=float,
)

# The fit has converged once every fitted total is within this relative tolerance of its observed charges.
BALANCE_TOLERANCE = 1e-10
MAX_STEPS = 100
# Up to this many regions are collected to the driver once. With more, each iteration runs a Spark job.
FEW_REGIONS = 5_000

PartialSumFn = Callable[[pd.DataFrame], np.ndarray]


def aggregate_tariff_cells(rows: DataFrame) -> DataFrame:
    """Count the cleaned rows and sum their charges by region and `profile`, an index into `PROFILES`."""
    cells = rows.groupBy(
        AGE_GROUPS.label(),
        BMI_CATEGORIES.label(),
        smokes().alias("is_smoker"),
        "region",
    )
    profile = F.lit(0)
    for column, values in FACTOR_VALUES.items():
        profile = (
            profile * len(values)
            + F.array_position(F.lit(list(values)), F.col(column)).cast("int")
            - 1
        )
    return cells.agg(
        F.count("*").alias("row_count"), F.sum("charges").alias("charges")
    ).withColumn("profile", profile)


@scratch_scope()
def balance(cells: DataFrame) -> np.ndarray:
    """Fit a factor for each of the `LEVELS`, returning NaN for levels absent from `cells`."""
    charges = dict(cells.groupBy("profile").sum("charges").collect())
    observed = (
        np.array([charges.get(profile, 0.0) for profile in range(len(PROFILES))])
        @ DESIGN_MATRIX
    )
    factors = np.full(len(LEVELS), np.nan)
    present = observed > 0
    if present.any():
        factors[present] = np.exp(
            _maximise_likelihood(
                DESIGN_MATRIX[:, present],
                observed[present],
                _make_region_aggregator(cells),
            )
        )
    return factors


def balance_rating_factors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit a four-factor tariff that reproduces the current total charges at every factor level.

    The stored region factors are in dollars; the age group, BMI category and smoker factors are
    multipliers. Returns one row per observed combination, with its mean charges and tariff price.
    """
    cells = materialize(
        aggregate_tariff_cells(
            validate_and_clean(read_table(spark, data_dir, "raw_rows"))
        )
    )
    factors = balance(cells)
    products = array_literal(
        np.exp(DESIGN_MATRIX @ np.nan_to_num(np.log(factors))), DoubleType()
    )
    region_window = Window.partitionBy("region")
    region_factor = F.sum("charges").over(region_window) / F.sum(
        F.col("row_count") * F.col("product")
    ).over(region_window)
    priced = cells.withColumn("product", F.get(products, "profile")).withColumn(
        "factor", region_factor
    )

    multipliers = (
        {"column_name": column, "value": str(value).lower(), "factor": factor}
        for (column, value), factor in zip(LEVELS, factors)
        if not np.isnan(factor)
    )
    level_factors = create_small_df(
        spark, multipliers, "column_name string, value string, factor double"
    )
    region_factors = (
        priced.groupBy("region").agg(F.max("factor")).select(F.lit("region"), "*")
    )
    with TableStore.for_output(spark, store_dir).release() as release:
        release.replace(RATING_FACTORS, level_factors.union(region_factors))

    mean = F.col("charges") / F.col("row_count")
    tariff = F.col("product") * F.col("factor")
    return priced.select(
        *FACTOR_VALUES,
        "region",
        "row_count",
        mean.alias("avg_charges"),
        tariff.alias("tariff"),
    )


def _maximise_likelihood(
    design: np.ndarray,
    observed: np.ndarray,
    aggregate_regions: Callable[[PartialSumFn], np.ndarray],
) -> np.ndarray:
    """Solve for the log factors using Newton's method, halving the step whenever it overshoots."""
    n_levels = len(observed)
    log_factors = np.zeros(n_levels)
    step = np.zeros(n_levels)
    best_log_likelihood = -np.inf
    for _ in range(MAX_STEPS):
        candidate = log_factors + step
        [normaliser], fitted, hessian = np.split(
            aggregate_regions(_likelihood_sums(design, candidate)), [1, n_levels + 1]
        )
        log_likelihood = candidate @ observed - normaliser
        gradient = observed - fitted
        if (abs(gradient) <= BALANCE_TOLERANCE * observed).all():
            return candidate
        if log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        log_factors = candidate
        best_log_likelihood = log_likelihood
        # Only products of factors are identifiable, so the Hessian is singular without a small ridge term.
        step = np.linalg.solve(
            hessian.reshape(n_levels, n_levels) + 1e-10 * np.diag(observed), gradient
        )
        step /= max(1.0, abs(step).max() / 2)
    raise CoverstarError(f"the tariff is not balanced after {MAX_STEPS} steps")


def _likelihood_sums(design: np.ndarray, log_factors: np.ndarray) -> PartialSumFn:
    """Build a function that sums the likelihood normaliser, its gradient (fitted totals) and Hessian over regions."""

    def compute_partial_sums(regions: pd.DataFrame) -> np.ndarray:
        charges = regions["charges"].to_numpy()
        weights = np.stack(regions["row_counts"]) * np.exp(design @ log_factors)
        shares = weights / weights.sum(axis=1, keepdims=True)
        profile_totals = charges @ shares
        level_shares = shares @ design
        hessian = (design.T * profile_totals) @ design - (
            level_shares.T * charges
        ) @ level_shares
        return np.concatenate(
            [
                [charges @ np.log(weights.sum(axis=1))],
                profile_totals @ design,
                hessian.ravel(),
            ]
        )

    return compute_partial_sums


def _make_region_aggregator(cells: DataFrame) -> Callable[[PartialSumFn], np.ndarray]:
    """Build an aggregator that sums a function of the regions' charges and per-profile row counts."""
    counts = ", ".join(
        f"sum(if(profile = {profile}, row_count, 0))"
        for profile in range(len(PROFILES))
    )
    regions = cells.groupBy("region").agg(F.sum("charges"), F.expr(f"array({counts})"))
    regions = regions.drop("region").toDF("charges", "row_counts")
    regions_pdf = pd.DataFrame(regions.take(FEW_REGIONS + 1), columns=regions.columns)
    if len(regions_pdf) <= FEW_REGIONS:
        return lambda sum_fn: sum_fn(regions_pdf)
    materialized = materialize(regions)

    def aggregate_distributed(sum_fn: PartialSumFn) -> np.ndarray:
        def sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (
                pd.DataFrame({"part": sum_fn(batch)}).reset_index() for batch in batches
            )

        totals = (
            materialized.mapInPandas(sum_batches, "index bigint, part double")
            .groupBy("index")
            .sum("part")
        )
        return np.array([total for _, total in sorted(totals.collect())])

    return aggregate_distributed
