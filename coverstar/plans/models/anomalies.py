"""Anomaly detection for valid but improbable rows, such as a young non-smoker with a senior smoker's charges."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import coalesce_zero
from coverstar.functions.rating import smokes
from coverstar.operators.enrichment import TEXT_COLUMNS, validate_and_clean
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.plans.models.moments import Moments, moments_agg, unpack_moments
from coverstar.scratch import materialize
from coverstar.sources.csv_lines import EXTRACT_COLUMNS, NUMBER_COLUMNS
from coverstar.sources.tables import read_table

# Scores are negative log-likelihoods: a typical row scores about 5, and each additional 2.3 is ten times rarer.
ANOMALY_THRESHOLD = 14.0
# The second fit excludes rows whose numeric columns alone score above this (0.1% of normally distributed data).
TRIM_THRESHOLD = 9.2
# Added to every variance, so that a deviation in a column that is otherwise constant has a finite score.
MIN_VARIANCE = 1e-3

_FEATURE_COLUMNS = [f"_x_{name}" for name in NUMBER_COLUMNS]


def score_rows(df: DataFrame) -> DataFrame:
    """Add `anomaly_score`, the sum of the per-column scores, and `main_reason`, the highest-scoring column.

    Numeric columns are modelled as multivariate normal, separately for smokers and non-smokers, with BMI
    and charges log-transformed. Each is conditioned on the preceding ones, so charges are conditioned on
    the pricing factors. The model is refitted without outliers so that anomalies do not mask one another.
    Categorical values are scored by their rarity.
    """
    values = (F.col("age"), F.ln("bmi"), coalesce_zero("children"), F.ln("charges"))
    features = (
        value.cast("double").alias(name)
        for name, value in zip(_FEATURE_COLUMNS, values)
    )
    features_df = df.select("*", smokes().alias("_smokes"), *features)
    initial_fits = _fit_moments_by_smoker(features_df, F.lit(True))
    trimmed_fits = _fit_moments_by_smoker(
        _with_numeric_scores(features_df, initial_fits),
        _sum_anomaly_scores(NUMBER_COLUMNS) <= TRIM_THRESHOLD,
    )
    scored_df = _with_categorical_scores(
        _with_numeric_scores(features_df, trimmed_fits),
        df,
        sum(fit.count for fit in initial_fits.values()),
    )

    reasons = (
        F.struct(F.col(f"_odd_{name}").alias("odd"), F.lit(name).alias("name"))
        for name in EXTRACT_COLUMNS
    )
    return scored_df.select(
        *df.columns,
        _sum_anomaly_scores(EXTRACT_COLUMNS).alias("anomaly_score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def flag_unusual_records(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for each valid row, to catch data errors that the validation rules miss.

    Returns every valid row with its score, the column that contributes most to it, and a flag for scores
    above the threshold.
    """
    valid_df = validate_and_clean(read_table(spark, data_dir, "raw_rows")).select(
        "src_id", "batch_ts", *EXTRACT_COLUMNS
    )
    return score_rows(valid_df).withColumn(
        "is_unusual", F.col("anomaly_score") > threshold
    )


def _sum_anomaly_scores(columns: tuple[str, ...]) -> Column:
    return F.expr(" + ".join(f"_odd_{name}" for name in columns))


def _fit_moments_by_smoker(
    features_df: DataFrame, inlier_condition: Column
) -> dict[bool, Moments]:
    """Compute inlier moments by smoker status. Unlike a filter, grouping evaluates the condition's score only once."""
    groups = (
        features_df.groupBy("_smokes", inlier_condition)
        .agg(moments_agg(_FEATURE_COLUMNS))
        .collect()
    )
    return {
        is_smoker: unpack_moments(summary)
        for is_smoker, is_inlier, summary in groups
        if is_inlier
    }


def _with_numeric_scores(
    features_df: DataFrame, fits: dict[bool, Moments]
) -> DataFrame:
    """Add half the squared z-score of each numeric column; these sum to half the squared Mahalanobis distance."""
    default_fit = Moments(
        0, np.zeros(len(_FEATURE_COLUMNS)), np.eye(len(_FEATURE_COLUMNS))
    )
    smoker_exprs, non_smoker_exprs = (
        _z_scores(fits.get(is_smoker, default_fit)) for is_smoker in (True, False)
    )
    z_scores = (
        f"if(_smokes, {smoker_expr}, {non_smoker_expr}) AS _z_{name}"
        for name, smoker_expr, non_smoker_expr in zip(
            NUMBER_COLUMNS, smoker_exprs, non_smoker_exprs
        )
    )
    anomaly_scores = (
        f"_z_{name} * _z_{name} / 2 AS _odd_{name}" for name in NUMBER_COLUMNS
    )
    return features_df.selectExpr("*", *z_scores).selectExpr("*", *anomaly_scores)


def _z_scores(fit: Moments) -> list[str]:
    """Build a SQL expression for each feature's z-score, conditioned on the preceding features."""
    whitening = np.linalg.inv(
        np.linalg.cholesky(fit.covariance + MIN_VARIANCE * np.eye(len(fit.means)))
    )
    centred_exprs = [
        f"({name} - ({mean}D))" for name, mean in zip(_FEATURE_COLUMNS, fit.means)
    ]
    return [
        " + ".join(
            f"{weight}D * {expr}"
            for weight, expr in zip(weights, centred_exprs[:term_count])
        )
        for term_count, weights in enumerate(whitening, 1)
    ]


def _with_categorical_scores(
    scored_df: DataFrame, source_df: DataFrame, row_count: int
) -> DataFrame:
    """Add the negative log relative frequency of each categorical value. One scan counts all three columns."""
    counts_df = materialize(source_df.groupBy(*TEXT_COLUMNS).count())
    for name in TEXT_COLUMNS:
        lookup_df = counts_df.groupBy(name).agg(
            F.ln(row_count / F.sum("count")).alias(f"_odd_{name}")
        )
        scored_df = join_dimension(
            scored_df,
            with_size_stats(lookup_df),
            [name],
            null_safe=True,
            keys_like=source_df,
        )
    return scored_df
