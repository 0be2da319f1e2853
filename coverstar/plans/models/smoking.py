"""Impute smoker status where it is missing or ambiguous."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.rating import smokes
from coverstar.functions.text import clean_text_columns
from coverstar.operators.enrichment import TEXT_COLUMNS
from coverstar.operators.validation import is_valid
from coverstar.plans.models.features import (
    clamp,
    holdout_condition,
    build_customer_features,
)
from coverstar.plans.models.region_effects import (
    REGION,
    fit_discriminant,
    with_region_levels,
)
from coverstar.scratch import scratch_scope
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

log = logging.getLogger(__name__)

SMOKER_MODEL = "smoker_model"
SMOKER_REGIONS = "smoker_regions"
PLAUSIBLE_CHARGES = (500, 100_000)
ROC_BINS = 10_000


def predict_smoker_probability(raw_df: DataFrame, store: TableStore) -> DataFrame:
    """Predict `smoker_probability` for rows with unknown smoker status and for the held-out latest batch.

    A linear model is trained on the earlier batches, relying on smokers having higher charges than comparable
    non-smokers. It is stored with its area under the ROC curve on the latest batch. The probability is null
    unless the training data contains both classes.
    """
    valid_df = (
        raw_df.filter(is_valid("age", "bmi", "charges", "region"))
        .withColumns(clean_text_columns(*TEXT_COLUMNS))
        .withColumn("known_smoker", F.when(F.col("smoker").isin("yes", "no"), smokes()))
    )
    is_training = ~holdout_condition(valid_df) & F.isnotnull("known_smoker")
    terms = build_customer_features() | {
        "ln(charges)": F.ln(clamp(F.col("charges"), PLAUSIBLE_CHARGES))
    }
    with scratch_scope(), store.release() as release:
        fit = fit_discriminant(
            valid_df.filter(is_training), terms, F.col("known_smoker")
        )
        release.replace(SMOKER_MODEL, fit.model.to_frame(store.spark))
        inference_df = with_region_levels(
            valid_df.filter(~is_training), release.replace(SMOKER_REGIONS, fit.levels)
        )
        probability = fit.model.probability(terms | {REGION: F.col(REGION)})
        scored_df = inference_df.select(
            "src_id", "known_smoker", probability.alias("smoker_probability")
        )
        metrics = {
            "area_under_roc": area_under_roc(
                scored_df, "smoker_probability", "known_smoker"
            )
        }
        release.notes[SMOKER_MODEL] = metrics
    log.info("smoker model on the newest batch: %s", metrics)
    return scored_df


def impute_smoker(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Impute smoker status for rows that would be dropped or scored incorrectly without it.

    Returns a probability for each such row, and for each row of the latest batch, which is held out
    as the test set.
    """
    return predict_smoker_probability(
        read_table(spark, data_dir, "raw_rows"), TableStore.for_output(spark, store_dir)
    )


def area_under_roc(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Estimate ROC AUC, the probability that a positive row outscores a negative one, from `ROC_BINS` bins."""
    histogram_df = scored_df.groupBy(F.floor(F.col(probability_col) * ROC_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    counts = sorted(row for row in histogram_df.collect() if row[0] is not None)
    _, positives, negatives = np.array(counts, dtype=float).reshape(-1, 3).T
    pair_count = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / pair_count)
        if pair_count
        else None
    )
