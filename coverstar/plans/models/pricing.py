"""A pricing model in dollars whose predictions can be broken down into per-input contributions."""

import logging
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.rating import smokes
from coverstar.operators.enrichment import validate_and_clean
from coverstar.plans.models.features import holdout_condition, build_customer_features
from coverstar.plans.models.linear import INTERCEPT, LinearModel
from coverstar.plans.models.region_effects import (
    REGION,
    fit_least_squares,
    with_region_levels,
)
from coverstar.scratch import scratch_scope
from coverstar.small import collect_small
from coverstar.sources.store import Snapshot, TableStore
from coverstar.sources.tables import read_table

log = logging.getLogger(__name__)

PRICING_MODEL = "pricing_model"
REGION_PRICES = "region_prices"
PRICING_EVALUATION = "pricing_evaluation"

INPUTS = ("age", "sex", "bmi", "children", "smoker", "region")
# The effect of smoking on charges increases with BMI.
INTERACTIONS = {
    "smoker*bmi": ("smoker", "bmi"),
    "smoker*obese": ("smoker", "bmi=obese"),
}
# Quantiles of the training charges used as the minimum price, the baseline price and the outlier cap.
CHARGE_QUANTILES = (0.005, 0.5, 0.995)


class PricingModel:
    """The stored pricing model: additive in its inputs except for `INTERACTIONS`, with a minimum price."""

    def __init__(self, tables: Snapshot):
        self._linear = LinearModel.from_frame(tables.read(PRICING_MODEL))
        self._minimum = F.lit(tables.notes[PRICING_MODEL]["minimum_price"]).cast(
            "double"
        )
        self.baseline = F.lit(tables.notes[PRICING_MODEL]["median_charges"]).cast(
            "double"
        )
        self._levels = tables.read(REGION_PRICES)
        self._terms = {
            name: column.cast("double") for name, column in _terms().items()
        } | {REGION: F.col(REGION)}

    def prepare(self, df: DataFrame) -> DataFrame:
        """Join the region effects to cleaned rows, as required by `price` and `breakdown`."""
        return with_region_levels(df, self._levels)

    def price(self) -> Column:
        """Return the predicted charges for a prepared row, or null if the model had no training data."""
        return F.greatest(self._linear.score(self._terms), self._minimum).alias(
            "predicted_charges"
        )

    def breakdown(self) -> list[Column]:
        """Return `base_charges`, one effect per input and `minimum_price_effect`, which sum to the price.

        The effects are exact Shapley values relative to the training means: an interaction is split between
        its two inputs, each receiving the average of its marginal contributions with and without the other.
        """
        terms, means = self._terms, self._linear.means
        base = self._linear.coefficients.get(INTERCEPT)
        effects = dict.fromkeys(
            INPUTS, F.lit(None if base is None else 0.0).cast("double")
        )
        for name, coefficient in self._linear.coefficients.items():
            if name in INTERACTIONS:
                first, second = INTERACTIONS[name]
                base += coefficient * means[first] * means[second]
                for term, other in ((first, second), (second, first)):
                    other_midpoint = (terms[other] + means[other]) / 2
                    effects[_source_column(term)] += (
                        coefficient * (terms[term] - means[term]) * other_midpoint
                    )
            elif name != INTERCEPT:
                base += coefficient * means[name]
                effects[_source_column(name)] += coefficient * (
                    terms[name] - means[name]
                )
        return [
            F.lit(base).cast("double").alias("base_charges"),
            *(effect.alias(f"{name}_effect") for name, effect in effects.items()),
            (self.price() - self._linear.score(terms)).alias("minimum_price_effect"),
        ]


@scratch_scope()
def train_pricing_model(training: DataFrame, store: TableStore) -> None:
    """Fit the model with per-region effects on cleaned rows and store it.

    Charges are capped at the highest of `CHARGE_QUANTILES` so that data entry errors do not distort the fit.
    """
    minimum, median, cap = _charge_quantiles(training)
    fit = fit_least_squares(training, _terms(), F.least("charges", F.lit(cap)))
    with store.release() as release:
        release.replace(PRICING_MODEL, fit.model.to_frame(store.spark))
        release.replace(REGION_PRICES, fit.levels)
        release.notes[PRICING_MODEL] = {
            "minimum_price": minimum,
            "median_charges": median,
        }


def evaluate_pricing_model(
    model: PricingModel, test_df: DataFrame, store: TableStore
) -> None:
    """Store and log the mean absolute error on `test_df` for the model and the training-median baseline."""
    metrics_df = test_df.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("charges") - model.price())).alias("model_error"),
        F.avg(F.abs(F.col("charges") - model.baseline)).alias("baseline_error"),
    )
    with store.release() as release:
        log.info(
            "pricing model: %s",
            release.replace(PRICING_EVALUATION, metrics_df).first().asDict(),
        )


def predict_charges(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train a pricing model on the earlier batches, store it, and predict charges for the latest batch.

    The model's error is stored alongside that of a baseline that always predicts the median. Returns one
    row per valid row of the latest batch, with its actual and predicted charges.
    """
    store = TableStore.for_output(spark, store_dir)
    model, latest_batch_df = _train_on_earlier_batches(
        read_table(spark, data_dir, "raw_rows"), store
    )
    evaluate_pricing_model(model, latest_batch_df, store)
    return latest_batch_df.select("src_id", "charges", model.price())


def explain_charge_predictions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down the predictions of `predict_charges` by input, so that an underwriter can justify each price.

    Returns one row per prediction. `base_charges`, the price for an average customer, and the columns
    ending in `_effect` sum to the predicted charges.
    """
    store = TableStore.for_output(spark, store_dir)
    model, latest_batch_df = _train_on_earlier_batches(
        read_table(spark, data_dir, "raw_rows"), store
    )
    return latest_batch_df.select(
        "src_id", *INPUTS, "charges", model.price(), *model.breakdown()
    )


def _train_on_earlier_batches(
    raw_df: DataFrame, store: TableStore
) -> tuple[PricingModel, DataFrame]:
    valid_df = validate_and_clean(raw_df)
    is_test = holdout_condition(valid_df)
    train_pricing_model(valid_df.filter(~is_test), store)
    model = PricingModel(store.snapshot())
    return model, model.prepare(valid_df.filter(is_test))


def _charge_quantiles(training: DataFrame) -> list[float | None]:
    """Approximate `CHARGE_QUANTILES` to within 1% with a histogram, which unlike a sketch is order-independent."""
    bins = sorted(
        collect_small(
            training.groupBy(F.rint(F.ln("charges") * 50) / 50).count(),
            "bins of charges",
        )
    )
    if not bins:
        return [None] * len(CHARGE_QUANTILES)
    log_charges, counts = np.array(bins).T
    return np.exp(
        log_charges[np.searchsorted(counts.cumsum() / counts.sum(), CHARGE_QUANTILES)]
    ).tolist()


def _terms() -> dict[str, Column]:
    terms = build_customer_features() | {"smoker": smokes()}
    for name, (first, second) in INTERACTIONS.items():
        terms[name] = terms[first].cast("double") * terms[second].cast("double")
    return terms


def _source_column(feature: str) -> str:
    return re.match("[a-z]+", feature).group()
