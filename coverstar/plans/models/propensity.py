"""Claim propensity model: the probability that a policy has a claim."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import null_as_false
from coverstar.functions.dates import utc_today
from coverstar.functions.rating import RISK_WEIGHTS, risk_terms
from coverstar.operators.feeds import has_positive_claim_amount, latest_policies
from coverstar.operators.validation import is_valid
from coverstar.plans.models.linear import fit_logistic
from coverstar.scratch import materialize
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

PROPENSITY_MODEL = "claim_propensity_model"


def compute_policy_exposures(
    records_df: DataFrame, claims_df: DataFrame, valuation_day: date
) -> DataFrame:
    """Return `cover_days` and `has_claim` for each policy with valid risk factors and at least one day of cover."""
    policies_df = (
        latest_policies(records_df, *RISK_WEIGHTS, "start_date", "end_date")
        .filter(is_valid(*RISK_WEIGHTS) & F.isnotnull("end_date"))
        .withColumn(
            "cover_days",
            F.datediff(F.least("end_date", F.lit(valuation_day)), "start_date") + 1,
        )
        .filter(F.col("cover_days") > 0)
    )
    claim_flags_df = claims_df.groupBy("policy_id").agg(
        F.bool_or(has_positive_claim_amount()).alias("has_claim")
    )
    exposures_df = policies_df.join(claim_flags_df, "policy_id", "left")
    return exposures_df.select(
        "policy_id",
        *RISK_WEIGHTS,
        "cover_days",
        null_as_false(F.col("has_claim")).alias("has_claim")
    )


def claim_propensity_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    valuation_day: date | None = None,
) -> DataFrame:
    """Estimate each policy's claim probability, to test whether the risk score's factors predict claims.

    Fits and stores a logistic regression on age, BMI, smoking and time on cover. Returns one row
    per policy with valid factors, with its fitted probability.
    """
    records_df = read_table(spark, data_dir, "policy_records")
    claims_df = read_table(spark, data_dir, "claim_reports")
    policies_df = materialize(
        compute_policy_exposures(records_df, claims_df, valuation_day or utc_today())
    )
    terms = risk_terms() | {"ln(cover_days)": F.ln("cover_days")}
    model = fit_logistic(policies_df, terms, F.col("has_claim"))
    with TableStore.for_output(spark, store_dir).release() as release:
        release.replace(PROPENSITY_MODEL, model.to_frame(spark))
    return policies_df.select(
        "policy_id",
        "cover_days",
        "has_claim",
        model.probability(terms).alias("claim_probability"),
    )
