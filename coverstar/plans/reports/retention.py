"""Policyholder retention at renewal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.dates import truncate_to_month, utc_today
from coverstar.functions.numbers import is_positive, ratio, total
from coverstar.operators.feeds import is_deleted, latest_policies
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table


def compute_retention(records: DataFrame, valuation_day: date) -> DataFrame:
    """Aggregate expired and renewed policies per region and month, using each policy's renewal with the lowest id."""
    columns = ("status", "region", "end_date", "renews_policy_id", "charges")
    policies = materialize(
        latest_policies(records, *columns)
        .filter(~is_deleted())
        .select("policy_id", *columns[1:])
    )
    renewals = (
        policies.filter(F.col("renews_policy_id") != F.col("policy_id"))
        .groupBy("renews_policy_id")
        .agg(F.min("policy_id"), F.min_by("charges", "policy_id"))
        .toDF("policy_id", "renewal_id", "new_charges")
    )
    expired = policies.filter(F.col("end_date") < F.lit(valuation_day)).join(
        renewals, "policy_id", "left"
    )
    is_comparable = is_positive("charges") & is_positive("new_charges")
    return expired.groupBy(
        "region", truncate_to_month("end_date").alias("end_month")
    ).agg(
        F.count("*").alias("ended_count"),
        F.count("renewal_id").alias("renewed_count"),
        ratio(F.count("renewal_id"), F.count("*")).alias("retention_rate"),
        ratio(
            total("new_charges", is_comparable), total("charges", is_comparable)
        ).alias("premium_ratio"),
    )


def renewal_retention(
    spark: SparkSession, data_dir: str, valuation_day: date | None = None
) -> DataFrame:
    """Compute renewal rates and premium changes to show whether price increases drive churn.

    Returns one row per region and expiry month for policies that ended before the valuation date.
    `premium_ratio` is the renewal premium divided by the expiring premium of the renewed policies.
    """
    return compute_retention(
        read_table(spark, data_dir, "policy_records"), valuation_day or utc_today()
    )
