"""Monthly finance reports: loss ratios and earned premiums."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.dates import month_index, truncate_to_month, utc_today
from coverstar.functions.numbers import sum_money, ratio
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import (
    has_positive_claim_amount,
    deduplicate_claims,
    deduplicate_payments,
    latest_policies,
    get_policies_with_earned_premium,
)
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.sources.tables import read_table

TRAILING_MONTHS = 12


def compute_loss_ratios(
    payments: DataFrame, claims: DataFrame, policy_records: DataFrame
) -> DataFrame:
    """Compute premiums, claims and loss ratios by month and current policy region. Unknown regions are null."""
    deduped_payments = deduplicate_payments(
        payments.dropna(subset="amount"),
        "policy_id",
        truncate_to_month("paid_at").alias("month_start"),
        "amount",
    )
    deduped_claims = deduplicate_claims(
        claims.filter(has_positive_claim_amount()),
        "policy_id",
        truncate_to_month("reported_at").alias("month_start"),
        "claim_amount",
    )
    transactions = union_by_name([deduped_payments, deduped_claims]).dropna(
        subset="month_start"
    )
    policy_regions = with_size_stats(
        latest_policies(policy_records, "region").select("policy_id", "region")
    )
    monthly_totals = (
        join_dimension(
            transactions,
            policy_regions,
            ["policy_id"],
            keys_like=union_by_name([payments, claims]),
        )
        .groupBy("region", "month_start")
        .agg(
            sum_money("amount").alias("premium_total"),
            sum_money("claim_amount").alias("claim_total"),
        )
    )
    trailing_window = (
        Window.partitionBy("region")
        .orderBy(month_index("month_start"))
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    return monthly_totals.withColumns(
        {
            "loss_ratio": ratio("claim_total", "premium_total"),
            "loss_ratio_12m": ratio(
                F.sum("claim_total").over(trailing_window),
                F.sum("premium_total").over(trailing_window),
            ),
        }
    )


def monthly_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's loss ratio (claims divided by premiums), its primary measure of profitability.

    Returns one row per region and month with the monthly and trailing 12-month loss ratios.
    """
    table_names = ("premium_payments", "claim_reports", "policy_records")
    return compute_loss_ratios(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def compute_earned_premiums(
    policy_records: DataFrame, valuation_day: date
) -> DataFrame:
    """Compute the in-force policy count, covered days and earned premium per region and month.

    Policies with the same region and coverage period are aggregated before being exploded into months.
    """
    cohorts = (
        get_policies_with_earned_premium(policy_records, valuation_day)
        .groupBy("region", "start_date", "end_date")
        .agg(
            F.count("*").alias("policies"),
            F.sum("daily_premium").alias("daily_premium"),
        )
    )
    month_offset = F.explode(
        F.sequence(F.lit(0), month_index("end_date") - month_index("start_date"))
    )
    month_start = F.add_months(truncate_to_month("start_date"), "months_in")
    cohort_months = cohorts.withColumn("months_in", month_offset).withColumn(
        "month_start", month_start
    )
    covered_days = (
        F.datediff(
            F.least("end_date", F.last_day("month_start")),
            F.greatest("start_date", "month_start"),
        )
        + 1
    )
    return cohort_months.groupBy("region", "month_start").agg(
        F.sum("policies").alias("policy_count"),
        F.sum(F.col("policies") * covered_days).alias("covered_days"),
        F.sum(F.col("daily_premium") * covered_days).alias("earned_premium"),
    )


def earned_premium_by_month(
    spark: SparkSession, data_dir: str, valuation_day: date | None = None
) -> DataFrame:
    """Prorate each annual premium by day, since it is earned over the coverage period rather than at payment.

    Returns one row per region and month up to the valuation day, with the in-force policy count,
    covered days and earned premium.
    """
    return compute_earned_premiums(
        read_table(spark, data_dir, "policy_records"), valuation_day or utc_today()
    )
