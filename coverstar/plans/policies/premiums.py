"""Premium payments: the fact table, payment gaps and arrears."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.dates import cast_to_date, truncate_to_month, utc_today
from coverstar.functions.numbers import (
    MONEY_SUM_TYPE,
    is_positive,
    sum_money,
    coalesce_zero,
    ratio,
)
from coverstar.operators.feeds import (
    DAYS_PER_YEAR,
    RECORD_ORDER,
    has_positive_claim_amount,
    clean_policy_text,
    deduplicate_claims,
    deduplicate_payments,
    latest_policies,
    pay_days,
    get_policies_with_earned_premium,
)
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.latest import latest_per_key
from coverstar.plans.warehouse.star import REGION_DIMENSION
from coverstar.scratch import scratch_scope
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

PREMIUMS = "fact_premiums"
REJECTED_PAYMENTS = "rejected_payments"

# Premiums are due monthly, so a longer gap between payment dates indicates a missed instalment.
MAX_DAYS_BETWEEN_PAYMENTS = 45


def classify_payments(
    payments: DataFrame, records: DataFrame, regions: DataFrame
) -> DataFrame:
    """Deduplicate and validate payments, adding an `outcome` and, for "loaded" rows, the policy's current region."""
    region_ids = with_size_stats(
        REGION_DIMENSION.ids(regions).withColumnRenamed("region_name", "region")
    )
    policy_regions = join_dimension(
        latest_policies(records, "region"),
        region_ids,
        ["region"],
        keys_like=clean_policy_text(records),
    )
    policies = with_size_stats(
        policy_regions.select("policy_id", "region_id", F.lit(True).alias("is_known"))
    )
    unique_payments = deduplicate_payments(
        payments,
        "policy_id",
        truncate_to_month("paid_at").alias("paid_month"),
        "amount",
    )
    rejection_rules = [
        (F.isnull("policy_id"), "no_policy_id"),
        (F.isnull("is_known"), "unknown_policy"),
        (coalesce_zero("amount") == 0, "no_amount"),
        (F.isnull("paid_month"), "no_time"),
    ]
    outcome = case_when(rejection_rules, otherwise="loaded")
    region_id = F.when(outcome == "loaded", F.col("region_id")).alias("region_id")
    joined = join_dimension(
        unique_payments, policies, ["policy_id"], keys_like=payments
    )
    return joined.select(
        "payment_id",
        "policy_id",
        region_id,
        "paid_month",
        "amount",
        outcome.alias("outcome"),
    )


def load_fact_premiums(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite fact_premiums from the payment feed and quarantine invalid payments.

    Returns the union of both tables, one row per payment. The outcome is "loaded" or the first rejection reason.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("premium_payments", "policy_records", "wh_regions")
    )
    with scratch_scope(), TableStore.for_output(
        spark, warehouse_dir
    ).release() as release:
        release.clear(PREMIUMS, REJECTED_PAYMENTS)
        release.append_split(
            classify_payments(*tables),
            F.col("outcome") == "loaded",
            PREMIUMS,
            REJECTED_PAYMENTS,
        )
    return release.read(PREMIUMS).union(release.read(REJECTED_PAYMENTS))


def find_payment_gaps(
    payments: DataFrame, claims: DataFrame, max_days: int = MAX_DAYS_BETWEEN_PAYMENTS
) -> DataFrame:
    """Find each policy's consecutive payment dates over `max_days` apart, with the claims reported in between.

    Both feeds are aggregated to one row per policy and day, which bounds the window partition size.
    Claims in a gap are computed as the difference between running totals, avoiding a range join.
    """
    window = Window.partitionBy("policy_id").orderBy("day")

    def cumulative_sum(name: str) -> Column:
        return F.sum(F.when(F.col("is_pay_day"), 0).otherwise(F.col(name))).over(window)

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(window)

    running_totals = _aggregate_policy_days(payments, claims).withColumns(
        {name: cumulative_sum(name) for name in ("claims", "claimed")}
    )
    gaps = running_totals.filter("is_pay_day").select(
        "policy_id",
        F.lag("day").over(window).alias("last_paid"),
        F.col("day").alias("next_paid"),
        F.datediff("day", F.lag("day").over(window)).alias("gap_days"),
        diff_from_previous("claims").alias("claim_count"),
        diff_from_previous("claimed").cast(MONEY_SUM_TYPE).alias("claim_total"),
    )
    return gaps.filter(F.col("gap_days") > max_days)


def payment_gaps(
    spark: SparkSession, data_dir: str, max_days: int = MAX_DAYS_BETWEEN_PAYMENTS
) -> DataFrame:
    """Find periods in which a policy missed its monthly premium, and the claims reported during them.

    Returns one row per pair of consecutive payment dates more than `max_days` apart. The time since
    the last payment does not count as a gap.
    """
    payments = read_table(spark, data_dir, "premium_payments")
    claims = read_table(spark, data_dir, "claim_reports")
    return find_payment_gaps(payments, claims, max_days)


def build_premium_periods(records: DataFrame) -> DataFrame:
    """Build each policy's `daily_price` periods from `first_day` to `last_day`; null bounds are open-ended.

    Each day uses the premium in effect at the end of that day, and the first premium also applies to all
    earlier days. Records without a valid premium are ignored. There is at most one row per policy and day,
    which bounds the window partition size.
    """
    valid_records = records.filter(F.isnotnull("policy_id") & is_positive("charges"))
    day = F.coalesce(cast_to_date("updated_at"), F.expr("DATE '0001-01-01'")).alias(
        "day"
    )
    daily_premiums = latest_per_key(
        valid_records.select("policy_id", day, *RECORD_ORDER, "charges"),
        ["policy_id", "day"],
        RECORD_ORDER,
    )
    window = Window.partitionBy("policy_id").orderBy("day")
    return daily_premiums.select(
        "policy_id",
        F.when(F.row_number().over(window) > 1, F.col("day")).alias("first_day"),
        F.date_sub(F.lead("day").over(window), 1).alias("last_day"),
        (F.col("charges") / DAYS_PER_YEAR).alias("daily_price"),
    )


def compute_premium_balances(
    payments: DataFrame, records: DataFrame, valuation_day: date
) -> DataFrame:
    """Compute each policy's earned premium, total paid and days in arrears as of the valuation date.

    Each covered day earns the premium then in effect. Days in arrears use the last covered day's price.
    """
    payments_to_date = deduplicate_payments(
        payments.filter(cast_to_date("paid_at") <= F.lit(valuation_day)),
        "policy_id",
        "amount",
    )
    paid = payments_to_date.groupBy("policy_id").agg(F.sum("amount").alias("paid"))
    period_end = F.least("last_day", "end_date")
    covered_days = F.datediff(period_end, F.greatest("first_day", "start_date")) + 1
    periods = (
        get_policies_with_earned_premium(records, valuation_day)
        .join(build_premium_periods(records), "policy_id")
        .filter(covered_days > 0)
    )
    earned = periods.groupBy("policy_id", "status", "region").agg(
        F.sum(covered_days * F.col("daily_price")).alias("earned_premium"),
        F.max_by("daily_price", period_end).alias("last_price"),
    )
    paid_total = coalesce_zero("paid").cast(MONEY_SUM_TYPE)
    arrears = F.col("earned_premium") - paid_total
    return earned.join(paid, "policy_id", "left").select(
        "policy_id",
        "status",
        "region",
        "earned_premium",
        paid_total.alias("paid_total"),
        arrears.alias("arrears"),
        ratio(arrears, "last_price").alias("days_behind"),
    )


def premium_arrears(
    spark: SparkSession,
    data_dir: str,
    valuation_day: date | None = None,
    max_days: int = MAX_DAYS_BETWEEN_PAYMENTS,
) -> DataFrame:
    """List policies whose earned premium exceeds their payments, as a work list for collections.

    Unlike `payment_gaps`, this also finds policies that underpay or have stopped paying. Returns one
    row per policy more than `max_days` in arrears, with the amount owed.
    """
    payments = read_table(spark, data_dir, "premium_payments")
    records = read_table(spark, data_dir, "policy_records")
    balances = compute_premium_balances(payments, records, valuation_day or utc_today())
    # Round so that floating-point error does not flag a policy exactly at the threshold.
    return balances.filter(F.round("days_behind", 6) > max_days)


def _aggregate_policy_days(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Return a payment flag and the count and total of reported claims per policy and day."""
    day = cast_to_date("reported_at").alias("day")
    reported = deduplicate_claims(
        claims.filter(has_positive_claim_amount()), "policy_id", day, "claim_amount"
    ).dropna()
    return (
        pay_days(payments)
        .unionByName(reported, allowMissingColumns=True)
        .groupBy("policy_id", "day")
        .agg(
            F.bool_or(F.isnull("claim_no")).alias("is_pay_day"),
            F.count("claim_no").alias("claims"),
            sum_money("claim_amount").alias("claimed"),
        )
    )
