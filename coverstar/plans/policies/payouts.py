"""Reconcile claims against their payouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when, null_as_false
from coverstar.functions.dates import cast_to_date, utc_today
from coverstar.functions.numbers import MONEY_SUM_TYPE, sum_money, coalesce_zero
from coverstar.functions.rating import Bands
from coverstar.functions.text import clean_text
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import has_positive_claim_amount, deduplicate_claims
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table

# Aging buckets, in days since the claim was reported.
WAITING_BANDS = Bands(
    "waiting_band",
    "days_waiting",
    (31, 61, 91, 181),
    ("0-30", "31-60", "61-90", "91-180", "181+"),
)


def get_valid_payouts(payouts: DataFrame) -> DataFrame:
    """Return distinct payouts with a non-null amount and payment date."""
    return payouts.dropna(subset=["amount", "paid_on"]).distinct()


def compute_settlements(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute the claim amount, total paid, status and final settlement date per claim number.

    Claims and payouts are unioned and aggregated to one row per claim and day. This avoids hot keys from
    clearing numbers or heavily duplicated claims, and bounds each running-total window by the number of days.
    """
    reported = claims.select(
        "claim_no", "claim_amount", cast_to_date("reported_at").alias("reported_on")
    )
    combined = union_by_name(
        [reported.withColumn("is_known", F.lit(True)), get_valid_payouts(payouts)]
    )
    claim_aggs = [
        F.max(name).alias(name) for name in ("is_known", "claim_amount", "reported_on")
    ]
    daily_totals = combined.groupBy("claim_no", "paid_on").agg(
        F.sum("amount").alias("amount"), *claim_aggs
    )
    # The claim row has a null `paid_on`, so it sorts before its payouts.
    window = Window.partitionBy("claim_no").orderBy(F.asc_nulls_first("paid_on"))
    cumulative_paid = F.sum("amount").over(window)
    amount_due = F.max("claim_amount").over(window)
    flagged = daily_totals.withColumn(
        "reaches_amount",
        (cumulative_paid >= amount_due)
        & (cumulative_paid - F.col("amount") < amount_due),
    )
    totals = flagged.groupBy("claim_no").agg(
        sum_money("amount").alias("paid_total"),
        F.max(F.when(F.col("reaches_amount"), F.col("paid_on"))).alias("last_reached"),
        *claim_aggs,
    )
    paid_total = F.col("paid_total")
    claim_amount = F.col("claim_amount")
    status_rules = [
        (F.isnull("is_known"), "unknown_claim"),
        (~null_as_false(has_positive_claim_amount()), "not_payable"),
        (paid_total <= 0, "unpaid"),
        (paid_total < claim_amount, "part_paid"),
        (paid_total == claim_amount, "settled"),
    ]
    settled_on = F.when(
        has_positive_claim_amount() & (paid_total >= claim_amount),
        F.col("last_reached"),
    )
    return totals.select(
        "claim_no",
        "claim_amount",
        "paid_total",
        case_when(status_rules, otherwise="overpaid").alias("status"),
        settled_on.alias("settled_on"),
        F.datediff(settled_on, "reported_on").alias("days_to_settle"),
    )


def reconcile_claim_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile claims with payouts to find open claims, overpayments and unmatched payouts.

    Returns one row per claim number in either feed, including null. A claim is settled as of the date
    its cumulative payouts reached the claim amount and never fell below it again.
    """
    return compute_settlements(
        read_table(spark, data_dir, "claim_reports"),
        read_table(spark, data_dir, "claim_payouts"),
    )


def double_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim payouts that have not been reversed and need to be recovered.

    Equal instalments are legitimate, so only overpaid claims count. Returns one row per such claim and
    duplicated amount. `to_recover` is the total of the excess payouts, capped at the claim's overpayment.
    """
    payouts = get_valid_payouts(read_table(spark, data_dir, "claim_payouts"))
    claims = deduplicate_claims(
        read_table(spark, data_dir, "claim_reports").filter(
            has_positive_claim_amount()
        ),
        "claim_amount",
    )
    is_outgoing = F.col("amount") > 0
    payout_counts = materialize(
        payouts.groupBy("claim_no", F.abs("amount").alias("payout_amount")).agg(
            F.count_if(is_outgoing).alias("times_paid"),
            F.count_if(~is_outgoing).alias("times_returned"),
            F.max(F.when(is_outgoing, F.col("paid_on"))).alias("last_paid_on"),
        )
    )
    net_count = F.col("times_paid") - F.col("times_returned")
    paid_totals = payout_counts.groupBy("claim_no").agg(
        sum_money(net_count * F.col("payout_amount")).alias("paid")
    )
    overpaid = paid_totals.join(claims, "claim_no").filter("paid > claim_amount")
    recoverable = F.least(
        (net_count - 1) * F.col("payout_amount"), F.col("paid") - F.col("claim_amount")
    )
    duplicates = join_dimension(
        payout_counts.filter(net_count > 1),
        with_size_stats(overpaid),
        ["claim_no"],
        "inner",
    )
    return duplicates.select(
        *payout_counts.columns, recoverable.cast(MONEY_SUM_TYPE).alias("to_recover")
    )


def unpaid_claims_aging(
    spark: SparkSession, data_dir: str, valuation_day: date | None = None
) -> DataFrame:
    """Build an aging report of outstanding balances on reported claims, which `claim_reserves` excludes.

    Includes claims and payouts up to the valuation date. Returns one row per cleaned claim type
    (including null) and aging bucket, with the open claim count and outstanding balance.
    """
    as_of_date = F.lit(valuation_day or utc_today())
    reported = read_table(spark, data_dir, "claim_reports").filter(
        has_positive_claim_amount() & (cast_to_date("reported_at") <= as_of_date)
    )
    days_waiting = F.datediff(as_of_date, cast_to_date("reported_at")).alias(
        "days_waiting"
    )
    claims = deduplicate_claims(
        reported,
        clean_text("claim_type").alias("claim_type"),
        "claim_amount",
        days_waiting,
    )
    payouts = get_valid_payouts(
        read_table(spark, data_dir, "claim_payouts").filter(
            F.col("paid_on") <= as_of_date
        )
    )
    paid_totals = payouts.groupBy("claim_no").agg(F.sum("amount").alias("paid"))
    # Cap the balance at the claim amount in case reversals exceed payouts.
    outstanding = F.least("claim_amount", F.col("claim_amount") - coalesce_zero("paid"))
    open_claims = claims.join(paid_totals, "claim_no", "left").filter(outstanding > 0)
    return open_claims.groupBy("claim_type", WAITING_BANDS.label()).agg(
        F.count("*").alias("claim_count"), sum_money(outstanding).alias("unpaid_total")
    )
