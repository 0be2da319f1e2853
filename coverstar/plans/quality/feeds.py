"""Data quality checks for the claim, policy and payment feeds, with detailed results and a summary report."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.dates import ISO_DATE, date_form, parse_date_strict
from coverstar.functions.numbers import (
    MONEY_SUM_TYPE,
    sum_money,
    coalesce_zero,
    ratio,
    total,
)
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import (
    has_positive_claim_amount,
    clean_policy_text,
    deduplicate_claims,
    deduplicate_payments,
)
from coverstar.sources.tables import read_table

# Expected range of a policy's premium-to-claim ratio.
RATIO_BOUNDS = (Decimal("0.1"), Decimal("10"))


def check_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of claim treatment dates, to help identify senders of nonstandard formats.

    Returns the claim count and date range per format, with separate rows for missing and unparseable dates.
    """
    claims = deduplicate_claims(
        read_table(spark, data_dir, "claim_reports"), F.trim("claim_date").alias("text")
    )
    raw_date = F.col("text")
    parsed_date = F.col("day")
    # There are far fewer distinct date strings than claims, so group first and parse each only once.
    date_counts = (
        claims.groupBy("text").count().withColumn("day", parse_date_strict(raw_date))
    )
    format_label = case_when(
        [
            (raw_date.isNull() | (raw_date == ""), "missing"),
            (parsed_date.isNull(), "unreadable"),
        ],
        date_form(raw_date),
    )
    format_stats = date_counts.groupBy(format_label.alias("date_form")).agg(
        F.sum("count").alias("claim_count"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )
    share = ratio("claim_count", F.sum("claim_count").over(Window.partitionBy()))
    return format_stats.select(
        "date_form",
        "claim_count",
        share.alias("claim_share"),
        "first_date",
        "last_date",
    )


def check_duplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate policy versions and distinguish exact duplicates from conflicting records.

    Returns one row per policy and update time with multiple records. A `variant_count` above 1 is a conflict.
    """
    records = clean_policy_text(
        read_table(spark, data_dir, "policy_records").dropna(subset="policy_id")
    )
    variants = records.groupBy(
        *(name for name in records.columns if name != "record_id")
    ).agg(
        F.count("*").alias("copies"),
        F.min("record_id").alias("first"),
        F.max("record_id").alias("last"),
    )
    versions = variants.groupBy("policy_id", "updated_at").agg(
        F.sum("copies").alias("record_count"),
        F.count("*").alias("variant_count"),
        F.min("first").alias("first_record_id"),
        F.max("last").alias("last_record_id"),
    )
    return versions.filter(F.col("record_count") > 1)


def compute_premium_claim_ratios(
    payments: DataFrame,
    claims: DataFrame,
    bounds: tuple[Decimal, Decimal] = RATIO_BOUNDS,
) -> DataFrame:
    """Compute premium and claim totals and their ratio for each policy with a claim.

    `verdict` is null when the ratio is within bounds. Both feeds are aggregated per policy before the
    join. Bounds are checked by cross-multiplying the decimal sums with integers, so rounding never
    flags a ratio that is exactly on a bound.
    """
    deduped_claims = deduplicate_claims(
        claims.filter(has_positive_claim_amount()).dropna(subset="policy_id"),
        "policy_id",
        "claim_amount",
    )
    deduped_payments = deduplicate_payments(payments, "policy_id", "amount")
    totals = (
        deduped_claims.groupBy("policy_id")
        .agg(sum_money("claim_amount").alias("claim_total"))
        .join(
            deduped_payments.groupBy("policy_id").agg(F.sum("amount").alias("paid")),
            "policy_id",
            "left",
        )
    )
    premium_total = coalesce_zero("paid").cast(MONEY_SUM_TYPE)
    claim_total = F.col("claim_total")

    def compare_to_bound(bound: Decimal) -> Column:
        numerator, denominator = bound.as_integer_ratio()
        return premium_total * denominator - claim_total * numerator

    lower_bound, upper_bound = bounds
    return totals.select(
        "policy_id",
        premium_total.alias("premium_total"),
        "claim_total",
        ratio(premium_total, claim_total).alias("ratio"),
        case_when(
            [
                (compare_to_bound(lower_bound) < 0, "too_low"),
                (compare_to_bound(upper_bound) > 0, "too_high"),
            ]
        ).alias("verdict"),
    )


def check_premium_claim_ratio(
    spark: SparkSession, data_dir: str, bounds: tuple[Decimal, Decimal] = RATIO_BOUNDS
) -> DataFrame:
    """Find policies whose paid premiums are implausibly low or high relative to their claims.

    Returns one row per policy whose premium-to-claim ratio is out of bounds.
    """
    payments = read_table(spark, data_dir, "premium_payments")
    claims = read_table(spark, data_dir, "claim_reports")
    return compute_premium_claim_ratios(payments, claims, bounds).dropna(
        subset="verdict"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard checks on claims, policies and premiums for daily feed monitoring.

    Returns one row per check with its checked and violation counts. Checks only count violations, so
    one failure does not mask another.
    """
    claims = read_table(spark, data_dir, "claim_reports")
    records = read_table(spark, data_dir, "policy_records")
    row_count = F.count("*")
    is_non_iso_date = (
        F.isnotnull("claim_date")
        & parse_date_strict(F.trim("claim_date"), [ISO_DATE]).isNull()
    )
    results = [
        _run_checks(
            deduplicate_claims(claims, "policy_id", "claim_amount", "claim_date"),
            policy_id_null=(row_count, F.count_if(F.isnull("policy_id"))),
            claim_amount_null=(row_count, F.count_if(F.isnull("claim_amount"))),
            claim_amount_range=(
                F.count("claim_amount"),
                F.count_if(~has_positive_claim_amount()),
            ),
            date_format=(F.count("claim_date"), F.count_if(is_non_iso_date)),
        ),
        _run_checks(
            records.dropna(subset="policy_id")
            .groupBy("policy_id", "updated_at")
            .count(),
            duplicate_policy=(total("count"), total("count") - row_count),
        ),
        _run_checks(
            compute_premium_claim_ratios(
                read_table(spark, data_dir, "premium_payments"), claims
            ),
            premium_claim_ratio=(row_count, F.count("verdict")),
        ),
    ]
    return union_by_name(results).withColumn("passed", F.col("violations") == 0)


def _run_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Evaluate named (checked count, violation count) aggregate pairs and return one row per check."""
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            checked_count.alias("checked_count"),
            violation_count.alias("violations"),
        )
        for name, (checked_count, violation_count) in checks.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
