"""Transformations of the claim, payment and policy feeds, shared by all jobs.

Claims and payments have at-least-once delivery, and all deliveries of the same id are identical.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.functions.columns import ColumnOrName
from coverstar.functions.dates import cast_to_date, parse_date_strict
from coverstar.functions.numbers import is_positive
from coverstar.functions.text import clean_text_columns
from coverstar.operators.latest import latest_per_key

POLICY_TEXT_COLUMNS = ("status", "sex", "smoker", "region")
# Policy records are ordered by effective time, then by arrival.
RECORD_ORDER = ("updated_at", "record_id")
# Divisor that converts annual premium to daily earned premium. Also applies in leap years.
DAYS_PER_YEAR = 365
# A claim or payment is late if it is received more than this long after its event time.
DELIVERY_DEADLINE = timedelta(hours=48)

POLICY_CLAIM_SCHEMA = """claim_no bigint, policy_id bigint, claim_amount decimal(12,2),
    reported_at timestamp_ntz, received_at timestamp_ntz"""


def deduplicate_claims(claims: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate claims, selecting only claim_no and the given columns to keep long notes out of the shuffle."""
    return claims.select("claim_no", *columns).distinct()


def deduplicate_payments(payments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate payments, selecting only payment_id and the given columns."""
    return payments.select("payment_id", *columns).distinct()


def service_date() -> Column:
    """Return the claim's date of service, or null if it cannot be parsed."""
    return parse_date_strict(F.trim("claim_date")).alias("service_date")


def has_positive_claim_amount() -> Column:
    """Return whether the claim amount is greater than zero."""
    return F.col("claim_amount") > 0


def select_policy_claims(claims: DataFrame) -> DataFrame:
    """Select the `POLICY_CLAIM_SCHEMA` columns, keeping claims with a positive amount and no nulls. Does not deduplicate."""
    columns = ("claim_no", "policy_id", "claim_amount", "reported_at", "received_at")
    return claims.filter(has_positive_claim_amount()).select(*columns).dropna()


def pay_days(payments: DataFrame) -> DataFrame:
    """Return policy_id and day for each payment with a positive amount. Does not deduplicate."""
    return (
        payments.filter(F.col("amount") > 0)
        .select("policy_id", cast_to_date("paid_at").alias("day"))
        .dropna()
    )


def is_deleted() -> Column:
    """Return whether the cleaned status marks the policy as deleted (entered in error). Never null."""
    return F.col("status").eqNullSafe("deleted")


def clean_policy_text(records: DataFrame) -> DataFrame:
    """Normalise the policy text columns that are present in `records`."""
    return records.withColumns(
        clean_text_columns(
            *(name for name in POLICY_TEXT_COLUMNS if name in records.columns)
        )
    )


def latest_policies(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each policy, including deleted ones, with the given columns (all by default)."""
    records = records.filter(F.col("policy_id").isNotNull())
    if columns:
        records = records.select("policy_id", *RECORD_ORDER, *columns)
    return clean_policy_text(latest_per_key(records, ["policy_id"], RECORD_ORDER))


def get_policies_with_earned_premium(
    records: DataFrame, valuation_date: date
) -> DataFrame:
    """Return the policies with earned premium as of `valuation_date`, with end_date capped at that date.

    The columns are policy_id, status, region, start_date, end_date and daily_premium.
    """
    return (
        latest_policies(
            records, "status", "region", "start_date", "end_date", "charges"
        )
        .filter(~is_deleted() & is_positive("charges") & F.isnotnull("end_date"))
        .withColumn("end_date", F.least("end_date", F.lit(valuation_date)))
        .filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("daily_premium", F.col("charges") / DAYS_PER_YEAR)
        .drop(*RECORD_ORDER, "charges")
    )
