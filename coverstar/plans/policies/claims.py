"""Point-in-time coverage checks and duplicate detection for claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import null_as_false
from coverstar.functions.dates import cast_to_date
from coverstar.functions.text import clean_text
from coverstar.operators.as_of import join_as_of
from coverstar.operators.feeds import (
    RECORD_ORDER,
    has_positive_claim_amount,
    clean_policy_text,
    is_deleted,
    service_date,
)
from coverstar.operators.ordered import RangeSlices, first_in_group, row_number
from coverstar.sources.tables import read_table

# Claims that match on all of these columns refer to the same bill.
BILL_KEY = ("policy_id", "service_date", "claim_amount", "claim_type")


def join_claims_to_policy_as_of(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Deduplicate claims and join each to the policy record in effect at the end of its service date."""
    claim_rows = claims.select("claim_no", "policy_id", service_date())
    policy_states = clean_policy_text(records).select(
        "policy_id",
        cast_to_date("updated_at").alias("since"),
        *RECORD_ORDER,
        "start_date",
        "end_date",
        is_deleted().alias("deleted"),
    )
    joined = join_as_of(
        claim_rows.distinct(),
        policy_states,
        "policy_id",
        "service_date",
        "since",
        RECORD_ORDER,
        claim_rows,
    )
    is_covered = ~F.col("deleted") & F.col("service_date").between(
        F.col("start_date"), F.col("end_date")
    )
    return joined.select(
        "claim_no",
        "policy_id",
        "service_date",
        "record_id",
        null_as_false(is_covered).alias("covered"),
    )


def claims_with_policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each claim was covered as of its service date, ignoring later policy revisions.

    Returns one row per claim, with its service date and the policy record in effect on that date.
    A claim with no parseable date or no matching record is not covered.
    """
    claims = read_table(spark, data_dir, "claim_reports")
    records = read_table(spark, data_dir, "policy_records")
    return join_claims_to_policy_as_of(claims, records)


def find_resubmitted_bills(claims: DataFrame) -> DataFrame:
    """Return all but the first claim for each bill, numbered by report time with nulls last.

    Claims are ranked within each bill instead of self-joined, so heavily duplicated bills cause no join explosion.
    """
    valid_claims = (
        claims.filter(has_positive_claim_amount())
        .select(
            "claim_no",
            "policy_id",
            service_date(),
            "claim_amount",
            clean_text("claim_type").alias("claim_type"),
            "reported_at",
            F.isnull("reported_at").alias("undated"),
        )
        .dropna(subset=["policy_id", "service_date"])
    )
    slices = RangeSlices.of(
        valid_claims, ["undated", "reported_at", "claim_no"], by=BILL_KEY
    )
    ranked = slices.window(
        valid_claims.distinct(),
        place=row_number(),
        first_claim_no=first_in_group("claim_no"),
    )
    repeat_no = (F.col("place") - 1).cast("int").alias("repeat_no")
    duplicates = ranked.filter(F.col("place") > 1)
    return duplicates.select(
        "claim_no",
        "first_claim_no",
        repeat_no,
        "policy_id",
        "service_date",
        "claim_amount",
    )


def repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills resubmitted under a new claim number that would otherwise be paid twice.

    Claims are duplicates if they match on policy, service date (in any format), amount and type.
    Returns one row per duplicate, with the first claim for its bill.
    """
    return find_resubmitted_bills(read_table(spark, data_dir, "claim_reports"))
