"""Streaming claim ingestion and daily claim totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverstar.functions.columns import case_when
from coverstar.functions.dates import cast_to_date
from coverstar.functions.numbers import MONEY_SUM_TYPE, sum_money
from coverstar.functions.text import clean_text_columns
from coverstar.operators.feeds import (
    DELIVERY_DEADLINE,
    has_positive_claim_amount,
    service_date,
)
from coverstar.session import run_in_parallel
from coverstar.sources.store import Release, TableStore
from coverstar.sources.tables import SCHEMAS, read_table
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import create_store_writer
from coverstar.streaming.state import record_new_claims, filter_unseen_claims

ACCEPTED_CLAIMS = "accepted_claims"
REJECTED_CLAIMS = "rejected_claims"
DAILY_CLAIMS = "daily_claims"
LATE_CLAIMS = "late_claims"

_COUNTED_CLAIMS = "counted_claims"
_COUNTED_SCHEMA = """claim_no bigint, policy_id bigint, claim_amount decimal(12,2), claim_type string,
    reported_at timestamp_ntz, received_at timestamp_ntz"""
_TOTALS = ("claim_count", "claim_total", "late_count", "late_total")


def take_in_claims(claims: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate claims and route full records to `ACCEPTED_CLAIMS` or, with the first failed check, `REJECTED_CLAIMS`."""
    rejection_rules = [
        (F.isnull("policy_id"), "no_policy_id"),
        (F.isnull("claim_amount"), "no_amount"),
        (~has_positive_claim_amount(), "bad_amount"),
        (F.isnull("service_date"), "bad_date"),
    ]

    def route_claims(batch: DataFrame, release: Release) -> None:
        new_claims = filter_unseen_claims(
            batch, release.read(ACCEPTED_CLAIMS).union(release.read(REJECTED_CLAIMS))
        )
        validated = new_claims.select("*", service_date()).withColumn(
            "outcome", case_when(rejection_rules, otherwise="accepted")
        )
        release.append_split(
            validated, F.col("outcome") == "accepted", ACCEPTED_CLAIMS, REJECTED_CLAIMS
        )

    schema = f"{SCHEMAS['claim_reports']}, service_date date, outcome string"
    return create_store_writer(
        claims,
        store,
        "claim_intake",
        {ACCEPTED_CLAIMS: schema, REJECTED_CLAIMS: schema},
        route_claims,
    )


def stream_claim_intake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the claim feed, dropping duplicates and quarantining invalid claims.

    Returns one row per claim with its service date and outcome: accepted, or the first rejection reason.
    """
    snapshot = replay(
        take_in_claims,
        [read_table(spark, data_dir, "claim_reports")],
        "received_at",
        store_dir,
    )
    stored_claims = snapshot.read(ACCEPTED_CLAIMS).union(snapshot.read(REJECTED_CLAIMS))
    return stored_claims.select(
        "claim_no", "policy_id", "service_date", "claim_amount", "outcome"
    )


def total_daily_claims(claims: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain `DAILY_CLAIMS` totals by report date and claim type, and copy late claims to `LATE_CLAIMS`.

    Lateness is derived from each claim's `reported_at` and `received_at` rather than from a watermark,
    so it does not depend on arrival order.
    """
    is_late = F.col("received_at") > F.col("reported_at") + F.lit(DELIVERY_DEADLINE)

    def update_totals(batch: DataFrame, release: Release) -> None:
        new_claims = record_new_claims(batch, release, _COUNTED_CLAIMS)
        batch_totals = new_claims.groupBy(
            cast_to_date("reported_at").alias("report_day"), "claim_type"
        ).agg(
            F.count_if(~is_late).alias("claim_count"),
            sum_money("claim_amount", where=~is_late).alias("claim_total"),
            F.count_if(is_late).alias("late_count"),
            sum_money("claim_amount", where=is_late).alias("late_total"),
        )
        grouped = (
            release.read(DAILY_CLAIMS)
            .unionByName(batch_totals)
            .groupBy("report_day", "claim_type")
        )
        run_in_parallel(
            release.spark,
            lambda: release.replace(
                DAILY_CLAIMS,
                grouped.agg(*(F.sum(name).alias(name) for name in _TOTALS)),
            ),
            lambda: release.append(LATE_CLAIMS, new_claims.filter(is_late)),
        )

    schemas = {
        _COUNTED_CLAIMS: _COUNTED_SCHEMA,
        LATE_CLAIMS: _COUNTED_SCHEMA,
        DAILY_CLAIMS: f"""report_day date, claim_type string,
            claim_count bigint, claim_total {MONEY_SUM_TYPE}, late_count bigint, late_total {MONEY_SUM_TYPE}""",
    }
    valid_claims = claims.filter(
        has_positive_claim_amount() & F.isnotnull("reported_at")
    ).drop("claim_date", "note")
    return create_store_writer(
        valid_claims.withColumns(clean_text_columns("claim_type")),
        store,
        DAILY_CLAIMS,
        schemas,
        update_totals,
    )


def stream_daily_claims(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate daily claim totals incrementally, reporting late-arriving claims separately.

    Returns one row per report date and claim type, with counts and totals for on-time and late claims.
    """
    claims = read_table(spark, data_dir, "claim_reports").drop("claim_date", "note")
    return replay(total_daily_claims, [claims], "received_at", store_dir).read(
        DAILY_CLAIMS
    )
