"""Alerts for policies whose yearly claim total reaches a high-cost threshold."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverstar.functions.numbers import MONEY_SUM_TYPE, sum_money, total
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import POLICY_CLAIM_SCHEMA, select_policy_claims
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.ordered import RangeSlices, row_number, running_sum
from coverstar.scratch import materialize
from coverstar.sources.store import Release, TableStore
from coverstar.sources.tables import read_table
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import create_store_writer
from coverstar.streaming.state import PolicyBuckets, record_new_claims

ALERTS = "high_cost_alerts"
HIGH_COST_THRESHOLD = Decimal(30_000)

_KEY = ("policy_id", "claim_year")
# The *_before columns hold the values prior to the batch that last wrote the row, to detect threshold crossings.
_TOTALS = PolicyBuckets(
    "yearly_claim_totals",
    f"""policy_id bigint, claim_year int, count bigint, total {MONEY_SUM_TYPE},
        count_before bigint, total_before {MONEY_SUM_TYPE}""",
)
_SEEN_CLAIMS = "alert_claims"
_SCHEMAS = {
    _SEEN_CLAIMS: POLICY_CLAIM_SCHEMA,
    ALERTS: f"""policy_id bigint, claim_year int, claim_no bigint, received_at timestamp_ntz,
        claim_count bigint, running_total {MONEY_SUM_TYPE}""",
}


def alert_on_high_costs(
    claims: DataFrame, store: TableStore, threshold: Decimal = HIGH_COST_THRESHOLD
) -> DataStreamWriter:
    """Append to `ALERTS` the first claim, by `received_at`, that brings a policy's yearly total to the threshold."""
    process_batch = partial(_raise_alerts, threshold=threshold)
    return create_store_writer(
        select_policy_claims(claims), store, ALERTS, _SCHEMAS, process_batch, [_TOTALS]
    )


def stream_high_cost_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: Decimal = HIGH_COST_THRESHOLD,
) -> DataFrame:
    """Flag a policy for review as soon as its yearly claim total reaches the threshold.

    Returns at most one row per policy and report year: the claim that reached the threshold, with the
    running claim count and total at that point.
    """
    claims = read_table(spark, data_dir, "claim_reports").drop(
        "claim_date", "claim_type", "note"
    )
    return replay(
        partial(alert_on_high_costs, threshold=threshold),
        [claims],
        "received_at",
        store_dir,
    ).read(ALERTS)


def _raise_alerts(batch: DataFrame, release: Release, threshold: Decimal) -> None:
    """Append alerts for policies whose totals cross the threshold in this batch, sorting only their claims."""
    new_claims = record_new_claims(batch, release, _SEEN_CLAIMS).withColumn(
        "claim_year", F.year("reported_at")
    )
    crossings = _add_to_totals(new_claims, release).filter(
        (F.col("total_before") < threshold) & (F.col("total") >= threshold)
    )
    candidates = materialize(
        join_dimension(
            new_claims, with_size_stats(crossings.drop("count", "total")), _KEY, "inner"
        )
    )

    slices = RangeSlices.of(candidates, ["received_at", "claim_no"], by=_KEY)
    cumulative = slices.window(
        candidates, place=row_number(), so_far=running_sum("claim_amount")
    ).withColumns(
        {
            "claim_count": F.col("count_before") + F.col("place"),
            "running_total": F.col("total_before") + F.col("so_far"),
        }
    )
    running_total = F.col("running_total")
    release.append(
        ALERTS,
        cumulative.filter(
            (running_total >= threshold)
            & (running_total - F.col("claim_amount") < threshold)
        ),
    )


def _add_to_totals(new_claims: DataFrame, release: Release) -> DataFrame:
    """Add new claims to the yearly totals and return the rewritten buckets."""
    affected_buckets = _TOTALS.partitions_of(release, new_claims)
    combined = union_by_name(
        [
            _TOTALS.read(release, affected_buckets),
            new_claims.select(*_KEY, "claim_amount"),
        ]
    )
    totals = combined.groupBy(*_KEY).agg(
        (total("count") + F.count("claim_amount")).alias("count"),
        (sum_money("total") + sum_money("claim_amount")).alias("total"),
        total("count").alias("count_before"),
        sum_money("total").alias("total_before"),
    )
    return _TOTALS.write(release, totals)
