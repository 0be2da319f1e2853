"""Match claims to recent premium payments, updating the matches as late payments arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverstar.functions.dates import cast_to_date, month_index, truncate_to_month
from coverstar.operators.as_of import join_as_of
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import pay_days
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.scratch import materialize
from coverstar.sources.store import Release, Snapshot, TableStore
from coverstar.sources.tables import read_table
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import create_store_writer
from coverstar.streaming.state import MonthlyLog

# A policy is paid up if it has a payment on the claim's report date or up to this many days earlier.
GRACE_DAYS = 35

_CLAIM_COLUMNS = ("claim_no", "policy_id", "report_day")
# A late payment can only advance a claim's last payment date, so corrections are append-only.
_MATCHES = MonthlyLog(
    "claim_payment_matches",
    "claim_no bigint, policy_id bigint, report_day date, last_paid date",
    "report_day",
)
# Reads of both logs are pruned to the monthly partitions relevant to the batch's dates.
_PAY_DAYS = MonthlyLog("pay_days", "policy_id bigint, day date", "day")


def match_claims_to_payments(
    claims: DataFrame, payments: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain the state read by `read_current_matches`, regardless of how the two streams interleave.

    A stream-stream join would pair each of a policy's claims with all of its payments. Instead,
    payments are reduced to distinct dates and each claim looks up the latest one with an as-of join.
    """
    reported_claims = claims.select(
        "claim_no", "policy_id", cast_to_date("reported_at").alias("report_day")
    ).dropna()
    events = union_by_name([reported_claims, pay_days(payments)])
    return create_store_writer(
        events,
        store,
        _MATCHES.name,
        {},
        _match_claims_to_payments,
        [_MATCHES, _PAY_DAYS],
    )


def read_current_matches(snapshot: Snapshot) -> DataFrame:
    """Return one row per claim with the latest known payment date within its grace period."""
    matches = (
        _MATCHES.read(snapshot)
        .groupBy("claim_no", "policy_id")
        .agg(F.max("last_paid").alias("last_paid"))
    )
    return matches.withColumn("paid_up", F.isnotnull("last_paid"))


def stream_claim_payment_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match the claim stream to the payment stream so that claims on unpaid policies can be put on hold.

    Returns one row per claim that has a policy and a report timestamp, with the latest payment date in the
    grace period, if any, regardless of how late that payment was received.
    """
    claims = read_table(spark, data_dir, "claim_reports").select(
        "claim_no", "policy_id", "reported_at", "received_at"
    )
    payments = read_table(spark, data_dir, "premium_payments").select(
        "policy_id", "amount", "paid_at", "received_at"
    )
    return read_current_matches(
        replay(match_claims_to_payments, [claims, payments], "received_at", store_dir)
    )


def _match_claims_to_payments(batch: DataFrame, release: Release) -> None:
    """Match incoming claims and rematch stored claims that new payment dates could affect."""
    new_payment_dates = _PAY_DAYS.write(
        release, batch.select("policy_id", "day").dropna().distinct()
    )
    claims_to_rematch = _find_claims_to_rematch(release, new_payment_dates).withColumn(
        "is_stored", F.lit(True)
    )
    combined = union_by_name(
        [batch.select(*_CLAIM_COLUMNS).dropna(), claims_to_rematch]
    )
    claims = materialize(
        combined.groupBy(*_CLAIM_COLUMNS).agg(
            *(F.max(name).alias(name) for name in ("last_paid", "is_stored"))
        )
    )

    grace_months = claims.select(
        _explode_months(
            F.date_sub("report_day", GRACE_DAYS), F.col("report_day")
        ).alias("day")
    )
    payment_dates = _PAY_DAYS.read(
        release, _PAY_DAYS.partitions_of(release, grace_months)
    )
    matched = join_as_of(claims, payment_dates, "policy_id", "report_day", "day")
    last_paid = F.when(F.datediff("report_day", "day") <= GRACE_DAYS, F.col("day"))
    changed = matched.filter(
        F.isnull("is_stored") | ~last_paid.eqNullSafe(F.col("last_paid"))
    )
    _MATCHES.write(release, changed.withColumn("last_paid", last_paid))


def _find_claims_to_rematch(
    snapshot: Snapshot, new_payment_dates: DataFrame
) -> DataFrame:
    """Return stored matches reported within the grace period after a new payment on the same policy."""
    if not snapshot.batches[_MATCHES.name]:
        return _MATCHES.read(snapshot)
    affected_months = new_payment_dates.select(
        _explode_months(F.col("day"), F.date_add("day", GRACE_DAYS)).alias("report_day")
    )
    stored_matches = _MATCHES.read(
        snapshot, _MATCHES.partitions_of(snapshot, affected_months)
    )
    # The dates are distinct, so the size of each policy's list is bounded by the date range.
    dates_by_policy = with_size_stats(
        new_payment_dates.groupBy("policy_id").agg(F.collect_list("day").alias("days"))
    )
    in_grace_period = F.exists(
        "days", lambda day: F.datediff("report_day", day).between(0, GRACE_DAYS)
    )
    return (
        join_dimension(stored_matches, dates_by_policy, ["policy_id"], "inner")
        .filter(in_grace_period)
        .drop("days")
    )


def _explode_months(start_date: Column, end_date: Column) -> Column:
    """Explode a date range into the first day of each month it overlaps."""
    offsets = F.sequence(F.lit(0), month_index(end_date) - month_index(start_date))
    return F.explode(
        F.transform(
            offsets, lambda offset: F.add_months(truncate_to_month(start_date), offset)
        )
    )
