"""Gap-based sessionization of each policy's claims into episodes of care."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverstar.functions.columns import null_as_false
from coverstar.functions.dates import cast_to_date
from coverstar.functions.numbers import MONEY_SUM_TYPE, sum_money
from coverstar.operators.feeds import POLICY_CLAIM_SCHEMA, select_policy_claims
from coverstar.sources.store import Release, Snapshot, TableStore
from coverstar.sources.tables import read_table
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import create_store_writer
from coverstar.streaming.state import PolicyBuckets, record_new_claims

# A longer gap between consecutive claims starts a new episode.
MAX_EPISODE_GAP = timedelta(days=14)

_EPISODES = PolicyBuckets(
    "claim_episodes",
    f"""policy_id bigint, first_reported timestamp_ntz, last_reported timestamp_ntz,
        claim_count bigint, claim_total {MONEY_SUM_TYPE}""",
)
_SEEN_CLAIMS = "episode_claims"
_SCHEMAS = {_SEEN_CLAIMS: POLICY_CLAIM_SCHEMA}


def group_into_episodes(claims: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain the state read by `read_current_episodes`. A late-arriving claim can merge two episodes."""
    return create_store_writer(
        select_policy_claims(claims),
        store,
        _EPISODES.name,
        _SCHEMAS,
        _extend_episodes,
        [_EPISODES],
    )


def read_current_episodes(snapshot: Snapshot) -> DataFrame:
    """Return one row per episode, based on the claims received so far."""
    return _EPISODES.read(snapshot)


def stream_claim_episodes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group each policy's claims into episodes of care to show the total cost of an illness.

    A gap of more than two weeks ends an episode. Returns one row per episode, including open ones,
    with its first and last report timestamps, claim count and claim total.
    """
    claims = read_table(spark, data_dir, "claim_reports").drop(
        "claim_date", "claim_type", "note"
    )
    return read_current_episodes(
        replay(group_into_episodes, [claims], "received_at", store_dir)
    )


def _extend_episodes(batch: DataFrame, release: Release) -> None:
    """Merge new claims into episodes. A policy's same-day claims always share an episode, so they are pre-aggregated."""
    new_claims = record_new_claims(batch, release, _SEEN_CLAIMS)
    daily_intervals = new_claims.groupBy(
        "policy_id", cast_to_date("reported_at").alias("day")
    ).agg(
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
        F.count("*").alias("claim_count"),
        sum_money("claim_amount").alias("claim_total"),
    )
    affected_buckets = _EPISODES.partitions_of(release, new_claims)
    intervals = _EPISODES.read(release, affected_buckets).unionByName(
        daily_intervals.drop("day")
    )
    _EPISODES.write(release, _merge_intervals(intervals))


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each policy's intervals at most `MAX_EPISODE_GAP` apart. Rows per policy are bounded by the date range."""
    policy_window = Window.partitionBy("policy_id").orderBy("first_reported")
    previous_end = F.max("last_reported").over(
        policy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = null_as_false(
        F.col("first_reported") > previous_end + F.lit(MAX_EPISODE_GAP)
    )
    sessionized = intervals.withColumn("pause", exceeds_gap).withColumn(
        "pauses", F.count_if("pause").over(policy_window)
    )
    bounds = (F.min("first_reported"), F.max("last_reported"))
    episodes = sessionized.groupBy("policy_id", "pauses").agg(
        *bounds, F.sum("claim_count"), sum_money("claim_total")
    )
    return episodes.drop("pauses").toDF(*intervals.columns)
