"""Active policy metrics per region, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverstar.functions.numbers import is_positive, total
from coverstar.functions.rating import smokes
from coverstar.operators.feeds import RECORD_ORDER, latest_policies
from coverstar.sources.store import Release, TableStore
from coverstar.sources.tables import read_table
from coverstar.streaming.replay import replay
from coverstar.streaming.sink import create_store_writer
from coverstar.streaming.state import PolicyBuckets

ACTIVE_POLICIES = "active_policies"

_COLUMNS = ("policy_id", *RECORD_ORDER, "status", "smoker", "region", "charges")
# A double has 53 significant bits; the extra bit covers cases where the logarithm rounds up.
_SIGNIFICANT_BITS, _SMALLEST_EXPONENT = 54, -1074
_STATES = PolicyBuckets(
    "policy_states",
    """policy_id bigint, updated_at timestamp_ntz, record_id bigint,
        status string, smoker string, region string, charges double""",
)
_SUMS = "active_policy_sums"
_SCHEMAS = {
    _SUMS: "region string, unit double, policies bigint, smokers bigint, units decimal(38,0)",
    ACTIVE_POLICIES: "region string, policy_count bigint, smoker_count bigint, yearly_premium double",
}


def track_active_policies(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Return a writer that updates `ACTIVE_POLICIES` from the policy buckets affected by each micro-batch."""
    return create_store_writer(
        records.select(*_COLUMNS),
        store,
        ACTIVE_POLICIES,
        _SCHEMAS,
        _apply_policy_changes,
        [_STATES],
    )


def stream_active_policies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the change feed to maintain active policy totals, handling region changes, lapses and deletes.

    Returns one row per region, including null, with its active policy count, smoker count and yearly premium.
    """
    records_df = read_table(spark, data_dir, "policy_records").select(*_COLUMNS)
    return replay(track_active_policies, [records_df], "record_id", store_dir).read(
        ACTIVE_POLICIES
    )


def _apply_policy_changes(batch: DataFrame, release: Release) -> None:
    """Upsert policy state, then retract the affected buckets' old aggregates and add their new ones."""
    affected_partitions = _STATES.partitions_of(release, batch)
    old_state_df = _STATES.read(release, affected_partitions)
    new_state_df = _STATES.write(
        release, latest_policies(batch.unionByName(old_state_df))
    )
    combined_df = (
        release.read(_SUMS)
        .unionByName(_signed_aggregates(old_state_df, -1))
        .unionByName(_signed_aggregates(new_state_df, 1))
    )
    sums_df = (
        combined_df.groupBy("region", "unit")
        .sum("policies", "smokers", "units")
        .toDF(*combined_df.columns)
    )
    stored_sums_df = release.replace(_SUMS, sums_df.filter(F.col("policies") > 0))
    metrics_df = stored_sums_df.groupBy("region").agg(
        F.sum("policies").alias("policy_count"),
        F.sum("smokers").alias("smoker_count"),
        total(F.col("units").cast("double") * F.col("unit")).alias("yearly_premium"),
    )
    release.replace(ACTIVE_POLICIES, metrics_df)


def _signed_aggregates(state_df: DataFrame, sign: int) -> DataFrame:
    """Return each active policy's contribution to the running sums, or its retraction if `sign` is -1.

    Subtracting doubles would accumulate rounding errors, and one extreme premium would destroy the precision
    of its region's sum. Charges are therefore stored exactly, as integer multiples of a power of two.
    """
    charges = F.when(is_positive("charges"), F.col("charges"))
    unit = F.pow(
        2,
        F.greatest(
            F.floor(F.log2(charges)) - _SIGNIFICANT_BITS, F.lit(_SMALLEST_EXPONENT)
        ),
    )
    return state_df.filter(F.col("status") == "active").select(
        "region",
        unit.alias("unit"),
        F.lit(sign).alias("policies"),
        F.when(smokes(), sign).otherwise(0).alias("smokers"),
        (sign * (charges / unit).cast("bigint")).alias("units"),
    )
