"""The policy dimension: current state (SCD Type 1) and version history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.operators.feeds import (
    RECORD_ORDER,
    clean_policy_text,
    is_deleted,
    latest_policies,
)
from coverstar.operators.joins import fits_broadcast, join_dimension
from coverstar.operators.latest import latest_per_key
from coverstar.operators.ordered import (
    RangeSlices,
    lead,
    lag,
    row_number,
    split_into_ranges,
)
from coverstar.session import run_in_parallel
from coverstar.sources.store import Release, TableStore
from coverstar.sources.tables import SCHEMAS, read_table

POLICIES = "dim_policies"
DELETED_POLICIES = "deleted_policies"
UNASSIGNED_RECORDS = "records_without_policy"
POLICY_VERSIONS = "dim_policy_versions"

# A change in any of these columns creates a new policy version.
TRACKED_COLUMNS = ("status", "smoker", "region", "charges")


def merge_policy_load(records: DataFrame, warehouse: TableStore) -> None:
    """Upsert one change feed batch into the stored dimension, keeping the latest record per policy.

    Deleted policies move to `DELETED_POLICIES` as tombstones, so late-arriving older records cannot
    restore them. The merge is idempotent and independent of batch boundaries and order.
    """
    with warehouse.release() as release:
        run_in_parallel(
            warehouse.spark,
            lambda: _merge_into(release, records),
            lambda: _quarantine_unassigned_records(release, records),
        )


def merge_dim_policies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the change feed into dim_policies in batches, maintaining each policy's current state.

    Records without a policy ID are quarantined. Returns the stored dimension: one row per non-deleted
    policy, with the values of its latest record.
    """
    records = read_table(spark, data_dir, "policy_records")
    warehouse = TableStore.for_output(spark, warehouse_dir)
    with warehouse.release() as release:
        _quarantine_unassigned_records(release, records)
    for batch in split_into_ranges(records, "record_id", loads):
        with warehouse.release() as release:
            _merge_into(release, batch)
    policies = warehouse.read(POLICIES)
    return policies.select("policy_id", *policies.drop("policy_id").columns)


def build_policy_versions(records: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row for each interval in which a policy's tracked columns are unchanged.

    Skewed keys, such as a group policy with a large share of the records, are spread across tasks.
    """
    valid_records = records.dropna(subset=["policy_id", "updated_at"]).select(
        "policy_id", *RECORD_ORDER, *TRACKED_COLUMNS
    )
    slices = RangeSlices.of(valid_records, ["updated_at"], by=["policy_id"])
    states = clean_policy_text(
        latest_per_key(valid_records, ["policy_id", "updated_at"], ["record_id"])
    ).select("policy_id", "updated_at", F.struct(*TRACKED_COLUMNS).alias("state"))
    changes = slices.window(states, before=lag("state")).filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    versions = slices.window(
        changes.drop("before"), version_no=row_number(), valid_to=lead("updated_at")
    )
    return versions.select(
        "policy_id",
        F.col("version_no").cast("int"),
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "state.*",
    )


def policy_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 policy dimension for point-in-time lookups.

    A change in status, smoker, region or charges creates a new version. Returns one row per version,
    valid from its record's timestamp until the next version starts.
    """
    versions = build_policy_versions(read_table(spark, data_dir, "policy_records"))
    with TableStore.for_output(spark, warehouse_dir).release() as release:
        return release.replace(POLICY_VERSIONS, versions)


def _quarantine_unassigned_records(release: Release, records: DataFrame) -> None:
    release.create({UNASSIGNED_RECORDS: SCHEMAS["policy_records"]})
    unassigned = records.filter(F.isnull("policy_id"))
    release.append(
        UNASSIGNED_RECORDS,
        unassigned.join(release.read(UNASSIGNED_RECORDS), "record_id", "left_anti"),
    )


def _merge_into(release: Release, records: DataFrame) -> None:
    release.create(
        dict.fromkeys((POLICIES, DELETED_POLICIES), SCHEMAS["policy_records"])
    )
    merged = _merge_latest_records(
        release.read(POLICIES).unionByName(release.read(DELETED_POLICIES)), records
    )
    release.clear(POLICIES, DELETED_POLICIES)
    release.append_split(merged, ~is_deleted(), POLICIES, DELETED_POLICIES)


def _merge_latest_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest record per policy. For small batches, policies without updates are not shuffled."""
    updated_keys = updates.select("policy_id").distinct()
    if fits_broadcast(existing) or not fits_broadcast(updated_keys):
        return latest_policies(existing.unionByName(updates))
    upserted = latest_policies(
        join_dimension(existing, updated_keys, ["policy_id"], "left_semi").unionByName(
            updates
        )
    )
    return join_dimension(
        existing, updated_keys, ["policy_id"], "left_anti"
    ).unionByName(upserted)
