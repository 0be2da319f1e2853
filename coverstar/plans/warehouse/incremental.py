"""Incremental warehouse loads that preserve existing surrogate keys."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import null_as_false
from coverstar.functions.dates import utc_now
from coverstar.functions.numbers import coalesce_zero
from coverstar.operators.batches import list_batch_timestamps, in_batches
from coverstar.operators.combine import union_by_name
from coverstar.operators.enrichment import CUSTOMER_KEY, validate_and_clean, enrich
from coverstar.operators.joins import fits_broadcast, join_dimension, with_size_stats
from coverstar.operators.numbering import RowNumbering
from coverstar.operators.validation import is_valid
from coverstar.plans.warehouse import star
from coverstar.plans.warehouse.star import (
    CUSTOMER_DIMENSION,
    CUSTOMERS,
    FACTS,
    REGION_DIMENSION,
    REGIONS,
    Dimension,
)
from coverstar.scratch import materialize, scratch_scope
from coverstar.session import run_in_parallel
from coverstar.sources.store import Release, TableStore
from coverstar.sources.tables import read_table

_LAST_IDS = "last_ids"


@scratch_scope()
def extend_star(
    release: Release,
    enriched: DataFrame,
    run_time: datetime,
    optional: Collection[str] = star.OPTIONAL_COLUMNS,
) -> None:
    """Append new customers and regions, then a fact for each enriched row that is not already loaded.

    Raises if a value is missing outside the `optional` columns, or a new fact has a null, duplicate or orphaned id.
    """
    release.create(star.STAR_SCHEMAS)
    seen_batches = release.notes.get(star.SEEN_BATCHES, [])
    enriched = _exclude_loaded_rows(enriched, release, seen_batches)
    customer_mapping, load_stats, max_ids = run_in_parallel(
        release.spark,
        lambda: star.CustomerMapping.of(
            enriched, _lookup_stored_members(release, CUSTOMER_DIMENSION, enriched)
        ),
        lambda: star.compute_load_stats(enriched, optional),
        lambda: _get_max_ids(release),
    )
    region_members = REGION_DIMENSION.members(
        load_stats, _lookup_stored_members(release, REGION_DIMENSION, load_stats)
    )
    (
        (customers, new_customers, max_customer_id),
        (regions, _, max_region_id),
        numbering,
        batches,
    ) = run_in_parallel(
        release.spark,
        lambda: _extend_dimension(
            release,
            CUSTOMER_DIMENSION,
            customer_mapping.members,
            max_ids["customer_id"],
        ),
        lambda: _extend_dimension(
            release, REGION_DIMENSION, materialize(region_members), max_ids["region_id"]
        ),
        lambda: RowNumbering.of(load_stats, "src_id", weight="row_count"),
        lambda: star.validate_batches(load_stats),
    )
    member_counts = {CUSTOMERS: customer_mapping.members, REGIONS: load_stats}
    customer_ids = customer_mapping.ids_by_row(new_customers)
    facts = star.claim_facts(
        enriched,
        numbering,
        customers,
        regions,
        member_counts,
        run_time,
        max_ids["claim_id"],
        customer_ids,
    )
    # An id at or below the previous maximum could be a duplicate. Excluding it makes the row count check fail.
    new_facts = release.append(FACTS, facts).filter(
        F.col("claim_id") > max_ids["claim_id"]
    )
    dimension_ids = {
        CUSTOMERS: _resolve_member_ids(customers, "customer_id", max_ids),
        REGIONS: _resolve_member_ids(regions, "region_id", max_ids),
    }
    star.validate_star_integrity(
        dimension_ids | {FACTS: new_facts}, numbering.row_count
    )
    release.notes[star.SEEN_BATCHES] = sorted({*seen_batches, *batches})
    release.notes[_LAST_IDS] = {
        "release": release.next_number,
        "customer_id": max_customer_id,
        "region_id": max_region_id,
        "claim_id": max_ids["claim_id"] + numbering.row_count,
    }


def append_new_batches(
    raw_rows: DataFrame, warehouse: TableStore, run_time: datetime
) -> list[datetime]:
    """Load the batches that are not yet fully loaded and return their timestamps.

    The list of loaded batches is committed atomically with their facts, so retries are idempotent.
    """
    loaded_batches = warehouse.snapshot().notes.get(star.LOADED_BATCHES, [])
    new_batches = sorted(
        set(list_batch_timestamps(raw_rows))
        - set(map(datetime.fromisoformat, loaded_batches))
    )
    if new_batches:
        with warehouse.release() as release:
            extend_star(
                release, enrich(raw_rows.filter(in_batches(new_batches))), run_time
            )
            release.notes[star.LOADED_BATCHES] = loaded_batches + new_batches
    return new_batches


def append_fact_claims(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
    rehearse_retry: bool = False,
) -> DataFrame:
    """Append missing batches to the warehouse, assigning ids above the existing maximum.

    An empty warehouse is seeded from the source warehouse. `rehearse_retry` runs the load twice to simulate
    a scheduler retry; the second run is a no-op. Returns all facts except the seeded ones.
    """
    raw_rows = read_table(spark, data_dir, "raw_rows")
    warehouse = TableStore.for_output(spark, warehouse_dir)
    star.seed_from_standing_tables(warehouse, data_dir)
    for _ in range(1 + rehearse_retry):
        append_new_batches(raw_rows, warehouse, run_time or utc_now())
    # Seeded facts have no src_id.
    appended_facts = warehouse.read(FACTS).filter(F.col("src_id").isNotNull())
    return appended_facts.select(
        "claim_id", "src_id", "customer_id", "region_id", "charges"
    )


def merge_customers(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert cleaned `rows` into the `existing` dimension and return the result with a `change_kind` per row.

    Matched customers keep all their existing rows and ids; only `ingestion_ts` is updated.
    Band columns are backfilled for seeded rows where the underlying values are valid.
    """
    combined = union_by_name(
        [CUSTOMER_DIMENSION.appearances(rows), existing.select(*CUSTOMER_KEY)]
    )
    customers = combined.groupBy(*CUSTOMER_KEY).agg(
        F.min("src_id").alias("src_id"),
        F.max("ingestion_ts").alias("seen_at"),
        F.bool_or(F.isnull("src_id")).alias("is_stored"),
    )
    incoming, (max_id,) = run_in_parallel(
        existing.sparkSession,
        lambda: materialize(customers.dropna(subset="src_id")),
        lambda: existing.agg(coalesce_zero(F.max("customer_id"))).first(),
    )
    matched = with_size_stats(
        incoming.filter("is_stored").select(*CUSTOMER_KEY, "seen_at")
    )
    refreshed = join_dimension(
        existing, matched, CUSTOMER_KEY, null_safe=True
    ).withColumns(
        {
            "ingestion_ts": F.coalesce("seen_at", "ingestion_ts"),
            "change_kind": F.when(F.isnull("seen_at"), "kept").otherwise("updated"),
            **{
                bands.name: F.when(is_valid(bands.source), bands.label())
                for bands in CUSTOMER_DIMENSION.bands
            },
        }
    )
    unmatched = incoming.filter(~F.col("is_stored")).withColumnRenamed(
        "seen_at", "ingestion_ts"
    )
    inserted, _ = CUSTOMER_DIMENSION.numbered(unmatched, max_id)
    columns = [*existing.columns, "change_kind"]
    return refreshed.select(columns).union(
        inserted.withColumn("change_kind", F.lit("inserted")).select(columns)
    )


def upsert_dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert customers from all batches into dim_customers, preserving the ids that facts reference.

    An empty warehouse is seeded from the source warehouse. Returns the full merged dimension, with
    each row marked as kept, updated or inserted.
    """
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows"))
    warehouse = TableStore.for_output(spark, warehouse_dir)
    star.seed_from_standing_tables(warehouse, data_dir)
    with scratch_scope(), warehouse.release() as release:
        merged = release.replace(
            CUSTOMERS,
            merge_customers(release.read(CUSTOMERS), rows),
            label="change_kind",
        )
    return merged.select("customer_id", *CUSTOMER_KEY, "ingestion_ts", "change_kind")


def _exclude_loaded_rows(
    enriched: DataFrame, release: Release, seen_batches: list[str]
) -> DataFrame:
    """Drop rows already loaded as facts. Only rows in `seen_batches` are looked up, within their src_id range."""
    if not seen_batches:
        return enriched
    is_seen = in_batches(map(datetime.fromisoformat, seen_batches))
    min_src_id, max_src_id = (
        enriched.filter(is_seen).agg(F.min("src_id"), F.max("src_id")).first()
    )
    loaded_ids = (
        release.read(FACTS)
        .select("src_id")
        .filter(F.col("src_id").between(min_src_id, max_src_id))
    )
    if loaded_ids.isEmpty():
        return enriched
    missing_rows = materialize(
        enriched.filter(is_seen).join(loaded_ids, "src_id", "left_anti")
    )
    return enriched.filter(~is_seen).unionByName(missing_rows)


def _lookup_stored_members(
    release: Release, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    """Return existing members that `rows` may reference. Small loads prefilter a large dimension to avoid a shuffle."""
    existing = release.read(dimension.table)
    incoming_keys = dimension.appearances(rows).select(*dimension.key)
    if not fits_broadcast(existing) and fits_broadcast(incoming_keys):
        existing = join_dimension(
            existing,
            incoming_keys.distinct(),
            dimension.key,
            "left_semi",
            null_safe=True,
        )
    return existing


def _extend_dimension(
    release: Release, dimension: Dimension, members: DataFrame, previous_max_id: int
) -> tuple[DataFrame, DataFrame, int]:
    """Assign ids to new `members` and append them. Returns all members, the new members and the maximum id."""
    id_column = dimension.id_column
    members_with_ids = members.dropna(subset=id_column)
    new_members, max_id = dimension.numbered(
        members.filter(F.isnull(id_column)).drop(id_column), previous_max_id
    )
    if max_id > previous_max_id:
        members_with_ids = union_by_name(
            [members_with_ids, release.append(dimension.table, new_members)]
        )
    return members_with_ids, new_members, max_id


def _resolve_member_ids(
    members: DataFrame, key: str, max_ids: dict[str, int]
) -> DataFrame:
    """Return a load's member ids, deduplicating existing ids so that seeded duplicates do not fail validation."""
    is_existing = null_as_false(F.col(key) <= max_ids[key])
    return (
        members.filter(is_existing)
        .select(key)
        .distinct()
        .union(members.filter(~is_existing).select(key))
    )


def _get_max_ids(release: Release) -> dict[str, int]:
    """Return the maximum ids in use, including orphaned foreign keys so they are not assigned to new members.

    The tables are scanned only if the cached ids are missing or stale after a write outside `extend_star`.
    """
    cached_ids = release.notes.get(_LAST_IDS, {})
    if cached_ids.get("release") == release.number:
        return cached_ids
    rows = union_by_name(map(release.read, star.PRIMARY_KEYS))
    return (
        rows.agg(
            *(
                coalesce_zero(F.max(key)).alias(key)
                for key in star.PRIMARY_KEYS.values()
            )
        )
        .first()
        .asDict()
    )
