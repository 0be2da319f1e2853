"""The star schema and the steps that build its tables from enriched rows.

Surrogate keys are consecutive, start at 1 and follow `src_id`, the arrival order of the rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import ConstraintError
from coverstar.functions.dates import timestamp_literal
from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES, Bands
from coverstar.operators.combine import union_by_name
from coverstar.operators.constraints import audit_key_constraints, extract_key_values
from coverstar.operators.enrichment import CUSTOMER_KEY
from coverstar.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    join_dimension,
    add_key_aggregates,
)
from coverstar.operators.numbering import RowNumbering, get_block_id
from coverstar.scratch import materialize, scratch_scope
from coverstar.session import run_in_parallel
from coverstar.small import collect_small
from coverstar.sources.store import COMPRESSION, Release, Snapshot, TableStore
from coverstar.sources.tables import read_table, table_path

CUSTOMERS = "dim_customers"
REGIONS = "dim_regions"
FACTS = "fact_claims"

STAR_SCHEMAS = {
    CUSTOMERS: """customer_id bigint, age int, age_group string, sex string, bmi double, bmi_category string,
        smoker string, children int, ingestion_ts timestamp_ntz""",
    REGIONS: "region_id bigint, region_name string",
    FACTS: """claim_id bigint, customer_id bigint, region_id bigint, charges double, charges_bucket string,
        risk_score double, job_version string, loaded_at timestamp_ntz, src_id bigint""",
}
PRIMARY_KEYS = {CUSTOMERS: "customer_id", REGIONS: "region_id", FACTS: "claim_id"}
# Fact table columns and the dimensions they reference.
FOREIGN_KEYS = {"customer_id": CUSTOMERS, "region_id": REGIONS}

# Input tables that hold the existing warehouse, as written by earlier loads.
STANDING_TABLES = {CUSTOMERS: "wh_customers", REGIONS: "wh_regions", FACTS: "wh_claims"}

# Most loads allow nulls in these columns. All other columns are required by every load.
OPTIONAL_COLUMNS = ("sex", "children")

# Warehouse metadata keys: the batches with at least one fact, the fully loaded batches, and
# for each table the columns missing from rows that came from the existing warehouse.
SEEN_BATCHES = "seen_batches"
LOADED_BATCHES = "loaded_batches"
STANDING_GAPS = "standing_gaps"

# In-memory size in bytes of a row holding a customer's natural key and id.
CUSTOMER_BYTES = 72


@dataclass(frozen=True)
class Star:
    """A warehouse view for checks and reports: its three `tables`, their stored `names` and its metadata (`notes`)."""

    tables: Mapping[str, DataFrame]
    names: Mapping[str, str]
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Star:
        """Open the warehouse published in `folder`, falling back to the existing warehouse tables of a data folder."""
        snapshot = TableStore(spark, folder).snapshot()
        if snapshot.number:
            tables = {name: snapshot.read(name) for name in STAR_SCHEMAS}
            return cls(tables, {name: name for name in tables}, snapshot.notes)
        return cls(
            {
                name: read_table(spark, folder, table)
                for name, table in STANDING_TABLES.items()
            },
            STANDING_TABLES,
        )

    def gaps(self, table: str) -> list[str]:
        """Return the columns of `table` that are missing from rows that came from the existing warehouse."""
        return self.notes.get(STANDING_GAPS, {}).get(table, [])

    @property
    def customers(self) -> DataFrame:
        return self.tables[CUSTOMERS]

    @property
    def regions(self) -> DataFrame:
        return self.tables[REGIONS]

    @property
    def facts(self) -> DataFrame:
        return self.tables[FACTS]


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its surrogate key, its natural key and the bands derived from the natural key."""

    table: str
    id_column: str
    key: tuple[str, ...]
    bands: tuple[Bands, ...] = ()

    def appearances(self, rows: DataFrame) -> DataFrame:
        """Select the natural key, src_id and ingestion_ts of cleaned rows, using batch_ts if ingestion_ts is absent."""
        timestamp = F.col(
            "ingestion_ts" if "ingestion_ts" in rows.columns else "batch_ts"
        )
        return rows.withColumnRenamed("region", "region_name").select(
            *self.key, "src_id", timestamp.alias("ingestion_ts")
        )

    def members(self, rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Return one row per natural key in the cleaned `rows`, with its first src_id, first ingestion_ts and row_count.

        If the `existing` table is given, each member also gets its smallest existing id, or null. Both inputs
        are combined in a single aggregation, so duplicate keys on either side cannot cause skew.
        """
        key_rows = self.appearances(rows)
        if existing is not None:
            key_rows = union_by_name(
                [key_rows, existing.select(*self.key, self.id_column)]
            )
        min_aggs = (
            F.min(name).alias(name) for name in key_rows.columns if name not in self.key
        )
        return (
            key_rows.groupBy(*self.key)
            .agg(*min_aggs, F.count("src_id").alias("row_count"))
            .dropna(subset="src_id")
        )

    def numbered(self, members: DataFrame, after: int = 0) -> tuple[DataFrame, int]:
        """Return `members` with band labels and ids above `after`, along with the last id. Scans `members` twice."""
        numbering = RowNumbering.of(members, "src_id")
        with_ids = numbering.apply(members, self.id_column, after)
        return (
            with_ids.select("*", *(bands.label() for bands in self.bands)),
            after + numbering.row_count,
        )

    def replace(
        self, release: Release, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite the table with `members`, assigning ids from 1. Returns the table and the members with their ids."""
        with_ids, _ = self.numbered(members)
        return release.replace(self.table, with_ids), with_ids

    def ids(self, existing: DataFrame) -> DataFrame:
        """Return the smallest non-null id per natural key, as the table may contain nulls and duplicates."""
        return (
            existing.dropna(subset=self.id_column)
            .groupBy(*self.key)
            .agg(F.min(self.id_column).alias(self.id_column))
        )


CUSTOMER_DIMENSION = Dimension(
    CUSTOMERS, "customer_id", CUSTOMER_KEY, (AGE_GROUPS, BMI_CATEGORIES)
)
REGION_DIMENSION = Dimension(REGIONS, "region_id", ("region_name",))


@dataclass(frozen=True)
class CustomerMapping:
    """The distinct customers in a load (`members`) and a mapping from each src_id to its customer's first (`links`).

    The links let facts join to customers on integer ids, avoiding a shuffle on the wide natural key.
    """

    members: DataFrame
    links: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, existing: DataFrame | None = None) -> CustomerMapping:
        """Materialize the `Dimension.members` of cleaned rows, computing the links in the same shuffle when useful."""
        key_rows = CUSTOMER_DIMENSION.appearances(rows)
        if not _should_use_src_id_links(key_rows):
            return cls(materialize(CUSTOMER_DIMENSION.members(rows, existing)))

        min_aggs = {"first_src_id": F.min("src_id"), "first_ts": F.min("ingestion_ts")}
        stored_id = F.lit(None).cast("bigint")
        if existing is not None:
            key_rows = union_by_name(
                [key_rows, existing.select(*CUSTOMER_KEY, "customer_id")]
            )
            min_aggs["stored_id"], stored_id = F.min("customer_id"), F.col("stored_id")
        # Put the highest-cardinality column first so the rows sort faster and compress better.
        key_columns = sorted(CUSTOMER_KEY, key=lambda name: name != "bmi")
        grouped = add_key_aggregates(key_rows, key_columns, **min_aggs).dropna(
            subset="src_id"
        )
        is_first = F.col("src_id") == F.col("first_src_id")
        linked = grouped.select(
            "src_id",
            stored_id.alias("customer_id"),
            F.when(~is_first, F.col("first_src_id")).alias("first_src_id"),
            F.when(is_first, F.col("first_ts")).alias("ingestion_ts"),
            *(F.when(is_first, F.col(name)).alias(name) for name in key_columns),
        )
        linked = materialize(linked, COMPRESSION)
        members = linked.filter(F.isnull("first_src_id")).drop("first_src_id")
        return cls(members, linked.select("src_id", "first_src_id", "customer_id"))

    def ids_by_row(self, new_members: DataFrame) -> DataFrame | None:
        """Map each src_id to its customer_id, given `new_members` with ids assigned. Returns None without links."""
        if self.links is None:
            return None
        new_ids = new_members.select("src_id", "customer_id")
        repeat_rows = self.links.filter(
            "customer_id IS NULL AND first_src_id IS NOT NULL"
        ).drop("customer_id")
        repeat_rows = join_dimension(
            repeat_rows,
            new_ids.withColumnRenamed("src_id", "first_src_id"),
            ["first_src_id"],
            salt_by=["src_id"],
        )
        return union_by_name(
            [self.links.filter("customer_id IS NOT NULL"), new_ids, repeat_rows]
        ).drop("first_src_id")


def _should_use_src_id_links(key_rows: DataFrame) -> bool:
    """Return whether there are too many customers to broadcast and src_id uniquely identifies each row."""
    if fits_broadcast(key_rows):
        return False
    (customer_count,) = key_rows.agg(
        F.approx_count_distinct(F.xxhash64(*CUSTOMER_KEY))
    ).first()
    if customer_count * CUSTOMER_BYTES <= broadcast_limit(key_rows.sparkSession):
        return False
    return not any(
        audit.bad_ids
        for audit in audit_key_constraints(
            extract_key_values(key_rows, owned=["src_id"])
        ).collect()
    )


@dataclass(frozen=True)
class StarCounts:
    """Counts of rows per table, null or duplicate primary keys, and orphaned foreign keys."""

    rows: dict[str, int]
    bad_ids: int
    orphans: int


def create_star(warehouse: TableStore) -> None:
    """Create any missing star schema tables, leaving existing tables unchanged."""
    with warehouse.release() as release:
        release.create(STAR_SCHEMAS)


def register_star(warehouse: TableStore, database: str) -> None:
    """Register the three tables in a Spark catalog database, creating them if needed. Later loads keep them current."""
    with warehouse.release() as release:
        release.create(STAR_SCHEMAS)
        for name in STAR_SCHEMAS:
            release.show_in_catalog(name, database)


def seed_from_standing_tables(warehouse: TableStore, data_dir: str) -> None:
    """Seed any missing tables with shallow copies of the existing warehouse tables in `data_dir`.

    Data files are immutable, so the copies can share them. Missing columns read as null.
    """
    missing_tables = set(STAR_SCHEMAS) - set(warehouse.snapshot().table_names)
    if missing_tables:
        with warehouse.release() as release:
            release.create(STAR_SCHEMAS)
            for name in missing_tables:
                release.attach(name, table_path(data_dir, STANDING_TABLES[name]))
                record_incomplete_columns(
                    release,
                    name,
                    read_table(warehouse.spark, data_dir, STANDING_TABLES[name]),
                )


def record_incomplete_columns(
    release: Release, table: str, standing: DataFrame, known: Collection[str] = ()
) -> list[str]:
    """Record the `known` incomplete columns of `table` plus those missing from `standing`, and return the latter."""
    missing_columns = release.read(table).drop(*standing.columns).columns
    release.notes.setdefault(STANDING_GAPS, {})[table] = [*known, *missing_columns]
    return missing_columns


def append_standing(
    release: Release, table: str, standing: DataFrame, known: Collection[str] = ()
) -> None:
    """Append rows, filling any missing columns with null and recording them via `record_incomplete_columns`."""
    release.append(
        table,
        standing.withColumns(
            dict.fromkeys(
                record_incomplete_columns(release, table, standing, known), F.lit(None)
            )
        ),
    )


def compute_load_stats(enriched: DataFrame, optional: Collection[str]) -> DataFrame:
    """Compute the first src_id, `row_count` and `incomplete` row count per batch, region and src_id block.

    Regions, batches and fact ids are all derived from this small table, so they share one scan.
    """
    groups = enriched.groupBy(
        "batch_ts", "region", get_block_id("src_id").alias("block")
    )
    load_columns = {
        "src_id",
        "batch_ts",
        *CUSTOMER_KEY,
        "region",
        "charges",
        "charges_bucket",
        "risk_score",
        "job_version",
    }
    incomplete_count = F.count_if(
        F.expr(
            " OR ".join(
                f"{name} IS NULL" for name in sorted(load_columns - set(optional))
            )
        )
    )
    return materialize(
        groups.agg(
            F.min("src_id").alias("src_id"),
            F.count("*").alias("row_count"),
            incomplete_count.alias("incomplete"),
        )
    )


def validate_batches(load_stats: DataFrame) -> list[str]:
    """Return the batch timestamps as sorted strings for the release metadata. Raises if a required value is null."""
    incomplete_counts = dict(
        collect_small(load_stats.groupBy("batch_ts").sum("incomplete"), "batches")
    )
    if any(incomplete_counts.values()):
        raise ConstraintError(
            f"{sum(incomplete_counts.values())} rows lack a required value, so nothing was published"
        )
    return sorted(map(str, incomplete_counts))


def claim_facts(
    enriched: DataFrame,
    arrival: RowNumbering,
    customers: DataFrame,
    regions: DataFrame,
    tallies: Mapping[str, DataFrame],
    run_time: datetime,
    after: int = 0,
    customer_ids: DataFrame | None = None,
) -> DataFrame:
    """Build one fact per enriched row, with claim ids above `after`. Unmatched foreign keys are null.

    Each join replaces a wide natural key with an id, so the shuffle that assigns claim ids has the narrowest rows.
    `tallies` holds the `row_count` per key for each dimension, which identifies hot keys without an extra scan.
    `customer_ids`, from `CustomerMapping.ids_by_row`, is joined in that last shuffle, avoiding one on the customer key.
    """
    facts = enriched.withColumnRenamed("region", "region_name")
    lookups = [(REGION_DIMENSION, regions)]
    if customer_ids is None:
        lookups.append((CUSTOMER_DIMENSION, customers))
    for dimension, dimension_df in lookups:
        ids = dimension_df.select(*dimension.key, dimension.id_column)
        key_counts = tallies[dimension.table].withColumnRenamed("region", "region_name")
        facts = join_dimension(
            facts,
            ids,
            dimension.key,
            null_safe=True,
            keys_like=key_counts,
            salt_by=["src_id"],
            weight="row_count",
        )
    return arrival.apply(facts, "claim_id", after, customer_ids).withColumn(
        "loaded_at", timestamp_literal(run_time)
    )


@scratch_scope()
def replace_star(
    release: Release,
    enriched: DataFrame,
    run_time: datetime,
    optional: Collection[str] = OPTIONAL_COLUMNS,
) -> StarCounts:
    """Overwrite both dimensions and then the fact table in `release`. Raises if an integrity check fails."""
    release.create(STAR_SCHEMAS)
    customer_map, load_stats = run_in_parallel(
        release.spark,
        lambda: CustomerMapping.of(enriched),
        lambda: compute_load_stats(enriched, optional),
    )
    (customers, new_members), (regions, _), numbering, batches = run_in_parallel(
        release.spark,
        lambda: CUSTOMER_DIMENSION.replace(release, customer_map.members),
        lambda: REGION_DIMENSION.replace(release, REGION_DIMENSION.members(load_stats)),
        lambda: RowNumbering.of(load_stats, "src_id", weight="row_count"),
        lambda: validate_batches(load_stats),
    )
    release.notes |= {SEEN_BATCHES: batches, LOADED_BATCHES: [], STANDING_GAPS: {}}
    key_counts = {CUSTOMERS: customer_map.members, REGIONS: load_stats}
    facts = claim_facts(
        enriched,
        numbering,
        customers,
        regions,
        key_counts,
        run_time,
        0,
        customer_map.ids_by_row(new_members),
    )
    tables = {
        CUSTOMERS: customers,
        REGIONS: regions,
        FACTS: release.replace(FACTS, facts),
    }
    return validate_star_integrity(tables, numbering.row_count)


def validate_star_integrity(
    tables: Mapping[str, DataFrame], expected_fact_count: int
) -> StarCounts:
    """Return the table counts, raising on an unexpected fact count, null or duplicate ids, or orphaned facts."""
    counts = _count(tables)
    if counts.bad_ids or counts.orphans or counts.rows[FACTS] != expected_fact_count:
        raise ConstraintError(
            f"the load of {expected_fact_count} rows was not published: {counts}"
        )
    return counts


def count_star(tables: Snapshot) -> StarCounts:
    """Count the stored rows and check the three primary keys and two foreign keys in a single query."""
    return _count({name: tables.read(name) for name in STAR_SCHEMAS})


def _count(tables: Mapping[str, DataFrame]) -> StarCounts:
    audits = audit_key_constraints(
        *(
            extract_key_values(tables[table], owned=[key])
            for key, table in FOREIGN_KEYS.items()
        ),
        extract_key_values(
            tables[FACTS], owned=[PRIMARY_KEYS[FACTS]], used=list(FOREIGN_KEYS)
        ),
    ).collect()
    row_counts = {audit.key: audit.row_count for audit in audits}
    return StarCounts(
        rows={table: row_counts.get(key, 0) for table, key in PRIMARY_KEYS.items()},
        bad_ids=sum(audit.bad_ids for audit in audits),
        orphans=sum(audit.orphan_ids for audit in audits),
    )


def join_facts_to_dimensions(tables: Snapshot) -> DataFrame:
    """Return every stored fact joined to its customer and region attributes."""
    facts = tables.read(FACTS)
    with_customers = join_dimension(
        facts, tables.read(CUSTOMERS), ["customer_id"], salt_by=["claim_id"]
    )
    return join_dimension(
        with_customers,
        tables.read(REGIONS),
        ["region_id"],
        keys_like=facts,
        salt_by=["claim_id"],
    )
