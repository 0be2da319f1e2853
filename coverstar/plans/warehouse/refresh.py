"""Full refresh of the star schema, or of a single dimension, from all batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import ConstraintError
from coverstar.functions.dates import utc_now
from coverstar.operators.combine import union_by_name
from coverstar.operators.enrichment import validate_and_clean, enrich
from coverstar.operators.validation import is_loadable
from coverstar.plans.warehouse import star
from coverstar.scratch import materialize, scratch_scope
from coverstar.sources.store import Snapshot, TableStore
from coverstar.sources.tables import read_table


@scratch_scope()
def refresh_dimension(
    dimension: star.Dimension, raw_rows: DataFrame, warehouse: TableStore
) -> DataFrame:
    """Rebuild one dimension from the valid rows and return it.

    Surrogate keys are reassigned, so this raises if the warehouse has facts that depend on the old keys.
    """
    with warehouse.release() as release:
        release.create(star.STAR_SCHEMAS)
        if release.folders(star.FACTS) and not release.read(star.FACTS).isEmpty():
            raise ConstraintError(
                f"facts refer to {dimension.table} in {warehouse.path}; refresh the whole star"
            )
        dimension_df, _ = dimension.replace(
            release, materialize(dimension.members(validate_and_clean(raw_rows)))
        )
        return dimension_df


def refresh_star(
    raw_rows: DataFrame, warehouse: TableStore, run_time: datetime
) -> None:
    """Rebuild all three tables from the valid rows. Later appends skip the batches loaded here."""
    with warehouse.release() as release:
        star.replace_star(release, enrich(raw_rows), run_time)
        release.notes[star.LOADED_BATCHES] = release.notes[star.SEEN_BATCHES]


def compute_table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return table_name, row_count and max_id for each table in the star schema."""
    return union_by_name(
        snapshot.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", f"max({key}) AS max_id"
        )
        for name, key in star.PRIMARY_KEYS.items()
    )


def build_dim_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild dim_customers from all batches, assigning surrogate keys in first-seen order.

    Returns one row per customer, with age group, BMI category and first batch timestamp.
    """
    warehouse = TableStore.for_output(spark, warehouse_dir)
    return refresh_dimension(
        star.CUSTOMER_DIMENSION, read_table(spark, data_dir, "raw_rows"), warehouse
    )


def build_dim_regions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild dim_regions from all batches, assigning surrogate keys in first-seen order.

    Returns one row per cleaned name. Misspelled and blank names are treated as ordinary regions.
    """
    warehouse = TableStore.for_output(spark, warehouse_dir)
    return refresh_dimension(
        star.REGION_DIMENSION, read_table(spark, data_dir, "raw_rows"), warehouse
    )


def build_fact_claims(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild fact_claims and its dimensions, with one fact per valid row across all batches.

    Rows missing sex or children are included. Nothing is replaced if a foreign key is unresolved or a row
    is dropped or duplicated. Returns the stored facts.
    """
    warehouse = TableStore.for_output(spark, warehouse_dir)
    refresh_star(
        read_table(spark, data_dir, "raw_rows"), warehouse, run_time or utc_now()
    )
    facts = warehouse.read(star.FACTS)
    return facts.select("claim_id", "src_id", *facts.drop("claim_id", "src_id").columns)


def full_refresh_rerun(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh a populated warehouse twice to show that a full refresh is idempotent and leaves no stale rows.

    An empty warehouse is seeded from the existing warehouse tables, and rows missing sex or children are
    excluded. Returns each table's row count and maximum id initially (refresh_no 0) and after each refresh.
    """
    raw_rows = read_table(spark, data_dir, "raw_rows").filter(is_loadable())
    warehouse = TableStore.for_output(spark, warehouse_dir)
    star.seed_from_standing_tables(warehouse, data_dir)
    snapshots = [warehouse.snapshot()]
    for _ in range(2):
        refresh_star(raw_rows, warehouse, run_time or utc_now())
        snapshots.append(warehouse.snapshot())
    return union_by_name(
        compute_table_sizes(snapshot).select(F.lit(index).alias("refresh_no"), "*")
        for index, snapshot in enumerate(snapshots)
    )
