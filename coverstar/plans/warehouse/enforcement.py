"""Row-level enforcement of not-null, foreign key and unique constraints, with a quarantine for rejected rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.numbers import is_missing
from coverstar.operators.combine import union_by_name
from coverstar.operators.copies import (
    COPIES_COLUMN,
    expand_duplicates,
    deduplicate_with_counts,
)
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.ordered import split_into_ranges
from coverstar.plans.warehouse.integrity import UNIQUE_COLUMNS
from coverstar.plans.warehouse.star import (
    CUSTOMERS,
    FACTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REGIONS,
    STANDING_TABLES,
    STAR_SCHEMAS,
    append_standing,
)
from coverstar.scratch import materialize, scratch_scope
from coverstar.session import run_in_parallel
from coverstar.sources.store import Release, Snapshot, TableStore
from coverstar.sources.tables import SCHEMAS, read_table

# Quarantine table for each warehouse table, holding the full rejected rows and their `outcome`.
REJECT_TABLES = {table: f"refused_{table}" for table in STANDING_TABLES}

_FINISHED_LOADS = "finished_loads"


def load_with_constraints(release: Release, table: str, rows: DataFrame) -> None:
    """Append the rows that satisfy the table's constraints, both within the load and against existing rows.

    Rejected rows are quarantined. For duplicate keys, the first row is kept, ordered by timestamp and then
    by the remaining columns from left to right. Loads are identified by checksum, so retries are idempotent.
    """
    release.create(STAR_SCHEMAS)
    release.create(
        {
            REJECT_TABLES[name]: f"{SCHEMAS[source]}, outcome string"
            for name, source in STANDING_TABLES.items()
        }
    )
    loaded_checksums = release.notes.setdefault(f"{_FINISHED_LOADS}.{table}", [])
    checksum = _checksum(rows)
    if checksum in loaded_checksums:
        return
    validated = materialize(_with_row_validation(rows, table, release))
    valid_rows, rejected_dfs = validated.filter(F.isnull("outcome")).drop("outcome"), [
        validated.dropna(subset="outcome")
    ]
    for keys, outcome in (
        (PRIMARY_KEYS, "repeated_key"),
        (UNIQUE_COLUMNS, "repeated_name"),
    ):
        if table in keys:
            valid_rows, duplicates = _split_duplicates(
                valid_rows, release.read(table), keys[table]
            )
            rejected_dfs.append(duplicates.withColumn("outcome", F.lit(outcome)))
    run_in_parallel(
        release.spark,
        lambda: append_standing(release, table, valid_rows),
        lambda: release.append(REJECT_TABLES[table], union_by_name(rejected_dfs)),
    )
    loaded_checksums.append(checksum)


def enforce_warehouse_constraints(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fact_loads: int = 3,
) -> DataFrame:
    """Migrate the source warehouse into tables with enforced constraints, recording every rejected row.

    Dimensions are loaded first, then facts in several loads split by time range. Each load is atomic.
    Returns one row per source row with its outcome: loaded, or the first that applies of null_value,
    no_customer, no_region, repeated_key and repeated_name.
    """
    warehouse = TableStore.for_output(spark, warehouse_dir)
    source_tables = {
        table: read_table(spark, data_dir, source)
        for table, source in STANDING_TABLES.items()
    }
    dimensions = {table: source_tables[table] for table in (CUSTOMERS, REGIONS)}
    for load in (
        dimensions,
        *(
            {FACTS: facts}
            for facts in split_into_ranges(
                source_tables[FACTS], "loaded_at", fact_loads
            )
        ),
    ):
        with scratch_scope(), warehouse.release() as release:
            run_in_parallel(
                spark,
                *(
                    partial(load_with_constraints, release, *table_load)
                    for table_load in load.items()
                ),
            )

    snapshot = warehouse.snapshot()
    outcomes = union_by_name(
        union_by_name(
            [
                snapshot.read(table).withColumn("outcome", F.lit("loaded")),
                snapshot.read(REJECT_TABLES[table]),
            ]
        ).withColumns({"table_name": F.lit(table), "row_id": F.col(key)})
        for table, key in PRIMARY_KEYS.items()
    )
    return outcomes.select(
        "table_name", "row_id", "outcome", "bmi", "region_name", "charges"
    )


def _with_row_validation(rows: DataFrame, table: str, snapshot: Snapshot) -> DataFrame:
    """Add an `outcome` column with each row's first not-null or foreign key violation, or null if it has none."""
    null_checks = [
        is_missing(name) if dtype == "double" else F.isnull(name)
        for name, dtype in rows.dtypes
    ]
    violations = [(F.greatest(*null_checks), "null_value")]
    joined = rows
    for key, dimension in FOREIGN_KEYS.items() if table == FACTS else ():
        dimension_keys = snapshot.read(dimension).select(
            key, F.lit(True).alias(f"in_{dimension}")
        )
        joined = join_dimension(joined, dimension_keys, [key], keys_like=rows)
        violations.append(
            (F.isnull(f"in_{dimension}"), f"no_{key.removesuffix('_id')}")
        )
    return joined.select(*rows.columns, case_when(violations).alias("outcome"))


def _split_duplicates(
    rows: DataFrame, existing: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the first row per new key and the duplicates. Only rows with duplicate keys are compared in full."""
    min_key, max_key = (rows.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max))
    existing_in_range = existing.filter(F.col(key).between(min_key, max_key))
    all_keys = rows.select(key, F.lit(False).alias("is_taken")).union(
        existing_in_range.select(key, F.lit(True))
    )
    key_counts = all_keys.groupBy(key).agg(
        F.count("*").alias("claims"), F.bool_or("is_taken").alias("is_taken")
    )
    duplicate_keys = with_size_stats(key_counts.filter("claims > 1").drop("claims"))

    candidates = materialize(
        deduplicate_with_counts(join_dimension(rows, duplicate_keys, [key], "inner"))
    )
    sort_key = F.struct(
        *(
            name
            for name, _ in sorted(
                rows.dtypes, key=lambda column: column[1] != "timestamp_ntz"
            )
        )
    )
    first_rows = with_size_stats(
        candidates.filter("NOT is_taken")
        .groupBy(key)
        .agg(F.min(sort_key).alias("first"))
    )
    duplicate_count = F.col(COPIES_COLUMN) - sort_key.eqNullSafe(F.col("first")).cast(
        "int"
    )
    duplicates = expand_duplicates(
        join_dimension(candidates, first_rows, [key]).select(
            *rows.columns, duplicate_count.alias(COPIES_COLUMN)
        )
    )
    return (
        join_dimension(rows, duplicate_keys, [key], "left_anti").unionByName(
            first_rows.select("first.*")
        ),
        duplicates,
    )


def _checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of row hashes."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(28,0)"
    )
    return "{}:{}".format(*rows.agg(F.count("*"), F.sum(row_hash)).first())
