"""Publish the star schema as catalog tables and profile them after a refresh, an append and a second refresh."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.dates import utc_now
from coverstar.operators.combine import union_by_name
from coverstar.operators.validation import is_loadable
from coverstar.plans.daily.load import enrich_as_of, load, get_latest_enriched_batch
from coverstar.plans.warehouse.incremental import extend_star
from coverstar.plans.warehouse.star import STAR_SCHEMAS, register_star
from coverstar.scratch import scratch_scope
from coverstar.small import create_small_df
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

# Lineage columns are needed by loads but not by reports.
LINEAGE_COLUMNS = ("src_id",)

_RESULT_SCHEMA = """load_no int, table_name string, column_name string, column_no int, data_type string,
    row_count bigint, distinct_count bigint"""


def describe_star(spark: SparkSession, database: str) -> DataFrame:
    """Return the type, row count and distinct count of each reporting column, read through the catalog."""
    return union_by_name(
        spark.table(f"`{database}`.{table}").agg(
            F.lit(table).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.lit(column.dataType).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_distinct(column.name).alias("distinct_count"),
        )
        for table in STAR_SCHEMAS
        for column_no, column in enumerate(
            spark.catalog.listColumns(f"`{database}`.{table}"), start=1
        )
        if column.name not in LINEAGE_COLUMNS
    )


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the star schema as catalog tables and show that they stay current after every load.

    Runs three loads: a full refresh from the latest batch, an append of all other loadable rows, and another
    full refresh from the latest batch. The default database name is derived from the warehouse path. Returns
    one row per load, table and column, describing the catalog after that load.
    """
    warehouse, run_time = (
        TableStore.for_output(spark, warehouse_dir),
        run_time or utc_now(),
    )
    database = (
        database
        or f"coverstar_{hashlib.sha256(str(warehouse.path).encode()).hexdigest()[:12]}"
    )
    register_star(warehouse, database)

    def refresh() -> None:
        load(get_latest_enriched_batch(spark, data_dir, run_time), warehouse, run_time)

    def append_remaining_rows() -> None:
        enriched = enrich_as_of(
            read_table(spark, data_dir, "raw_rows").filter(is_loadable()), run_time
        )
        with warehouse.release() as release:
            extend_star(release, enriched, run_time, optional=())

    column_stats = []
    for load_no, step in enumerate((refresh, append_remaining_rows, refresh), start=1):
        with scratch_scope():
            step()
        column_stats += (
            row.asDict() | {"load_no": load_no}
            for row in describe_star(spark, database).collect()
        )
    return create_small_df(spark, column_stats, _RESULT_SCHEMA)
