"""The load job."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.functions.dates import timestamp_literal, format_timestamp, utc_now
from coverstar.operators.enrichment import enrich
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.validation import is_loadable
from coverstar.plans.warehouse.star import (
    StarCounts,
    join_facts_to_dimensions,
    register_star,
    replace_star,
)
from coverstar.scratch import scratch_scope
from coverstar.session import run_in_parallel
from coverstar.sources.processed_folder import ENRICHED_SCHEMA, ProcessedFolder
from coverstar.sources.store import TableStore
from coverstar.sources.tables import has_table, read_table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "incomplete_rows"


def load(enriched: DataFrame, warehouse: TableStore, run_time: datetime) -> StarCounts:
    """Fully refresh the warehouse's star schema from the `enriched` rows.

    Rows with a null sex or children value go to `QUARANTINE_TABLE` instead. All tables are committed
    atomically, and only if the new star schema passes its key checks.
    """
    # Few rows are incomplete; without the rebalance hint, every scan task would write a tiny file.
    incomplete = enriched.filter(~is_loadable()).hint("rebalance")
    with warehouse.release() as release:
        release.create({QUARANTINE_TABLE: ENRICHED_SCHEMA})
        counts, _ = run_in_parallel(
            warehouse.spark,
            lambda: replace_star(
                release, enriched.filter(is_loadable()), run_time, optional=()
            ),
            lambda: release.replace(QUARANTINE_TABLE, incomplete),
        )
    log.info("loaded %s: %s", warehouse.path, counts)
    return counts


def get_latest_typed_batch(listing: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Return the rows of all data files in the directory containing the listing's latest Parquet file."""
    directory = F.regexp_extract("object_key", r"(?s)\A(.*/)", 1)
    parquet_files = listing.filter(F.col("object_key").endswith(".parquet")).withColumn(
        "folder", directory
    )
    directory_stats = parquet_files.groupBy("folder").agg(
        F.max(F.struct("last_modified", "file_id")).alias("newest"),
        F.min("file_id").alias("first_id"),
        F.max("file_id").alias("last_id"),
        F.count("*").alias("files"),
    )
    batch = directory_stats.orderBy(F.desc("newest")).first()
    if batch is None:
        raise SourceError("there is no Parquet batch")
    # Unlike the join, the range filter is pushed down to the scan. If the ids are contiguous, no join is needed.
    in_range = raw_rows.filter(F.col("file_id").between(batch.first_id, batch.last_id))
    if batch.files == batch.last_id - batch.first_id + 1:
        return in_range
    file_ids = with_size_stats(
        parquet_files.filter(F.col("folder") == batch.folder).select("file_id")
    )
    return join_dimension(in_range, file_ids, ["file_id"], "left_semi")


def get_latest_enriched_batch(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    """Return a processed directory's latest batch, or a data directory's latest batch enriched as of `run_time`."""
    if not has_table(spark, source, "landed_files"):
        return ProcessedFolder(spark, source).read_newest()
    batch = get_latest_typed_batch(
        read_table(spark, source, "landed_files"), read_table(spark, source, "raw_rows")
    )
    return enrich_as_of(batch, run_time)


def enrich_as_of(raw_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Enrich typed rows with `run_time` as ingestion time. Preserves batch_ts, which identifies them in later loads."""
    ingestion_ts = timestamp_literal(run_time)
    return enrich(raw_rows).withColumns(
        {
            "ingestion_ts": ingestion_ts,
            "ingestion_timestamp": format_timestamp(ingestion_ts),
        }
    )


def load_warehouse(
    spark: SparkSession,
    source: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the fact table and both dimensions with a validated star schema built from the latest Parquet batch.

    `source` is the transform job's processed directory, or a data directory with typed batches. Once a
    `database` has been given, the three tables are registered there in the Spark catalog after this and
    every later load. Returns all stored facts joined to their customer and region dimensions.
    """
    warehouse = TableStore.for_output(spark, warehouse_dir)
    run_time = run_time or utc_now()
    if database:
        register_star(warehouse, database)
    with scratch_scope():
        load(get_latest_enriched_batch(spark, source, run_time), warehouse, run_time)
    return join_facts_to_dimensions(warehouse.snapshot()).drop("src_id")
