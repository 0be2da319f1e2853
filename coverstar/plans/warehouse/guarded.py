"""Atomic batch loads validated against an externally maintained region dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import coalesce_zero, total
from coverstar.functions.text import clean_text
from coverstar.operators.enrichment import enrich
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.validation import is_valid
from coverstar.plans.warehouse.star import REGION_DIMENSION
from coverstar.scratch import scratch_scope
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

GUARDED_FACTS = "guarded_facts"
BATCH_OUTCOMES = "batch_outcomes"

_SCHEMAS = {
    GUARDED_FACTS: """src_id bigint, batch_ts timestamp_ntz, region_id bigint, charges double,
        charges_bucket string, risk_score double, job_version string""",
    BATCH_OUTCOMES: "batch_ts timestamp_ntz, valid_rows bigint, unresolved_rows bigint, outcome string",
}


def batch_outcomes(raw_rows: DataFrame, region_ids: DataFrame) -> DataFrame:
    """Return each batch's valid row count, how many of those rows have no region id, and its publish outcome."""
    region_counts = raw_rows.groupBy(
        "batch_ts", clean_text("region").alias("region_name")
    ).agg(F.count_if(is_valid()).alias("rows"))
    batch_counts = (
        region_counts.join(region_ids, "region_name", "left")
        .groupBy("batch_ts")
        .agg(
            total("rows").alias("valid_rows"),
            total("rows", where=F.isnull("region_id")).alias("unresolved_rows"),
        )
    )
    return batch_counts.withColumn(
        "outcome",
        F.when(F.col("unresolved_rows") > 0, "aborted").otherwise("published"),
    )


@scratch_scope()
def load_guarded(
    raw_rows: DataFrame, regions: DataFrame, warehouse: TableStore
) -> None:
    """Append the facts of every batch whose regions all resolve, and record each batch's outcome.

    All batches are validated in one pass and written in a second. Published batches are skipped,
    while aborted batches are retried on each run, for example after a missing region is added.
    """
    region_ids = with_size_stats(REGION_DIMENSION.ids(regions))
    is_published = F.col("outcome") == "published"
    with warehouse.release() as release:
        release.create(_SCHEMAS)
        previous_outcomes = release.read(BATCH_OUTCOMES)
        loaded_batches = previous_outcomes.filter(is_published).select("batch_ts")
        new_outcomes = batch_outcomes(
            join_dimension(raw_rows, loaded_batches, ["batch_ts"], "left_anti"),
            region_ids,
        )
        outcomes = release.replace(
            BATCH_OUTCOMES,
            previous_outcomes.join(new_outcomes, "batch_ts", "left_anti").unionByName(
                new_outcomes
            ),
        )
        batches_to_load = (
            outcomes.filter(is_published)
            .select("batch_ts")
            .join(loaded_batches, "batch_ts", "left_anti")
        )
        rows = enrich(
            join_dimension(raw_rows, batches_to_load, ["batch_ts"], "left_semi")
        )
        release.append(
            GUARDED_FACTS,
            join_dimension(
                rows.withColumnRenamed("region", "region_name"),
                region_ids,
                ["region_name"],
            ),
        )


def guarded_fact_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a batch only if all its regions exist in the source warehouse's dimension, preventing partial loads.

    Returns one row per batch with its valid and unresolved row counts, its outcome (published or aborted)
    and the number of facts stored.
    """
    warehouse = TableStore.for_output(spark, warehouse_dir)
    load_guarded(
        read_table(spark, data_dir, "raw_rows"),
        read_table(spark, data_dir, "wh_regions"),
        warehouse,
    )
    snapshot = warehouse.snapshot()
    stored_counts = (
        snapshot.read(GUARDED_FACTS)
        .groupBy("batch_ts")
        .agg(F.count("*").alias("stored_rows"))
    )
    outcomes = snapshot.read(BATCH_OUTCOMES).join(stored_counts, "batch_ts", "left")
    return outcomes.withColumn("stored_rows", coalesce_zero("stored_rows"))
