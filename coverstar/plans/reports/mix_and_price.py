"""Decompose changes in average charges into customer mix and price effects."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import total
from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES, smokes
from coverstar.operators.batches import list_batch_timestamps
from coverstar.operators.enrichment import validate_and_clean
from coverstar.operators.joins import join_dimension
from coverstar.scratch import materialize
from coverstar.small import create_small_df
from coverstar.sources.tables import read_table


def decompose_mix_and_price(raw_rows: DataFrame) -> DataFrame:
    """Decompose each region's change in mean charges into mix and price factors from one segment-level aggregation."""
    segment_keys = [
        "batch_ts",
        "region",
        AGE_GROUPS.label(),
        BMI_CATEGORIES.label(),
        smokes().alias("smokes"),
    ]
    grouped = validate_and_clean(raw_rows).groupBy(*segment_keys)
    segments = materialize(
        grouped.agg(F.count("*").alias("rows"), F.sum("charges").alias("charges"))
    )
    batch_pairs = [
        {"batch_ts": str(ts), "next_ts": str(next_ts)}
        for ts, next_ts in pairwise(list_batch_timestamps(segments))
    ]
    next_batches = create_small_df(
        segments.sparkSession, batch_pairs, "batch_ts string, next_ts string"
    )
    next_batches = next_batches.select(
        *(F.col(name).cast("timestamp_ntz") for name in next_batches.columns)
    )
    previous = join_dimension(segments, next_batches, ["batch_ts"], "inner").drop(
        "batch_ts"
    )
    previous = previous.withColumnsRenamed(
        {"next_ts": "batch_ts", "rows": "rows_before", "charges": "charges_before"}
    )

    charges_at_previous_prices = F.coalesce(
        F.col("rows") * F.col("charges_before") / F.col("rows_before"), "charges"
    )
    region_stats = (
        segments.join(previous, segments.columns[: len(segment_keys)], "full")
        .groupBy("batch_ts", "region")
        .agg(
            (F.sum("charges_before") / F.sum("rows_before")).alias("avg_before"),
            (F.sum("charges") / F.sum("rows")).alias("avg_after"),
            (F.sum(charges_at_previous_prices) / F.sum("rows")).alias("expected"),
            total("rows", where=F.isnull("rows_before")).alias("unmatched_rows"),
        )
    )
    return region_stats.filter(
        "avg_before IS NOT NULL AND avg_after IS NOT NULL"
    ).selectExpr(
        "batch_ts",
        "region",
        "avg_before",
        "avg_after",
        "expected / avg_before AS mix_factor",
        "avg_after / expected AS price_factor",
        "unmatched_rows",
    )


def charge_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the batch-over-batch change in each region's average charges to customer mix and price.

    Customers are segmented by age group, BMI category and smoking status. Returns one row per batch and region
    also present in the previous batch. `mix_factor` is the change with prices held at their previous level,
    and `price_factor` is the remainder. `unmatched_rows` counts rows whose segment is absent from the previous
    batch; these are valued at their current price.
    """
    return decompose_mix_and_price(read_table(spark, data_dir, "raw_rows"))
