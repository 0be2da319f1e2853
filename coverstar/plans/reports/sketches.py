"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.operators.enrichment import CUSTOMER_KEY, validate_and_clean
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

CUSTOMER_SKETCHES = "customer_sketches"

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILE_POINTS = (1, 5, 25, 50, 75, 95, 99)
# The rank error of an estimated quantile is about the group's row count divided by this value.
QUANTILE_ACCURACY = 4000


def customer_sketches(rows: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of customers for each batch and region."""
    sketch = F.hll_sketch_agg(F.xxhash64(*CUSTOMER_KEY), SKETCH_PRECISION)
    return rows.groupBy("batch_ts", "region").agg(
        F.count("*").alias("row_count"), sketch.alias("customers")
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by merging sketches over a batch and region cube. A null key marks a total."""
    return sketches.cube("batch_ts", "region").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store one sketch per batch and region so that distinct customers can later be estimated at any level.

    Returns estimates per batch and region, per batch, per region and overall. A null key marks a total.
    """
    sketches = customer_sketches(
        validate_and_clean(read_table(spark, data_dir, "raw_rows"))
    )
    with TableStore.for_output(spark, store_dir).release() as release:
        return estimate_customers(release.replace(CUSTOMER_SKETCHES, sketches))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge quantiles in a single scan, for comparison with the premium tier boundaries.

    Returns one row per region and percentile. A null region marks the result across all regions.
    """
    quantiles = F.percentile_approx(
        "charges",
        [percentile / 100 for percentile in QUANTILE_POINTS],
        QUANTILE_ACCURACY,
    )
    region_quantiles = (
        validate_and_clean(read_table(spark, data_dir, "raw_rows"))
        .rollup("region")
        .agg(F.count("*").alias("row_count"), quantiles.alias("charges_estimate"))
        .withColumn("percent_point", F.lit(list(QUANTILE_POINTS)))
    )
    exploded = region_quantiles.select(
        "region",
        "row_count",
        F.inline(F.arrays_zip("percent_point", "charges_estimate")),
    )
    return exploded.select("region", "percent_point", "row_count", "charges_estimate")
