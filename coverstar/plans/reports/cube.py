"""OLAP cube of charges for reporting tools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.validation import is_valid
from coverstar.plans.warehouse.star import Star
from coverstar.scratch import scratch_scope
from coverstar.sources.store import TableStore

CUBE = "charges_cube"
CUBE_DIMENSIONS = ("region_name", AGE_GROUPS.name, BMI_CATEGORIES.name, "smoker")


def aggregate_charges_cube(
    facts: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate policy counts, exact customer counts and charges over `CUBE_DIMENSIONS`; null marks a subtotal.

    The cube expands its input 16x, so the input is pre-aggregated. Counts are additive for customers with
    one cell per region: each counts once per region, and only in their first region for cross-region
    totals. Only IDs shared by multiple customer profiles need a distinct count.
    """
    first_region = F.min("region_name").over(Window.partitionBy("customer_id"))
    cells = _aggregate_customer_cells(facts, customers, regions).withColumn(
        "is_first", F.col("region_name") == first_region
    )
    pre_aggregated = cells.groupBy(*CUBE_DIMENSIONS, "shared_id").agg(
        F.sum("policies").alias("policies"),
        F.sum("charges").alias("charges"),
        F.count_if(F.isnull("shared_id")).alias("in_region"),
        F.count_if(F.isnull("shared_id") & F.col("is_first")).alias("in_book"),
    )
    additive_count = F.when(
        F.grouping("region_name") == 0, F.sum("in_region")
    ).otherwise(F.sum("in_book"))
    return pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.sum("policies").alias("policy_count"),
        (additive_count + F.count_distinct("shared_id")).alias("customer_count"),
        F.sum("charges").alias("total_charges"),
        (F.sum("charges") / F.sum("policies")).alias("avg_charges"),
    )


def charges_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cube of warehouse charges by region, age group, BMI category and smoker status.

    Returns one row per dimension combination with its policy count, exact customer count, and total
    and average charges. A null dimension marks a subtotal over all of its values.
    """
    star = Star.open(spark, data_dir)
    with scratch_scope(), TableStore.for_output(
        spark, warehouse_dir
    ).release() as release:
        return release.replace(
            CUBE, aggregate_charges_cube(star.facts, star.customers, star.regions)
        )


def _aggregate_customer_cells(
    facts: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate policies and charges per customer and cell. Duplicate dimension rows become weights to avoid join fan-out."""
    fact_totals = (
        facts.filter(is_valid("charges"))
        .groupBy("customer_id", "region_id")
        .agg(F.count("*").alias("policies"), F.sum("charges").alias("charges"))
    )
    is_shared_id = F.count("*").over(Window.partitionBy("customer_id")) > 1
    profiles = (
        customers.filter(is_valid("age", "bmi", "smoker"))
        .groupBy("customer_id", AGE_GROUPS.label(), BMI_CATEGORIES.label(), "smoker")
        .agg(F.count("*").alias("customer_copies"))
        .withColumn("shared_id", F.when(is_shared_id, F.col("customer_id")))
    )
    region_lookup = (
        regions.dropna()
        .groupBy("region_id", "region_name")
        .agg(F.count("*").alias("region_copies"))
    )
    joined = join_dimension(
        fact_totals, with_size_stats(region_lookup), ["region_id"], "inner"
    ).join(profiles, "customer_id")
    weight = F.col("customer_copies") * F.col("region_copies")
    weighted_sums = (
        F.sum(F.col(name) * weight).alias(name) for name in ("policies", "charges")
    )
    return joined.groupBy("customer_id", "shared_id", *CUBE_DIMENSIONS).agg(
        *weighted_sums
    )
