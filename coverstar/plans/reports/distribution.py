"""Exact distribution statistics for charges: percentiles, outliers and concentration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.numbers import is_positive
from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES, smokes
from coverstar.operators.enrichment import validate_and_clean
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.order_statistics import exact_percentiles, values_at_ranks
from coverstar.operators.ordered import RangeSlices, row_number, running_sum
from coverstar.plans.warehouse.star import Star
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table

PERCENTILES = (25, 50, 75, 90, 99)
# A charge is an outlier if it lies more than this many interquartile ranges outside the quartiles.
OUTLIER_FENCE = 3.0


def charges_percentiles(
    spark: SparkSession, data_dir: str, points: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact medians and tail percentiles of charges, which are more robust to outliers than the mean.

    Returns one row per region and smoker status, with one column per percentile in `points`.
    """
    valid_rows = validate_and_clean(read_table(spark, data_dir, "raw_rows")).withColumn(
        "is_smoker", smokes()
    )
    return exact_percentiles(valid_rows, ["region", "is_smoker"], "charges", points)


def find_outliers(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    fence: float = OUTLIER_FENCE,
) -> DataFrame:
    """Return rows more than `fence` IQRs outside their group's quartiles, with `q1`, `q3` and `side` (high or low)."""
    ranks = {"q1": "ceil(row_count / 4)", "q3": "ceil(row_count * 3 / 4)"}
    quartiles = values_at_ranks(df, group_columns, value_column, ranks).drop(
        "row_count"
    )
    value = F.col(value_column)
    q1 = F.col("q1")
    q3 = F.col("q3")
    side = case_when(
        [
            (value > q3 + fence * (q3 - q1), "high"),
            (value < q1 - fence * (q3 - q1), "low"),
        ]
    )
    return (
        join_dimension(df, with_size_stats(quartiles), group_columns, null_safe=True)
        .withColumn("side", side)
        .dropna(subset="side")
    )


def charge_outliers(
    spark: SparkSession, data_dir: str, fence: float = OUTLIER_FENCE
) -> DataFrame:
    """Find valid rows whose charges are outliers for their age group, BMI category and smoker status.

    Returns one row per outlier with its group's exact quartiles and whether it is high or low.
    """
    valid_rows = validate_and_clean(read_table(spark, data_dir, "raw_rows")).select(
        "src_id",
        "charges",
        AGE_GROUPS.label(),
        BMI_CATEGORIES.label(),
        smokes().alias("is_smoker"),
    )
    group_columns = (AGE_GROUPS.name, BMI_CATEGORIES.name, "is_smoker")
    return find_outliers(valid_rows, group_columns, "charges", fence).drop(
        *group_columns
    )


def rank_customers(facts: DataFrame) -> DataFrame:
    """Rank customers by total charges in descending order, with the cumulative share of all charges."""
    valid_facts = facts.filter(F.isnotnull("customer_id") & is_positive("charges"))
    # Materialize the totals because floating-point sums can differ in the last digit between evaluations.
    totals = materialize(
        valid_facts.groupBy("customer_id").agg(
            F.count("*").alias("fact_count"), F.sum("charges").alias("total_charges")
        )
    )
    with_sort_key = totals.withColumn("largest_first", -F.col("total_charges"))
    slices = RangeSlices.of(with_sort_key, ["largest_first", "customer_id"])
    ranked = slices.window(
        with_sort_key, place=row_number(), so_far=running_sum("total_charges")
    )
    share = F.least(
        F.col("so_far") / totals.agg(F.sum("total_charges")).scalar(), F.lit(1.0)
    )
    running_share = F.when(F.col("place") == slices.row_count, 1.0).otherwise(share)
    return ranked.select(*totals.columns, "place", running_share.alias("running_share"))


def customer_charge_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the warehouse's customers by total charges to measure customer concentration.

    Returns one row per customer ID with its rank (`place`) and the cumulative share of all charges.
    """
    return rank_customers(Star.open(spark, data_dir).facts)
