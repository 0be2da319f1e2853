"""Reports that evaluate rating factors and the risk score against charges."""

import itertools
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.columns import null_as_false
from coverstar.functions.numbers import ratio
from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES, risk_score, smokes
from coverstar.operators.enrichment import CUSTOMER_KEY, validate_and_clean
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.order_statistics import summarize_tiles
from coverstar.sources.tables import read_table

FACTORS = ("age", "bmi", "charges", "children", "smoker")


def smoker_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much more smokers pay than non-smokers of the same age group and BMI category.

    Returns one row per age group and BMI category, with both means, their ratio and the standard error
    of their difference. Rows where `smoker` is neither "yes" nor "no" are excluded.
    """
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows")).filter(
        F.col("smoker").isin("yes", "no")
    )
    smoker = F.when(smokes(), F.col("charges"))
    non_smoker = F.when(~smokes(), F.col("charges"))
    error_variance = ratio(F.var_samp(smoker), F.count(smoker)) + ratio(
        F.var_samp(non_smoker), F.count(non_smoker)
    )
    return rows.groupBy(AGE_GROUPS.label(), BMI_CATEGORIES.label()).agg(
        F.count(smoker).alias("smoker_count"),
        F.count(non_smoker).alias("other_count"),
        F.avg(smoker).alias("smoker_avg"),
        F.avg(non_smoker).alias("other_avg"),
        ratio(F.avg(smoker), F.avg(non_smoker)).alias("surcharge_ratio"),
        F.sqrt(error_variance).alias("std_error"),
    )


def find_top_risk_customers(rows: DataFrame, per_region: int) -> DataFrame:
    """Return the highest-risk customers per region from cleaned rows, breaking ties by lowest src_id.

    A first scan derives a threshold from each region's top distinct scores with minimal shuffle.
    Spark pushes both rank limits down to each task, which avoids a full sort of any region.
    """
    scored = rows.select("*", risk_score())
    score_window = Window.partitionBy("region").orderBy(F.desc("risk_score"))
    scores = (
        scored.select("region", "risk_score")
        .distinct()
        .withColumn("place", F.row_number().over(score_window))
    )
    thresholds = (
        scores.filter(F.col("place") <= per_region)
        .groupBy("region")
        .agg(F.min("risk_score").alias("bar"))
    )
    # With a bare comparison, Spark would infer a null check and compute every score twice.
    is_candidate = null_as_false(F.col("risk_score") >= F.col("bar"))
    customers = (
        join_dimension(
            scored, with_size_stats(thresholds), ["region"], salt_by=["src_id"]
        )
        .filter(is_candidate)
        .groupBy("region", "risk_score", *CUSTOMER_KEY)
        .agg(
            F.min("src_id").alias("first_src_id"),
            F.count("*").alias("row_count"),
            F.max("charges").alias("max_charges"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("risk_score"), "first_src_id")
    )
    ranked = customers.select(
        "region",
        rank.alias("place"),
        "first_src_id",
        "risk_score",
        "row_count",
        "max_charges",
    )
    return ranked.filter(F.col("place") <= per_region)


def top_risk_customers(
    spark: SparkSession, data_dir: str, per_region: int = 100
) -> DataFrame:
    """List the customers with the highest risk scores in each region to prioritize underwriting review.

    Returns one row per region and rank. Each customer is identified by their first src_id in the region,
    along with their row count and maximum charges in that region.
    """
    return find_top_risk_customers(
        validate_and_clean(read_table(spark, data_dir, "raw_rows")), per_region
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by risk score decile. For a predictive score, charges rise from the lowest decile to the highest.

    Returns one row per decile, with its score range, mean charges and lift over the overall mean.
    Ties are broken by src_id so that the deciles are equal in size.
    """
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows")).select(
        risk_score(), "src_id", "charges"
    )
    aggregates = (
        F.min("risk_score").alias("low"),
        F.max("risk_score").alias("high"),
        F.sum("charges").alias("sum"),
    )
    deciles = (
        summarize_tiles(rows, ["risk_score", "src_id"], 10, *aggregates)
        .groupBy(F.col("tile").alias("decile"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("low").alias("min_score"),
            F.max("high").alias("max_score"),
            F.sum("sum").alias("sum"),
        )
    )
    global_window = Window.partitionBy()
    decile_mean = ratio("sum", "row_count")
    overall_mean = ratio(
        F.sum("sum").over(global_window), F.sum("row_count").over(global_window)
    )
    return deciles.withColumns(
        {"avg_charges": decile_mean, "lift": ratio(decile_mean, overall_mean)}
    ).drop("sum")


def compute_correlations(rows: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Compute the Pearson correlation of each numeric column pair in one scan, using rows where both are non-null.

    Only the `optional` columns may contain nulls. Pairs of non-nullable columns share their aggregates.
    """
    pairs = (
        _correlation(*pair, optional)
        for pair in itertools.combinations(sorted(rows.columns), 2)
    )
    return rows.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _correlation(col_a: str, col_b: str, optional: Collection[str]) -> Column:
    a, b = (
        (
            F.when(F.isnotnull(other_name), F.col(name))
            if other_name in optional
            else F.col(name)
        )
        for name, other_name in ((col_a, col_b), (col_b, col_a))
    )
    # Compare min and max, since floating-point error can give a constant column a small nonzero variance.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = ratio(F.covar_pop(col_a, col_b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.struct(
        F.lit(col_a).alias("factor_a"),
        F.lit(col_b).alias("factor_b"),
        F.count(a).alias("pair_count"),
        F.when(both_vary, coefficient).alias("correlation"),
    )


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the rating factors with charges and with each other to identify informative factors.

    Returns one row per pair with its Pearson coefficient, which is null if either column is constant.
    """
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows")).withColumn(
        "smoker", smokes().cast("int")
    )
    return compute_correlations(rows.select(*FACTORS), optional=["children"])
