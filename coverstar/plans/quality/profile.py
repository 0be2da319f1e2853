"""Column profiling of raw data before validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from coverstar.functions.numbers import is_finite, ratio, total
from coverstar.operators.combine import union_by_name
from coverstar.operators.copies import COPIES_COLUMN, deduplicate_with_counts
from coverstar.small import create_small_df
from coverstar.sources.csv_lines import EXTRACT_COLUMNS, NUMBER_COLUMNS
from coverstar.sources.tables import read_table

FREQUENT_VALUE_SHARE = 0.01


def profile(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, derived from value counts computed in a single scan.

    Values with the same frequency have equal weight, so Spark's numerically stable variance applies within
    each frequency group. The groups (at most sqrt(2n) for n rows) are then pooled.
    """
    unpivoted = df.select(F.inline(F.array(*map(_cell, df.schema))))
    finite_value = F.when(is_finite("number"), F.col("number"))
    frequency_groups = (
        deduplicate_with_counts(unpivoted)
        .groupBy("column_name", COPIES_COLUMN)
        .agg(
            (
                F.count_if(F.isnull("number") & F.isnull("text")) * F.col(COPIES_COLUMN)
            ).alias("nulls"),
            ((F.count("number") - F.count(finite_value)) * F.col(COPIES_COLUMN)).alias(
                "non_finite"
            ),
            (F.count(finite_value) + F.count("text")).alias("values"),
            (F.count(finite_value) * F.col(COPIES_COLUMN)).alias("numbers"),
            *(
                agg_func(finite_value).alias(agg_func.__name__)
                for agg_func in (F.min, F.max, F.avg, F.var_pop)
            ),
            F.max(F.length("text")).alias("length"),
        )
    )
    finite_count = F.col("numbers")
    mean = ratio(F.sum(finite_count * F.col("avg")), F.sum(finite_count))
    between_group_sum_sq = F.aggregate(
        F.collect_list(F.when(finite_count > 0, F.struct(finite_count, "avg"))),
        F.lit(0.0),
        lambda acc, group: acc + group["numbers"] * (group["avg"] - mean) ** 2,
    )
    variance = ratio(
        F.sum(finite_count * F.col("var_pop")) + between_group_sum_sq,
        F.sum(finite_count) - 1,
    )
    column_names = create_small_df(
        df.sparkSession,
        ({"column_name": name} for name in df.columns),
        "column_name string",
    )
    return (
        union_by_name([frequency_groups, column_names])
        .groupBy("column_name")
        .agg(
            total("nulls").alias("null_count"),
            total("non_finite").alias("non_finite_count"),
            total("values").alias("distinct_count"),
            F.min("min").alias("min_value"),
            F.max("max").alias("max_value"),
            mean.alias("mean_value"),
            F.sqrt(variance).alias("stddev_value"),
            F.max("length").alias("max_length"),
        )
    )


def _cell(column: StructField) -> Column:
    value = F.col(column.name)
    null_value = F.lit(None)
    number, text = (
        (value, null_value)
        if isinstance(column.dataType, NumericType)
        else (null_value, value)
    )
    name = F.lit(column.name).alias("column_name")
    return F.struct(
        name, number.cast("double").alias("number"), text.cast("string").alias("text")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven raw extract columns to assess data quality before validation.

    Returns one row per column with its null count and exact distinct count, plus the range, mean and
    standard deviation for numeric columns or the maximum length for string columns.
    """
    return profile(read_table(spark, data_dir, "raw_rows").select(*EXTRACT_COLUMNS))


def find_frequent_values(
    df: DataFrame, min_share: float = FREQUENT_VALUE_SHARE
) -> DataFrame:
    """Find finite values that make up at least `min_share` of a numeric column, using one sketch per column.

    The sketch's error is less than a quarter of `min_share`, and the threshold is lowered by that amount.
    As a result, no value at or above `min_share` is missed, and none below half of it is reported.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    # Adding zero normalizes -0.0 to 0.0.
    finite_values = df.select(
        *(F.when(is_finite(name), F.col(name) + 0.0).alias(name) for name in df.columns)
    )
    sketches = (
        F.expr(f"approx_top_k(`{name}`, {top_k}, {max_items_tracked})").alias(name)
        for name in df.columns
    )
    return (
        finite_values.agg(F.count("*").alias("row_count"), *sketches)
        .unpivot("row_count", df.columns, "column_name", "top")
        .select("row_count", "column_name", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("row_count"))
        )
        .select(
            "column_name",
            F.col("item").alias("frequent_value"),
            F.col("count").alias("count_estimate"),
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect frequent numeric values that may be form defaults or placeholders.

    Returns one row per column and value that occurs in roughly 1% or more of the raw rows.
    """
    return find_frequent_values(
        read_table(spark, data_dir, "raw_rows").select(*NUMBER_COLUMNS)
    )
