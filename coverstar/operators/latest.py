"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def deduplicate_consistent_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row for each non-null key whose rows are all identical. Null equals null, and NaN equals NaN."""
    value_cols = [name for name in df.columns if name != key]
    distinct_rows = df.filter(F.col(key).isNotNull()).distinct()
    aggregated = distinct_rows.groupBy(key).agg(
        F.count("*").alias("_variants"),
        *(F.max(name).alias(name) for name in value_cols),
    )
    return aggregated.filter(F.col("_variants") == 1).drop("_variants")
