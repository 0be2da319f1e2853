"""As-of (point-in-time) join of rows to the latest state on or before their date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverstar.operators.joins import join_dimension, with_size_stats


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    key: str,
    date_col: str,
    state_date_col: str,
    order_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's latest state on or before `date_col`. State columns are null if there is none.

    Ties on `state_date_col` go to the state with the greatest `order_by` values. Both sides are first
    aggregated to one row per key and date, so each partition of the forward-fill window is bounded by
    the number of dates, however skewed the key is. Each row matches at most one state.

    `keys_like` is a cheaper DataFrame with the same (key, date) pairs as `df`.
    """
    key_source = df if keys_like is None else keys_like
    sort_cols = [state_date_col, *order_by]
    state = F.struct(
        *sort_cols, *(name for name in states.columns if name not in (key, *sort_cols))
    )
    changes = states.select(
        key, F.col(state_date_col).alias(date_col), state.alias("_state")
    )
    lookup_keys = key_source.select(key, date_col, F.lit(True).alias("_asked"))
    timeline = (
        changes.unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=[key, date_col])
        .groupBy(key, date_col)
        .agg(F.max("_state").alias("_state"), F.max("_asked").alias("_asked"))
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(fill_window)
    )
    matched_states = forward_filled.filter(
        F.col("_asked") & F.col("_state").isNotNull()
    ).select(key, date_col, "_state.*")
    return join_dimension(
        df, with_size_stats(matched_states), [key, date_col], keys_like=keys_like
    )
