"""Predicates and arithmetic that are safe on null, NaN, infinite and zero values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverstar.functions.columns import ColumnOrName, as_column

MONEY_SUM_TYPE = "decimal(22,2)"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so two comparisons suffice."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and greater than zero, in a form that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is greater than zero."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def round_to_hundredths(value: Column) -> Column:
    """Round a double to two decimals, with the same result as `F.round(value, 2)`.

    `F.round` does a slow string conversion, so it is only used near ties and for very large values.
    """
    scaled = value * 100
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.4999) & (F.abs(scaled) < 1e9)
    return F.when(use_fast_path, rounded / 100).otherwise(F.round(value, 2))


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum over the rows matching `where`, returning zero instead of null if there are none."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def sum_money(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum decimal amounts like `total`, casting to a fixed type so that re-aggregation does not widen it."""
    return total(value, where).cast(MONEY_SUM_TYPE)
