"""Helpers shared by the other column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from one or more (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    result = F.when(*first)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
