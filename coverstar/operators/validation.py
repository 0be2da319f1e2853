"""Validation rules that extract rows must pass before enrichment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows missing any of these values are unusable; sex and children are optional.
CRITICAL_COLUMNS = ("age", "bmi", "charges", "smoker", "region")

# Spark orders NaN above infinity, so the upper bounds exclude both.
RANGE_RULES = {
    "age": "age >= 1 AND age <= 120",
    "bmi": "bmi > 0 AND bmi < double('inf')",
    "charges": "charges > 0 AND charges < double('inf')",
}


def is_valid(*columns: str) -> Column:
    """Check that the given critical columns (all by default) are non-null and in range. Never returns null.

    The predicate is a simple conjunction of comparisons, so it is fully pushed down to a Parquet scan.
    """
    columns = columns or CRITICAL_COLUMNS
    not_null_checks = [f"{name} IS NOT NULL" for name in columns]
    range_checks = [RANGE_RULES[name] for name in columns if name in RANGE_RULES]
    return F.expr(" AND ".join(not_null_checks + range_checks))


def is_missing_critical_value() -> Column:
    """Check whether any critical column is null or NaN."""
    return F.expr(" OR ".join(map(_is_missing_sql, CRITICAL_COLUMNS)))


def broken_rules() -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string for a valid row.

    A missing value is reported only as missing, not also as out of range.
    """
    violations = {f"{name}_missing": _is_missing_sql(name) for name in CRITICAL_COLUMNS}
    violations |= {
        f"{name}_range": f"NOT ({_is_missing_sql(name)}) AND NOT ({rule})"
        for name, rule in RANGE_RULES.items()
    }
    return F.concat_ws(
        ",",
        *(F.when(F.expr(condition), name) for name, condition in violations.items()),
    )


def is_loadable() -> Column:
    """Check whether a valid row also has the optional values that a full refresh requires."""
    return F.expr("sex IS NOT NULL AND children IS NOT NULL")


def _is_missing_sql(name: str) -> str:
    return (
        f"{name} IS NULL OR isnan({name})" if name in RANGE_RULES else f"{name} IS NULL"
    )
