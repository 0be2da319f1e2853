"""Clean raw extract rows and enrich them with bands, a risk score and lineage columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar import JOB_VERSION
from coverstar.functions.dates import format_timestamp
from coverstar.functions.rating import (
    AGE_GROUPS,
    BMI_CATEGORIES,
    CHARGE_TIERS,
    risk_score,
)
from coverstar.functions.text import clean_text_columns
from coverstar.operators.validation import is_valid

TEXT_COLUMNS = ("sex", "smoker", "region")

# The extracts have no person id, so people who match on these columns are treated as one customer.
CUSTOMER_KEY = ("age", "sex", "bmi", "smoker", "children")


def validate_and_clean(df: DataFrame) -> DataFrame:
    """Filter to valid rows and normalise their text columns. Supports batch and streaming DataFrames."""
    return df.filter(is_valid()).withColumns(clean_text_columns(*TEXT_COLUMNS))


def enrich(df: DataFrame) -> DataFrame:
    """Validate and clean raw rows, then add derived and lineage columns.

    The ingestion timestamp comes from `batch_ts` rather than the wall clock, so reruns produce identical rows.
    """
    return validate_and_clean(df).select(
        "*",
        BMI_CATEGORIES.label(),
        AGE_GROUPS.label(),
        risk_score(),
        CHARGE_TIERS.label(),
        format_timestamp("batch_ts").alias("ingestion_timestamp"),
        F.lit(JOB_VERSION).alias("job_version"),
    )
