"""Quarantine and metrics for rows that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import ratio
from coverstar.operators.validation import (
    broken_rules,
    is_valid,
    is_missing_critical_value,
)
from coverstar.sources.csv_lines import EXTRACT_COLUMNS
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table

VALID_ROWS = "valid_rows"
REJECTED_ROWS = "rejected_rows"


def write_valid_and_rejected_rows(raw_rows: DataFrame, store: TableStore) -> None:
    """Write each row unchanged to either `VALID_ROWS` or `REJECTED_ROWS`, in a single scan."""
    annotated_rows = raw_rows.select(
        "src_id", "batch_ts", *EXTRACT_COLUMNS, broken_rules().alias("broken_rules")
    )
    with store.release() as release:
        release.clear(VALID_ROWS, REJECTED_ROWS)
        release.append_split(annotated_rows, is_valid(), VALID_ROWS, REJECTED_ROWS)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail validation in a separate table so the sender can fix them.

    Returns the rejected rows unchanged, each with the names of all the rules it violates.
    """
    store = TableStore.for_output(spark, store_dir)
    write_valid_and_rejected_rows(read_table(spark, data_dir, "raw_rows"), store)
    return store.read(REJECTED_ROWS)


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics per batch to detect declines in a sender's data quality.

    Returns one row per batch with its input, valid and dropped row counts. A row with both a missing
    value and an out-of-range value is counted as missing.
    """
    input_count = F.count("*")
    valid_count = F.count_if(is_valid())
    missing_count = F.count_if(is_missing_critical_value())
    return (
        read_table(spark, data_dir, "raw_rows")
        .groupBy("batch_ts")
        .agg(
            input_count.alias("rows_in"),
            valid_count.alias("rows_valid"),
            (input_count - valid_count).alias("rows_dropped"),
            missing_count.alias("dropped_missing"),
            (input_count - valid_count - missing_count).alias("dropped_range"),
            ratio(input_count - valid_count, input_count).alias("dropped_share"),
        )
    )
