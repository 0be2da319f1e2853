"""List and filter extract batches. Batches arrive roughly daily and are identified by `batch_ts`."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.functions.dates import timestamp_literal
from coverstar.small import collect_small


def list_batch_timestamps(df: DataFrame) -> list[datetime]:
    """Return the distinct batch timestamps, oldest first."""
    return sorted(
        row.batch_ts
        for row in collect_small(df.select("batch_ts").distinct(), "batches")
    )


def get_latest_batch_ts(df: DataFrame) -> datetime | None:
    """Return the latest batch timestamp, or None if there are no rows."""
    return df.agg(F.max("batch_ts")).first()[0]


def in_batch(batch_ts: datetime | None) -> Column:
    """Return a filter for rows in the given batch that supports Parquet predicate pushdown."""
    return (
        F.lit(False)
        if batch_ts is None
        else F.col("batch_ts") == timestamp_literal(batch_ts)
    )


def in_batches(batch_timestamps: Iterable[datetime]) -> Column:
    """Return a filter for rows in any of the given batches."""
    return F.col("batch_ts").isin(list(map(timestamp_literal, batch_timestamps)))
