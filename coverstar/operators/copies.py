"""Represent exact duplicates as one row with a count, to avoid skew in intermediate steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar.session import shuffle_partitions

COPIES_COLUMN = "copies"
MAX_COPIES_PER_TASK = 100_000


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in `COPIES_COLUMN`."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES_COLUMN))


def expand_duplicates(deduplicated: DataFrame) -> DataFrame:
    """Repeat each row by its count in `COPIES_COLUMN`. Reads the input twice and shuffles only rows with very large counts."""
    remainders = deduplicated.withColumn(
        COPIES_COLUMN, F.col(COPIES_COLUMN) % MAX_COPIES_PER_TASK
    ).filter(F.col(COPIES_COLUMN) > 0)
    full_chunks = deduplicated.filter(
        F.col(COPIES_COLUMN) >= MAX_COPIES_PER_TASK
    ).withColumn(
        COPIES_COLUMN,
        F.explode(F.expr(f"sequence(1, {COPIES_COLUMN} div {MAX_COPIES_PER_TASK})")),
    )
    repartitioned = full_chunks.repartition(
        shuffle_partitions(deduplicated.sparkSession), *deduplicated.columns
    )
    all_chunks = remainders.union(
        repartitioned.withColumn(COPIES_COLUMN, F.lit(MAX_COPIES_PER_TASK))
    )
    return all_chunks.withColumn(
        COPIES_COLUMN, F.explode(F.sequence(F.lit(1), COPIES_COLUMN))
    ).drop(COPIES_COLUMN)
