"""Queries that check table constraints, since Parquet does not enforce any."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.functions.numbers import total
from coverstar.operators.combine import union_by_name
from coverstar.operators.copies import COPIES_COLUMN, deduplicate_with_counts
from coverstar.operators.joins import join_dimension, with_size_stats


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate values of a key, with `row_count` and the number of `distinct_rows`.

    Keys are counted first, so full rows are compared only for the violating keys.
    """
    key_counts = df.groupBy(key).count()
    violating_keys = with_size_stats(
        key_counts.filter(F.isnull(key) | (F.col("count") > 1)).select(key)
    )
    distinct_rows = deduplicate_with_counts(
        join_dimension(df, violating_keys, [key], "left_semi", null_safe=True)
    )
    return distinct_rows.groupBy(key).agg(
        F.sum(COPIES_COLUMN).alias("row_count"), F.count("*").alias("distinct_rows")
    )


def extract_key_values(
    df: DataFrame, owned: Sequence[str], used: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a table's integer primary keys (`owned`) and foreign keys (`used`) for `audit_key_constraints`."""
    entries = [
        f"'{key}', {key}, {is_primary}"
        for keys, is_primary in ((owned, True), (used, False))
        for key in keys
    ]
    return df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (key, id, owns)"
    )


def audit_key_constraints(*tables: DataFrame) -> DataFrame:
    """Check primary and foreign key constraints across the `extract_key_values` output of several tables.

    A foreign key references the primary key of the same name. Returns, per `key`, the parent table's
    `row_count`, its `bad_ids` (null or duplicate), and `orphan_ids` (null or unmatched foreign keys).
    Ids are packed into 64-bit bitmaps, so dense id ranges shuffle very little data.
    """
    bits = union_by_name(tables).selectExpr(
        "*", "shiftright(id, 6) AS word", "shiftleft(1L, int(id & 63)) AS bit"
    )
    bitmap_counts = bits.groupBy("key", "word").agg(
        F.expr("count_if(owns) AS owner_rows"),
        F.expr("coalesce(bit_count(bit_or(bit) FILTER (WHERE owns)), 0) AS owned_ids"),
        F.expr("coalesce(bit_count(bit_or(bit)), 0) AS seen_ids"),
        F.expr("count_if(NOT owns AND id IS NULL) AS null_uses"),
    )
    return bitmap_counts.groupBy("key").agg(
        F.expr("sum(owner_rows) AS row_count"),
        F.expr("sum(owner_rows - owned_ids) AS bad_ids"),
        F.expr("sum(seen_ids - owned_ids + null_uses) AS orphan_ids"),
    )


def find_orphan_keys(
    df: DataFrame, parent_df: DataFrame, key: str, *measures: Column
) -> DataFrame:
    """Return the foreign key values, including null, that have no parent row, with `row_count` and `measures`.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"), *measures)
    return key_counts.join(parent_df.select(key).distinct(), key, "left_anti")


def count_orphans(
    df: DataFrame, parent_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return a single row with the number of orphaned rows in `output_col`."""
    return find_orphan_keys(df, parent_df, key).agg(
        total("row_count").alias(output_col)
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return column_name, row_count and violations (null count) for every column, in a single scan."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("violations"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return column_name, declared_length, violations and max_length in a single scan. Lengths are in code points."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("declared_length"),
            F.count_if(F.length(name) > limit).alias("violations"),
            F.max(F.length(name)).alias("max_length"),
        )
        for name, limit in limits.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
