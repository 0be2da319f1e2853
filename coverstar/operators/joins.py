"""Skew-tolerant dimension joins that stay balanced even when one key accounts for a third of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from coverstar.functions.numbers import coalesce_zero
from coverstar.scratch import materialize
from coverstar.session import shuffle_partitions
from coverstar.small import array_literal

# Hot keys are detected from a sample. Sampling affects only partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.02
# The hot key threshold and the target salt bucket size, as fractions of an average shuffle partition.
HOT_KEY_FILL_RATIO = 1 / 4
SALT_BUCKET_FILL_RATIO = 1 / 16
# At most this many keys are salted. Any other key has less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000

_SALT, _DRAWN = "_key_salt", "_drawn"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` is within the broadcast threshold."""
    limit = broadcast_limit(rows.sparkSession)
    return (
        limit >= 0
        and int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def with_size_stats(dimension: DataFrame) -> DataFrame:
    """Ensure a derived dimension has usable size statistics before it is joined.

    The optimizer assumes that an aggregate is as large as its input. Unless that estimate is within the
    broadcast threshold, the dimension is materialised so that a small aggregate of a large table can be broadcast.
    """
    return dimension if fits_broadcast(dimension) else materialize(dimension)


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on `keys`, keeping the left key columns. With `null_safe`, null keys match each other."""
    renamed, keys_match = _prepare_join(other, keys, null_safe)
    return rows.join(renamed, keys_match, how).drop(*map(_right_key_name, keys))


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
    salt_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a dimension. Supports left, inner, left_semi and left_anti.

    A dimension within the broadcast threshold is broadcast. Otherwise both sides are shuffled, with
    each hot key salted across many tasks and its dimension row replicated to all of them.
    The salt is a hash of the row and its source partition id, so partitioning is deterministic across
    task retries, and exact duplicates from different source partitions are salted independently.

    `keys_like` is a cheaper DataFrame with roughly the same keys as `rows`, used to detect hot keys.
    `weight` names a column giving the number of rows that each of its rows represents.
    `salt_by` names columns that distinguish rows, so the salt can be computed without reading the others.
    """
    if fits_broadcast(dimension):
        return join_on(rows, F.broadcast(dimension), keys, how, null_safe)

    key_hash = _key_hash(rows, keys, keys)
    hot_keys = _find_hot_keys(
        rows if keys_like is None else keys_like, key_hash, weight
    )
    if not hot_keys:
        return join_on(rows, dimension, keys, how, null_safe)

    is_hot = key_hash.isin(list(hot_keys))
    num_buckets = F.map_from_arrays(
        array_literal(hot_keys, LongType()),
        array_literal(hot_keys.values(), LongType()),
    )[key_hash]
    row_hash = (
        F.xxhash64(*salt_by)
        if salt_by
        else F.xxhash64(*rows.columns, F.spark_partition_id())
    )
    salted = rows.withColumn(
        _SALT, coalesce_zero(F.when(is_hot, F.pmod(row_hash, num_buckets)))
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    return _join_on_salted_hash(
        salted, dimension.withColumn(_SALT, exploded_salts), keys, how, null_safe
    )


def add_key_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, treating null keys as equal.

    A window would send all rows of a hot key to one task. Hot keys are instead aggregated and
    broadcast-joined back, so their rows are never shuffled. All other rows are shuffled once.
    """
    window_exprs = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(rows, key_hash, None)
    if not hot_keys:
        return rows.withColumns(window_exprs)

    is_hot = key_hash.isin(list(hot_keys))
    hot_aggregates = (
        rows.filter(is_hot)
        .groupBy(*keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    joined = join_on(
        rows.filter(is_hot), F.broadcast(hot_aggregates), keys, "left", null_safe=True
    )
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(joined)


def _join_on_salted_hash(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Shuffle and sort on a single salted hash, comparing the join keys only when the hashes match.

    The hash is computed inline. Storing it as a column would add eight incompressible bytes to each row.
    """
    if not null_safe:
        other = other.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    renamed, keys_match = _prepare_join(
        other.withColumnRenamed(_SALT, _right_key_name(_SALT)), keys, null_safe
    )
    left_hash = _key_hash(rows, keys, keys).bitwiseXOR(F.col(_SALT))
    right_hash = _key_hash(rows, keys, list(map(_right_key_name, keys))).bitwiseXOR(
        F.col(_right_key_name(_SALT))
    )
    # Wrapping the comparison in `greatest` stops the optimizer from extracting additional join keys from it.
    join_condition = (left_hash == right_hash) & F.greatest(keys_match, F.lit(False))
    return rows.join(renamed, join_condition, how).drop(
        _SALT, *map(_right_key_name, (_SALT, *keys))
    )


def _key_hash(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> Column:
    """Hash `columns` after casting them to the types of the corresponding `keys` in `rows`."""
    types = dict(rows.dtypes)
    return F.xxhash64(
        *(
            F.expr(f"try_cast(`{column}` AS {types[key]})")
            for key, column in zip(keys, columns)
        )
    )


def _prepare_join(
    other: DataFrame, keys: Sequence[str], null_safe: bool
) -> tuple[DataFrame, Column]:
    """Return the right side of a join with its keys renamed, and the equi-join condition."""
    equality_op = "<=>" if null_safe else "="
    keys_match = F.expr(
        " AND ".join(f"`{key}` {equality_op} `{_right_key_name(key)}`" for key in keys)
    )
    return (
        other.withColumnsRenamed({key: _right_key_name(key) for key in keys}),
        keys_match,
    )


def _right_key_name(key: str) -> str:
    return f"_their_{key}"


def _find_hot_keys(
    rows: DataFrame, key_hash: Column, weight: str | None
) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets, most frequent key first."""
    # A weighted row gets the expected sample count of the rows it represents, randomly rounded up or down.
    sample_count = F.floor(
        (F.col(weight) if weight else F.lit(1)) * HOT_KEY_SAMPLE_FRACTION + F.rand(0)
    )
    sample = (
        rows.withColumn(_DRAWN, sample_count)
        .filter(F.col(_DRAWN) > 0)
        .select(key_hash.alias("hash"), _DRAWN)
    )
    counts = sample.rollup("hash").agg(F.sum(_DRAWN).alias("count"))
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1))
    samples_per_partition = top_counts.pop(None, 0) / shuffle_partitions(
        rows.sparkSession
    )
    return {
        key: math.ceil(count / (SALT_BUCKET_FILL_RATIO * samples_per_partition))
        for key, count in top_counts.items()
        if count > max(1, HOT_KEY_FILL_RATIO * samples_per_partition)
    }
