"""Window functions over a whole table or arbitrarily large groups, without a single-task bottleneck.

Rows are range-partitioned into slices of roughly equal size. Each slice is windowed independently,
then combined with a small summary of the other slices, such as the preceding row count or the
adjacent value. A row's slice depends only on its values, so results are deterministic when a task
is retried after executor loss, and no caching is needed to keep the slices stable.

    slices = RangeSlices.of(claims, order=["received_at", "claim_no"], by=["policy_id"])
    slices.window(claims, row_num=row_number(), running_total=running_sum("claim_amount"))
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coverstar.functions.numbers import coalesce_zero
from coverstar.operators.joins import join_on
from coverstar.session import shuffle_partitions
from coverstar.small import array_literal

SLICE_COLUMN = "_slice"

# These limit the list of slice boundaries, so they affect load balancing but never the result.
MAX_SLICES = 16_384
MIN_ROWS_PER_SLICE = 2_000
MIN_FINE_SLICES = 256
SAMPLED_KEYS_PER_SLICE = 32
MAX_SAMPLED_KEYS = 4 * MAX_SLICES
# Grouped slices are hash-partitioned, which is balanced only if each task gets several.
GROUPED_SLICES_PER_TASK = 4

_GROUP, _KEY, _CUTS = "_group", "_key", "_cuts"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into a per-slice step and a cross-slice step.

    `inside` is the ordinary window function over one slice, and `summary` aggregates that slice's
    rows. `across` computes each slice's carry-over value from the slice summaries of its group,
    and `combine` merges it with the result of `inside`.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RangeSlices:
    """Range boundaries over the `order` columns (ascending, nulls first) within the `by` groups.

    The boundaries affect only load balancing. They can be sampled from one DataFrame and applied
    to any other with the same columns, such as the same feed after deduplication.
    """

    order: tuple[str, ...]
    by: tuple[str, ...]
    count: int
    row_count: int
    cuts: Column
    cut_groups: frozenset[int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        count: int | None = None,
    ) -> RangeSlices:
        """Count `rows` and sample boundaries in one pass, for `count` slices or enough for all shuffle tasks."""
        slices_per_task = GROUPED_SLICES_PER_TASK if by else 1
        target_count = min(
            count or slices_per_task * shuffle_partitions(rows.sparkSession), MAX_SLICES
        )
        keys = (
            rows.select(_group_hash(by).alias(_GROUP), *order)
            if by
            else rows.select(*order)
        )
        row_count, sample = _sample_sorted_keys(
            keys, min(target_count * SAMPLED_KEYS_PER_SLICE, MAX_SAMPLED_KEYS)
        )
        num_slices = max(
            1, min(target_count, len(sample), count or row_count // MIN_ROWS_PER_SLICE)
        )
        boundaries = [
            sample[i * len(sample) // num_slices - 1] for i in range(1, num_slices)
        ]
        boundary_groups = frozenset(boundary.get(_GROUP, 0) for boundary in boundaries)
        return cls(
            tuple(order),
            tuple(by),
            num_slices,
            row_count,
            array_literal(boundaries, keys.schema),
            boundary_groups,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, from 0 to `count` - 1, which is non-decreasing in each group's sort order."""
        return self._located(rows).drop(_GROUP)

    def window(self, rows: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. The sort key must be unique within each group.

        `rows` is read twice, so it must be deterministic; materialize it first if it is expensive to compute.
        """
        sliced = self._located(rows)
        slice_window = Window.partitionBy(SLICE_COLUMN, *self.by).orderBy(*self.order)
        partitioned = (
            sliced if self.by else sliced.repartitionById(self.count, SLICE_COLUMN)
        )
        result = partitioned.withColumns(
            {f"_inside_{name}": f.inside(slice_window) for name, f in functions.items()}
        )
        if self.count == 1:
            return result.select(
                *rows.columns,
                *(F.col(f"_inside_{name}").alias(name) for name in functions),
            )

        # At most two groups extend beyond each slice, so the broadcast has at most 2 * MAX_SLICES rows.
        carry_over = F.broadcast(self._carried(sliced, functions))
        joined = join_on(
            result,
            carry_over,
            [SLICE_COLUMN, *self.by],
            "left",
            null_safe=bool(self.by),
        )
        combined = (
            f.combine(F.col(f"_inside_{name}"), F.col(f"_across_{name}")).alias(name)
            for name, f in functions.items()
        )
        return joined.select(*rows.columns, *combined)

    def _located(self, rows: DataFrame) -> DataFrame:
        """Find each row's slice by binary search over the boundaries, unrolled into one step per bit."""
        key = F.struct(_GROUP, *self.order) if self.by else F.struct(*self.order)
        rows = rows.withColumn(_GROUP, _group_hash(self.by)).withColumns(
            {_KEY: key, _CUTS: self.cuts, SLICE_COLUMN: F.lit(0)}
        )
        for bit in reversed(range((self.count - 1).bit_length())):
            step = 1 << bit
            exceeds_boundary = f"{_KEY} > get({_CUTS}, {SLICE_COLUMN} + {step - 1})"
            rows = rows.withColumn(
                SLICE_COLUMN,
                F.expr(f"{SLICE_COLUMN} + if({exceeds_boundary}, {step}, 0)"),
            )
        # explode() stops the optimizer from inlining the steps, which would grow the expression exponentially.
        return rows.drop(_CUTS, _KEY).withColumn(
            SLICE_COLUMN, F.explode(F.array(SLICE_COLUMN))
        )

    def _carried(
        self, sliced: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute each slice's carry-over values for the groups that span a slice boundary."""
        boundary_group_rows = sliced.filter(
            f"{_GROUP} IN ({', '.join(map(str, sorted(self.cut_groups)))})"
        )
        keyed = boundary_group_rows.withColumn(_KEY, F.struct(*self.order))
        summaries = keyed.groupBy(SLICE_COLUMN, *self.by).agg(
            F.max(_GROUP).alias(_GROUP),
            *(f.summary.alias(f"_summary_{name}") for name, f in functions.items()),
        )
        group_window = Window.partitionBy(_GROUP, *self.by).orderBy(SLICE_COLUMN)
        carry_over = (
            f.across(F.col(f"_summary_{name}"), group_window).alias(f"_across_{name}")
            for name, f in functions.items()
        )
        return summaries.select(SLICE_COLUMN, *self.by, *carry_over)


def split_into_ranges(rows: DataFrame, column: str, count: int) -> list[DataFrame]:
    """Split `rows` into `count` ranges of a column, nulls first, using filters that push down to a Parquet scan."""
    _, sample = _sample_sorted_keys(
        rows.select(column).dropna(),
        min(count * SAMPLED_KEYS_PER_SLICE, MAX_SAMPLED_KEYS),
    )
    split_points = [
        sample[i * len(sample) // count][column] for i in range(1, count) if sample
    ]
    value = F.col(column)
    boundaries = [
        F.lit(point).cast(rows.schema[column].dataType) for point in split_points
    ]
    if not boundaries:
        return [rows]
    inner_ranges = (
        (value >= low) & (value < high) for low, high in pairwise(boundaries)
    )
    return [
        rows.filter(predicate)
        for predicate in (
            value.isNull() | (value < boundaries[0]),
            *inner_ranges,
            value >= boundaries[-1],
        )
    ]


def fine_slice_count(spark: SparkSession) -> int:
    """Return a slice count high enough that each fits in a task and sorting a few is far cheaper than a full sort."""
    return min(max(MIN_FINE_SLICES, shuffle_partitions(spark)), MAX_SLICES)


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group."""
    return SlicedWindowFunction(
        lambda rows: F.row_number().over(rows).cast("bigint"),
        F.count("*"),
        _sum_preceding_slices,
        _add,
    )


def running_sum(column: str) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return SlicedWindowFunction(
        lambda rows: F.sum(column).over(_cumulative_frame(rows, 0)),
        F.sum(column),
        _sum_preceding_slices,
        _add,
    )


def lag(column: str) -> SlicedWindowFunction:
    """Get a non-null column's value from the previous row, or null for the first row of a group."""
    return SlicedWindowFunction(
        lambda rows: F.lag(column).over(rows),
        F.max_by(column, _KEY),
        lambda last_value, slices: F.lag(last_value).over(slices),
        F.coalesce,
    )


def lead(column: str) -> SlicedWindowFunction:
    """Get a non-null column's value from the next row, or null for the last row of a group."""
    return SlicedWindowFunction(
        lambda rows: F.lead(column).over(rows),
        F.min_by(column, _KEY),
        lambda first_value, slices: F.lead(first_value).over(slices),
        F.coalesce,
    )


def first_in_group(column: str) -> SlicedWindowFunction:
    """Get a non-null column's value from the first row of the group."""
    return SlicedWindowFunction(
        lambda rows: F.first(column).over(_cumulative_frame(rows, 0)),
        F.min_by(column, _KEY),
        lambda first_value, slices: F.first(first_value).over(
            _cumulative_frame(slices, 0)
        ),
        lambda inside, across: F.coalesce(across, inside),
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(_cumulative_frame(slices, -1))


def _add(inside: Column, across: Column) -> Column:
    return inside + coalesce_zero(across)


def _group_hash(by: Sequence[str]) -> Column:
    """Hash the grouping columns. Ordering groups by hash keeps the boundaries small and cheap to compare."""
    return F.xxhash64(*by) if by else F.lit(0)


def _sample_sorted_keys(keys: DataFrame, size: int) -> tuple[int, list[dict]]:
    """Return the row count and a sorted, uniform sample of at most `size` distinct keys.

    Keys are hashed into `size` buckets, and each bucket keeps the key with the smallest hash. Unlike
    fraction-based sampling, this needs no row count up front and never exceeds the requested size.
    """
    hashed = keys.withColumn("_lot", F.xxhash64(*keys.columns))
    bucket_samples = hashed.groupBy(F.pmod("_lot", F.lit(size))).agg(
        F.count("*").alias("_rows"),
        *(F.min_by(name, "_lot").alias(name) for name in keys.columns),
    )
    # Serialize as JSON so values round-trip through Python without time zone conversion.
    key_json = F.to_json(
        F.struct(*keys.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    sample = bucket_samples.orderBy(*keys.columns).select("_rows", key_json).take(size)
    return sum(row_count for row_count, _ in sample), [
        json.loads(text) for _, text in sample
    ]
