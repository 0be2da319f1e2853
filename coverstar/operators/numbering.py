"""Assign contiguous ids ordered by a unique integer column, without a single-partition sort.

Consecutive integers are bucketed into blocks. Values are unique, so block size is bounded for any
distribution. A row's id is its row number within its block plus the row count of all preceding blocks.
Ids depend only on the values, so they are deterministic when a task is retried after executor loss.

    numbering = RowNumbering.of(df, "src_id")
    facts = numbering.apply(df, "claim_id")
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstar.operators.combine import union_by_name
from coverstar.operators.joins import with_size_stats
from coverstar.small import create_small_df

# A block spans 2^12 values, and a group spans 2^12 blocks.
BLOCK_BITS = 12
GROUP_BITS = 12

_BLOCK = "_block"
_GROUP = "_block_group"
_SIZE = "_block_size"
_START = "_block_start"
_COUNTED_COLUMN = "_counted"


@dataclass(frozen=True)
class RowNumbering:
    """The total row count and the starting offset of each block of the `order` column."""

    order: str
    starts: DataFrame
    row_count: int

    @classmethod
    def of(cls, df: DataFrame, order: str, weight: str | None = None) -> RowNumbering:
        """Count the rows per block in a single scan that shuffles only the counts.

        If `weight` is given, that column holds the number of rows each input row represents in its block.
        """
        block_sizes = df.groupBy(get_block_id(order)).agg(
            F.sum(weight) if weight else F.count("*")
        )
        return cls(order, *_compute_block_offsets(block_sizes))

    def apply(
        self,
        df: DataFrame,
        id_column: str,
        after: int = 0,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Add an id column starting at `after` + 1. `df` must hold the counted rows and may have extra columns.

        `beside` must have at most one row per value of `order`, and is left-joined in the same shuffle.
        """
        if beside is None:
            row_in_block = F.row_number().over(
                Window.partitionBy(_BLOCK).orderBy(self.order)
            )
            ranked = self._by_block(df).withColumn(id_column, row_in_block)
        else:
            ranked = self._placed_beside(df, beside, id_column)
        # The window has already partitioned the rows by block, so this join does not shuffle them again.
        numbered = ranked.join(self.starts, _BLOCK, "left").withColumn(
            id_column, F.col(_START) + F.col(id_column) + after
        )
        return numbered.drop(_BLOCK, _START)

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Repartition by block id, adding the block column afterwards to keep it out of the shuffle."""
        return df.repartition(get_block_id(self.order)).withColumn(
            _BLOCK, get_block_id(self.order)
        )

    def _placed_beside(
        self, df: DataFrame, beside: DataFrame, id_column: str
    ) -> DataFrame:
        """Number rows per block and left-join `beside` via union and lag: each row sorts right after its match."""
        unioned = self._by_block(
            union_by_name([df.withColumn(_COUNTED_COLUMN, F.lit(True)), beside])
        )
        window = Window.partitionBy(_BLOCK).orderBy(self.order, _COUNTED_COLUMN)
        has_match = F.lag(self.order).over(window) == F.col(self.order)
        joined_columns = {
            column: F.when(has_match, F.lag(column).over(window))
            for column in beside.drop(self.order).columns
        }
        row_in_block = F.count(_COUNTED_COLUMN).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            unioned.withColumns(joined_columns | {id_column: row_in_block})
            .filter(_COUNTED_COLUMN)
            .drop(_COUNTED_COLUMN)
        )


def get_block_id(order: str) -> Column:
    """Return the block id for each value of the `order` column."""
    return F.shiftright(order, BLOCK_BITS)


def _compute_block_offsets(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Return each block's starting offset and the total row count, given (block, size) pairs.

    Up to one group's worth of blocks is summed on the driver. With more blocks, the group offsets
    are computed recursively, which takes at most four steps for 64-bit values.
    """
    sizes = with_size_stats(sizes.toDF(_BLOCK, _SIZE))
    collected = sorted(sizes.take(2**GROUP_BITS + 1))
    if len(collected) <= 2**GROUP_BITS:
        *offsets, row_count = itertools.accumulate(
            (size for _, size in collected), initial=0
        )
        records = (
            {_BLOCK: block, _START: offset}
            for (block, _), offset in zip(collected, offsets)
        )
        return (
            F.broadcast(
                create_small_df(
                    sizes.sparkSession, records, f"{_BLOCK} bigint, {_START} bigint"
                )
            ),
            row_count,
        )

    blocks = sizes.withColumn(_GROUP, F.shiftright(_BLOCK, GROUP_BITS))
    group_offsets, row_count = _compute_block_offsets(blocks.groupBy(_GROUP).sum(_SIZE))
    offset_in_group = F.sum(_SIZE).over(
        Window.partitionBy(_GROUP).orderBy(_BLOCK)
    ) - F.col(_SIZE)
    joined = blocks.join(group_offsets.toDF(_GROUP, _START), _GROUP)
    return (
        joined.select(_BLOCK, (F.col(_START) + offset_in_group).alias(_START)),
        row_count,
    )
