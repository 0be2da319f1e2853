"""Exact percentiles and equal-sized tiles at any scale, without a global sort.

The sort order is split into many narrow slices. Per-slice row counts identify the few slices that
contain a target rank, and only their rows are shuffled and sorted. The input is scanned more than
once, so it must be deterministic.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstar.operators.joins import join_on, join_dimension
from coverstar.operators.ordered import (
    SLICE_COLUMN,
    RangeSlices,
    row_number,
    fine_slice_count,
)
from coverstar.scratch import materialize

# A slice is skewed if it exceeds both CROWDED_ROWS rows and SKEW_FACTOR times an even share of its group.
CROWDED_ROWS = 50_000
SKEW_FACTOR = 16
# Tiles are built from bins whose width is about 0.1% of their value.
TILE_RESOLUTION = 4096

_BIN_COLUMN = "_bin"


def values_at_ranks(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    even_share: Column | None = None,
) -> DataFrame:
    """Return one row per group with `row_count` and, for each name in `ranks`, the value at that rank.

    Each rank is a SQL expression over `row_count`, 1-based in ascending order of the non-null,
    numeric `value` column. Slices have equal width in `even_share`, which must increase with `value`
    and map it to a range of about 1. The default is a log scale, which suits monetary amounts.
    This takes two scans. Slice boundaries are sampled from the data only if a target slice is skewed.
    """
    rows = rows.select(*by, value)
    num_slices = fine_slice_count(rows.sparkSession)
    sliced = rows.withColumn(
        SLICE_COLUMN,
        F.floor((_log_scale(value) if even_share is None else even_share) * num_slices),
    )
    target_slices = materialize(_ranks_within_slices(sliced, by, ranks))
    if not target_slices.filter(
        f"_size > greatest({CROWDED_ROWS}, {SKEW_FACTOR} * row_count / {num_slices})"
    ).isEmpty():
        sliced = RangeSlices.of(rows, [value], count=num_slices).assign(rows)
        target_slices = materialize(_ranks_within_slices(sliced, by, ranks))

    candidates = join_dimension(
        sliced,
        target_slices.drop("_size"),
        [SLICE_COLUMN, *by],
        "inner",
        null_safe=True,
    )
    value_counts = candidates.groupBy(*candidates.columns).count()
    ranked = value_counts.withColumn(
        "_reached",
        F.sum("count").over(Window.partitionBy(SLICE_COLUMN, *by).orderBy(value)),
    )
    rank_values = (
        F.expr(f"min(`{value}`) FILTER (WHERE _reached >= {name}) AS {name}")
        for name in ranks
    )
    return ranked.groupBy(*by, "row_count").agg(*rank_values)


def exact_percentiles(
    rows: DataFrame, by: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group with `row_count` and a p<percent> column for each integer in `percents`.

    A percentile that falls between two values is linearly interpolated.
    """
    ranks, percentiles = {}, []
    for percent in percents:
        position = f"(row_count - 1) * {percent} / 100"
        lower = f"below_{percent}"
        upper = f"above_{percent}"
        ranks |= {lower: f"floor({position}) + 1", upper: f"ceil({position}) + 1"}
        percentiles.append(
            f"least({lower} + ({upper} - {lower}) * ({position} % 1), {upper}) AS p{percent}"
        )
    return values_at_ranks(rows, by, value, ranks).select(
        *by, "row_count", *map(F.expr, percentiles)
    )


def summarize_tiles(
    rows: DataFrame, order: Sequence[str], num_tiles: int, *aggregates: Column
) -> DataFrame:
    """Compute partial aggregates for `num_tiles` equal-sized tiles.

    Returns the 1-based `tile` with partial `row_count` and `aggregates`, which the caller combines
    per tile. The sort key must be unique and start with a non-null numeric column, which is binned.
    A bin within one tile is aggregated directly; only bins that span a tile boundary are sorted.
    """

    def get_tile(offset_sql: str) -> Column:
        return F.expr(f"int({num_tiles} * ({offset_sql}) DIV _all) + 1")

    binned = rows.withColumn(
        _BIN_COLUMN, F.floor(_log_scale(order[0]) * TILE_RESOLUTION)
    )
    measures = (F.count("*").alias("row_count"), *aggregates)
    size = F.col("row_count")
    # The range of doubles bounds the number of bins, so these two unpartitioned windows are small.
    window_columns = {
        "_start": F.sum(size).over(Window.orderBy(_BIN_COLUMN)) - size,
        "_all": F.sum(size).over(Window.partitionBy()),
    }
    bins = materialize(
        binned.groupBy(_BIN_COLUMN).agg(*measures).withColumns(window_columns)
    )
    spans_tiles = get_tile("_start") < get_tile("_start + row_count - 1")

    # There are fewer boundary bins than tiles, but a single one may hold any fraction of the rows.
    boundary_bins = F.broadcast(
        bins.filter(spans_tiles).select(_BIN_COLUMN, "_start", "_all")
    )
    boundary_rows = materialize(
        join_on(binned, boundary_bins, [_BIN_COLUMN], "inner", null_safe=True)
    )
    ranked = RangeSlices.of(boundary_rows, order, by=[_BIN_COLUMN]).window(
        boundary_rows, _place=row_number()
    )
    boundary_aggs = ranked.groupBy(get_tile("_start + _place - 1").alias("tile")).agg(
        *measures
    )
    interior_aggs = bins.filter(~spans_tiles).withColumn("tile", get_tile("_start"))
    return boundary_aggs.union(interior_aggs.select(boundary_aggs.columns))


def _log_scale(value: str) -> Column:
    """Apply a signed log scale (about +1 per 50x for large values) that preserves order for all doubles, even NaN."""
    return F.nanvl(
        F.signum(value) * F.log1p(F.abs(F.col(value).cast("double"))) / 4,
        F.lit(math.inf),
    )


def _ranks_within_slices(
    sliced: DataFrame, by: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's slices that contain a target rank, with those ranks relative to the slice start."""
    window = Window.partitionBy(*by)
    size = F.col("_size")
    slice_sizes = sliced.groupBy(SLICE_COLUMN, *by).agg(F.count("*").alias("_size"))
    slice_offsets = slice_sizes.withColumns(
        {
            "row_count": F.sum(size).over(window),
            "_before": F.sum(size).over(window.orderBy(SLICE_COLUMN)) - size,
        }
    )
    contains_rank = {
        name: f"({rank}) > _before AND ({rank}) <= _before + _size"
        for name, rank in ranks.items()
    }
    local_ranks = (
        F.expr(f"if({contains_rank[name]}, ({rank}) - _before, NULL) AS {name}")
        for name, rank in ranks.items()
    )
    return slice_offsets.filter(" OR ".join(contains_rank.values())).select(
        SLICE_COLUMN, *by, "row_count", "_size", *local_ranks
    )
