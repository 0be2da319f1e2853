"""Check that window functions over range slices match Spark's native single-task windows."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverstar.operators import order_statistics
from coverstar.operators.order_statistics import summarize_tiles, values_at_ranks
from coverstar.operators.ordered import (
    SLICE_COLUMN,
    RangeSlices,
    first_in_group,
    lead,
    lag,
    row_number,
    running_sum,
)
from tests.helpers import (
    BATCH_TS,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    collect_values,
)

SORT_COLUMNS = ["size", "moment", "name", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    records = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(40))]),
            rng.choice([None, math.nan, -math.inf, -0.0, 0.0, 1.5, 1.5]),
            rng.choice([None, BATCH_TS, BATCH_TS + timedelta.resolution]),
            rng.choice([None, "", "é", "\U0001f600", "\ufffd"]),
            number * 2**50,
            rng.randrange(100),
        )
        for number in rng.sample(range(-500, 500), 600)
    ]
    return make_df(
        spark,
        records,
        "key string, size double, moment timestamp_ntz, name string, id bigint, amount bigint",
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("count", [1, 3, 8, 21])
def test_sliced_window_functions_match_native_window(rows, by, count):
    sliced_df = RangeSlices.of(rows, SORT_COLUMNS, by, count).window(
        rows,
        a=row_number(),
        b=running_sum("amount"),
        c=lag("id"),
        d=lead("id"),
        e=first_in_group("id"),
    )
    window_spec = Window.partitionBy(*by).orderBy(*SORT_COLUMNS)
    functions = (
        F.row_number(),
        F.sum("amount"),
        F.lag("id"),
        F.lead("id"),
        F.first("id"),
    )
    assert_same_rows(
        sliced_df.drop("size"),
        rows.select("*", *(f.over(window_spec) for f in functions)).drop("size"),
    )


def test_row_numbers_are_correct_with_boundaries_from_another_dataframe(spark):
    slices = RangeSlices.of(spark.range(40, 50), ["id"], count=5)
    assert collect_values(
        slices.window(spark.range(100), n=row_number()), "n", "id"
    ) == list(range(1, 101))


@pytest.mark.parametrize("count", [3, 5, 8])
def test_spreads_hot_key_evenly_across_requested_number_of_slices(spark, count):
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id < 20000, 0, id)"))
    slice_sizes = dict(
        collect_sorted_rows(
            RangeSlices.of(skewed_df, ["id"], ["key"], count)
            .assign(skewed_df)
            .groupBy(SLICE_COLUMN)
            .count()
        )
    )
    assert sorted(slice_sizes) == list(range(count))
    assert max(slice_sizes.values()) < 1.6 * 30_000 / count


def test_window_plans_and_runs_correctly_with_cluster_scale_slice_count(spark):
    df = spark.range(20_000).selectExpr("id % 3 AS key", "id % 7 AS day", "id")
    slices = RangeSlices.of(df, ["day", "id"], ["key"], count=2_500)
    native_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("day", "id")
    )
    assert slices.count == 2_500
    assert_same_rows(
        slices.window(df, place=row_number()), df.withColumn("place", native_row_number)
    )


@pytest.mark.parametrize(
    "crowded_rows", [10, 10_000], ids=["drawn cuts", "logarithmic slices"]
)
def test_values_at_ranks_match_full_sort(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(order_statistics, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(1)
    groups = {
        "hot": [5.0] * 900 + [rng.random() * 10 for _ in range(1200)],
        "one": [3.0],
        None: [2.0, -1e300, 1e300],
    }
    pairs = [(key, value) for key, group in groups.items() for value in group]
    values_df = make_df(spark, pairs, "key string, value double")
    ranks = {
        "lowest": "1",
        "tenth": "ceil(row_count / 10)",
        "half": "ceil(row_count / 2)",
        "highest": "row_count",
    }
    expected = [
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(len(group) / divisor) - 1]
                for divisor in (len(group), 10, 2, 1)
            ),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(values_at_ranks(values_df, ["key"], "value", ranks), expected)


@pytest.mark.parametrize("size", [3, 20_001])
def test_tiles_are_equal_sized_without_full_sort(spark, size):
    skewed_df = spark.range(size).withColumn(
        "score", F.expr("if(id % 2 = 0, 50, id % 101)")
    )
    partial_aggs_df = summarize_tiles(
        skewed_df, ["score", "id"], 10, F.sum("id").alias("ids")
    )
    native_row_number = F.row_number().over(Window.orderBy("score", "id"))
    expected_tiles = skewed_df.withColumn(
        "tile", F.floor(10 * (native_row_number - 1) / size) + 1
    ).groupBy("tile")
    assert_same_rows(
        partial_aggs_df.groupBy("tile").sum("row_count", "ids"),
        expected_tiles.agg(F.count("*"), F.sum("id")),
    )
    assert partial_aggs_df.count() <= max(3, size / 10)
