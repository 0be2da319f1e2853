import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverstar.operators import copies
from coverstar.operators.as_of import join_as_of
from coverstar.operators.joins import (
    fits_broadcast,
    join_dimension,
    with_size_stats,
    add_key_aggregates,
)
from coverstar.operators.latest import latest_per_key, deduplicate_consistent_keys
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    setting,
    collect_values,
)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, how, null_safe):
    rng = random.Random(0)
    fact_rows = [
        (row_id, rng.choice([1.0, 1.0, 2.0, None, math.nan, -0.0, rng.randrange(500)]))
        for row_id in range(3000)
    ]
    fact_df = make_df(spark, fact_rows, "id bigint, key double")
    dim_rows = [
        (1.0, "hot"),
        (1.0, "hot again"),
        (None, "null"),
        (math.nan, "nan"),
        (0.0, "zero"),
        (77.0, "rare"),
    ]
    dim_df = make_df(spark, dim_rows, "key float, name string")
    expected_df = fact_df.join(
        dim_df,
        fact_df.key.eqNullSafe(dim_df.key) if null_safe else fact_df.key == dim_df.key,
        how,
    )
    assert_same_rows(
        join_dimension(fact_df, dim_df, ["key"], how, null_safe),
        expected_df.drop(dim_df.key),
    )


def test_join_spreads_hot_key_across_partitions(spark, no_broadcast):
    df = spark.range(80_000).withColumn("key", F.expr("if(id < 40000, 0, id)"))
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(
            df, spark.range(80_000).selectExpr("id AS key", "id AS value"), ["key"]
        )
        partition_sizes = collect_values(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("value").alias("rows")
            ),
            "rows",
        )
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 16_000


def test_join_spreads_exact_duplicates_across_partitions(spark, no_broadcast):
    df = spark.range(0, 80_000, 1, 40).select(F.expr("if(id % 2 = 0, 0, id) AS key"))
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(
            df, spark.range(80_000).selectExpr("id AS key", "id AS value"), ["key"]
        )
        partition_sizes = collect_values(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("value").alias("rows")
            ),
            "rows",
        )
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) < 20_000


def test_key_aggregates_match_window_without_partition_skew(spark):
    df = spark.range(0, 20_000, 1, 8).withColumn(
        "key", F.expr("if(id % 2 = 0, NULL, id % 3001)")
    )
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = add_key_aggregates(df, ["key"], least=F.min("id"))
        assert (
            max(
                collect_values(
                    result_df.groupBy(F.spark_partition_id()).agg(
                        F.count("least").alias("rows")
                    ),
                    "rows",
                )
            )
            < 4000
        )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.withColumn("least", F.min("id").over(Window.partitionBy("key")))
    )


def test_expand_duplicates_restores_rows_and_splits_large_counts_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "MAX_COPIES_PER_TASK", 100)
    df = make_df(spark, [(None,)] * 5003 + [(1,)] * 100 + [(2,)], "key int")
    expanded_df = copies.expand_duplicates(copies.deduplicate_with_counts(df))
    assert collect_sorted_rows(expanded_df) == collect_sorted_rows(df)
    assert (
        max(
            collect_values(expanded_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        < 1500
    )


def test_broadcasts_dimension_only_when_known_to_be_small(spark):
    large_df = spark.range(5_000_000)
    small_df = large_df.select(F.shiftright("id", 20).alias("id")).distinct()
    assert not fits_broadcast(small_df)
    assert "BroadcastHashJoin" not in get_executed_plan(
        join_dimension(spark.range(10), large_df, ["id"], "left_anti")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        join_dimension(spark.range(10), with_size_stats(small_df), ["id"], "left_anti")
    )


def test_as_of_join_matches_latest_state_on_or_before_each_date(spark):
    rng = random.Random(2)

    def generate_events(count):
        days = [None, *(date(2025, 1, 1) + timedelta(n) for n in range(15))]
        return [
            (event_id, rng.choice([None, 1, 1, 2, 3]), rng.choice(days))
            for event_id in range(count)
        ]

    events = generate_events(200)
    states = generate_events(40)
    joined_df = join_as_of(
        make_df(spark, events, "id int, key int, day date"),
        make_df(spark, states, "state int, key int, since date"),
        *("key", "day", "since", ["state"]),
    )

    def get_latest_state(key, day):
        key_states = [
            (since, state)
            for state, state_key, since in states
            if key and since and state_key == key
        ]
        candidates = [
            (since, state) for since, state in key_states if day and since <= day
        ]
        return max(candidates, default=(None, None))

    assert_same_rows(joined_df, [(*row, *get_latest_state(*row[1:])) for row in events])


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    records = [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None), (2, None, 3, "c")]
    df = make_df(spark, records, "k int, t int, n int, v string")
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["t", "n"])) == [
        (1, 5, 2, None),
        (2, None, 3, "c"),
    ]


def test_deduplication_keeps_only_keys_with_identical_rows(spark):
    df = make_df(
        spark,
        [(1, math.nan), (1, math.nan), (2, None), (2, 1.0), (3, None), (None, 1.0)],
        "k int, v double",
    )
    assert_same_rows(deduplicate_consistent_keys(df, "k"), [(1, math.nan), (3, None)])
