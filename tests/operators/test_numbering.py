import random

import pytest
from pyspark.sql import functions as F

from coverstar.operators.numbering import RowNumbering
from tests.helpers import (
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    setting,
    collect_values,
)

_RNG = random.Random(0)
ID_CASES = {
    "none": [],
    "around block edges": [
        boundary + offset
        for boundary in (-(2**24), -(2**12), 0, 2**12, 2**24)
        for offset in (-1, 0)
    ],
    "dense runs": [
        start + offset
        for start in (-70_000, 10**11, 3 * 10**11)
        for offset in range(0, 140_000, 37)
    ],
    "spread over 64 bits": [
        -(2**63),
        2**63 - 1,
        *{_RNG.randrange(-(2**63) + 1, 2**63 - 1) for _ in range(6000)},
    ],
    "more blocks than one group": [step * 40_000 for step in range(-4000, 9000)],
}


@pytest.mark.parametrize("case", ID_CASES)
def test_assigns_consecutive_row_numbers_in_sort_order(spark, case):
    ids = _RNG.sample(ID_CASES[case], len(ID_CASES[case]))
    df = make_df(spark, zip(ids), "id bigint")
    numbering = RowNumbering.of(df, "id")
    row_numbers = collect_values(
        numbering.apply(df, "number", after=2**40), "number", "id"
    )
    assert row_numbers == [2**40 + rank for rank in range(1, len(ids) + 1)]
    assert numbering.row_count == len(ids)


def test_left_join_reuses_numbering_shuffle(spark):
    df = make_df(spark, zip([5000, 3, 1, 2]), "id bigint")
    names_df = make_df(
        spark, [(0, "unasked"), (2, "two"), (5000, "far")], "id bigint, name string"
    )
    numbered_df = RowNumbering.of(df, "id").apply(df, "number", beside=names_df)
    assert get_executed_plan(numbered_df).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(numbered_df) == [
        (1, None, 1),
        (2, "two", 2),
        (3, None, 3),
        (5000, "far", 4),
    ]


def test_shuffles_once_and_spreads_rows_across_all_partitions(spark):
    df = spark.range(1_000_000)
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = RowNumbering.of(df, "id").apply(df, "number")
        assert get_executed_plan(numbered_df).count("Exchange hashpartitioning") == 1
        partition_sizes = collect_values(
            numbered_df.groupBy(F.spark_partition_id()).agg(
                F.count("number").alias("rows")
            ),
            "rows",
        )
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 200_000
