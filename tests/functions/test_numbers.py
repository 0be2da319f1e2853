import math

import pytest
from pyspark.sql import functions as F

from coverstar.functions.numbers import round_to_hundredths
from tests.helpers import make_df

EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    5e-324,
    1.005,
    -1.005,
    9_999_999.995,
    1e15 + 0.125,
    1.7e308,
]


def count_rounding_mismatches(df) -> int:
    return df.filter(
        ~round_to_hundredths(F.col("value")).eqNullSafe(F.round("value", 2))
    ).count()


@pytest.mark.parametrize(
    "value",
    [
        "(id - 100000) / 1000",
        "id / 1000 * 0.3D + id % 120 * 0.2D",
        "pow(1.0002D, id) + 0.005D",
    ],
)
def test_round_to_hundredths_matches_spark_on_ties_and_non_ties(spark, value):
    assert (
        count_rounding_mismatches(spark.range(200_000).selectExpr(f"{value} AS value"))
        == 0
    )


def test_round_to_hundredths_matches_spark_on_edge_cases(spark):
    assert (
        count_rounding_mismatches(make_df(spark, zip(EDGE_CASE_VALUES), "value double"))
        == 0
    )
