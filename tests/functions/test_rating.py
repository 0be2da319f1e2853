import pytest

from coverstar.functions.rating import (
    AGE_GROUPS,
    BMI_CATEGORIES,
    CHARGE_TIERS,
    Bands,
    risk_score,
)
from tests.helpers import make_df, collect_sorted_rows

BOUNDARY_CASES = {
    BMI_CATEGORIES: {
        18.49: "underweight",
        18.5: "normal",
        24.99: "normal",
        25: "overweight",
        29.99: "overweight",
        30: "obese",
    },
    AGE_GROUPS: {
        24: "young adult",
        25: "adult",
        39: "adult",
        40: "middle_aged",
        59: "middle_aged",
        60: "senior",
    },
    CHARGE_TIERS: {
        4999.99: "low",
        5000: "medium",
        14999.99: "medium",
        15000: "high",
        29999.99: "high",
        30000: "very_high",
    },
}


@pytest.mark.parametrize("bands", BOUNDARY_CASES, ids=lambda bands: bands.name)
def test_boundary_value_belongs_to_upper_band(spark, bands):
    df = make_df(
        spark,
        [(float(value),) for value in BOUNDARY_CASES[bands]],
        f"{bands.source} double",
    )
    assert (
        dict(collect_sorted_rows(df.select("*", bands.label())))
        == BOUNDARY_CASES[bands]
    )


@pytest.mark.parametrize(
    "cuts, labels",
    [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c")), ((1, 1), ("a", "b", "c"))],
)
def test_rejects_invalid_band_definitions(cuts, labels):
    with pytest.raises(ValueError):
        Bands("band", "value", cuts, labels)


def test_computes_risk_score(spark):
    expected = [
        (19, 27.9, "yes", 62.17),
        (18, 33.77, "no", 13.73),
        (60, 25.84, "former smoker", 19.75),
        (5, 18.75, "no", 6.63),
    ]
    df = make_df(
        spark, [row[:3] for row in expected], "age int, bmi double, smoker string"
    )
    assert collect_sorted_rows(df.select("*", risk_score())) == sorted(expected)
