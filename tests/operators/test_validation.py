import math

from coverstar.operators.enrichment import validate_and_clean, enrich
from coverstar.operators.validation import broken_rules, is_valid
from coverstar.sources.tables import read_table
from tests.helpers import (
    make_df,
    get_executed_plan,
    make_raw_row,
    collect_sorted_rows,
    setting,
    collect_values,
)

CASES = [
    ({}, ""),
    ({"age": 1, "bmi": 1e-9, "charges": 1e300}, ""),
    ({"age": 120, "sex": None, "children": None, "smoker": "", "region": " "}, ""),
    ({"age": 0}, "age_range"),
    ({"age": 121}, "age_range"),
    ({"age": None}, "age_missing"),
    ({"bmi": math.nan}, "bmi_missing"),
    ({"bmi": 0.0}, "bmi_range"),
    ({"bmi": math.inf}, "bmi_range"),
    ({"charges": math.nan}, "charges_missing"),
    ({"charges": -100.0}, "charges_range"),
    (
        {"age": 200, "charges": 0.0, "smoker": None, "region": None},
        "smoker_missing,region_missing,age_range,charges_range",
    ),
]


def test_row_is_valid_iff_no_rule_is_violated(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_row(src_id, **overrides)
            for src_id, (overrides, _) in enumerate(CASES)
        ],
        "raw_rows",
    )
    assert collect_values(raw_df, broken_rules(), "src_id") == [
        violations for _, violations in CASES
    ]
    assert collect_values(raw_df, is_valid(), "src_id") == [
        not violations for _, violations in CASES
    ]


def test_cleaning_lowercases_unicode_and_trims_only_spaces(spark):
    raw_df = make_df(
        spark,
        [make_raw_row(1, sex=" FEMALE ", smoker="Yes\t", region="  RÍO Verde\xa0")],
        "raw_rows",
    )
    assert collect_sorted_rows(
        validate_and_clean(raw_df).select("sex", "smoker", "region")
    ) == [("female", "yes\t", "río verde\xa0")]


def test_enrichment_adds_six_columns_and_preserves_duplicates(spark):
    raw_df = make_df(
        spark,
        [make_raw_row(1, age=19, bmi=27.9, smoker=" YES ", charges=16_000.0)] * 2,
        "raw_rows",
    )
    added_columns_df = enrich(raw_df).drop(*raw_df.columns)
    derived_columns = ["bmi_category", "age_group", "risk_score", "charges_bucket"]
    assert added_columns_df.columns == [
        *derived_columns,
        "ingestion_timestamp",
        "job_version",
    ]
    assert (
        collect_sorted_rows(added_columns_df)
        == [
            ("overweight", "young adult", 62.17, "high", "2026-06-24 12:00:00", "1.0.0")
        ]
        * 2
    )


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with setting(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            enrich(read_table(spark, sample_dir, "raw_rows")).select("risk_score")
        )
    pushed_filters, _, read_schema = plan.partition("PushedFilters")[2].partition(
        "ReadSchema"
    )
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNotNull(region)",
            "LessThanOrEqual(age,120)",
            "GreaterThan(charges,0.0)",
        )
    )
    assert "sex" not in read_schema
