import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from coverstar.plans.quality.audit import audit_sample, stratified_sample
from coverstar.plans.quality.expectations import apply_expectations, read_expectations
from coverstar.plans.quality.feeds import compute_premium_claim_ratios
from coverstar.plans.quality.profile import approx_frequent_values, find_frequent_values
from coverstar.plans.quality.raw_files import read_csv_by_header
from coverstar.plans.quality.rejects import (
    REJECTED_ROWS,
    VALID_ROWS,
    quarantine_rejects,
)
from coverstar.plans.quality.suggestions import suggest_quality_rules
from coverstar.sources.csv_lines import NUMBER_COLUMNS
from coverstar.sources.store import TableStore
from coverstar.sources.tables import read_table
from tests.helpers import (
    BATCH_TS,
    RUN_TIME,
    make_df,
    run_query,
    make_raw_row,
    collect_sorted_rows,
    collect_values,
    write_tables,
)


def test_every_row_is_stored_as_valid_or_rejected(spark, odd_dir, tmp_path):
    quarantine_rejects(spark, odd_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    expected_pdf = run_query("FROM checked_rows", odd_dir)
    assert collect_values(store.read(VALID_ROWS), "src_id") == sorted(
        expected_pdf.src_id[expected_pdf.is_valid]
    )
    assert collect_values(store.read(REJECTED_ROWS), "src_id") == sorted(
        expected_pdf.src_id[~expected_pdf.is_valid]
    )


def test_premium_claim_ratio_bounds_are_inclusive(spark):
    amounts = [
        ("0.07", "0.70"),
        ("0.06", "0.70"),
        ("2.20", "0.22"),
        ("2.21", "0.22"),
        ("0.30", "3.00"),
    ]
    payments = [
        {"payment_id": n, "policy_id": n, "amount": Decimal(premium_amount)}
        for n, (premium_amount, _) in enumerate(amounts)
    ]
    claims = [
        {"claim_no": n, "policy_id": n, "claim_amount": Decimal(claim_amount)}
        for n, (_, claim_amount) in enumerate(amounts)
    ]
    ratios_df = compute_premium_claim_ratios(
        make_df(spark, payments, "premium_payments"),
        make_df(spark, claims, "claim_reports"),
    )
    assert collect_values(ratios_df, "verdict", "policy_id") == [
        None,
        "too_low",
        None,
        "too_high",
        None,
    ]


def test_approx_frequent_values_are_within_error_bounds(spark, data_dir):
    raw_pdf = run_query("FROM raw_rows", data_dir)
    approx_counts = {
        (column, value): count
        for column, value, count in collect_sorted_rows(
            approx_frequent_values(spark, data_dir)
        )
    }
    exact_counts = {
        (column, value): count
        for column in NUMBER_COLUMNS
        for value, count in raw_pdf[column].value_counts().items()
        if math.isfinite(value)
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(raw_pdf)
    } <= set(approx_counts)
    assert all(
        exact_counts[key] >= 0.005 * len(raw_pdf) >= abs(exact_counts[key] - count)
        for key, count in approx_counts.items()
    )


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id < 1000 THEN 0D WHEN id >= 199000 THEN -0D WHEN id < 1999 THEN 7 ELSE id END AS x"
    [(column, value, count)] = collect_sorted_rows(
        find_frequent_values(spark.range(200_000).selectExpr(value_expr))
    )
    assert (column, value) == ("x", 0.0)
    assert abs(count - 2000) <= 1000


def test_audit_sample_selects_one_percent_of_each_stratum(spark, data_dir):
    sample_pdf = audit_sample(spark, data_dir).toPandas()
    stratum_size_query = "SELECT *, count(*) OVER (PARTITION BY region, charges_bucket) AS stratum_rows FROM valid_rows"
    valid_pdf = run_query(stratum_size_query, data_dir)
    strata_columns = ["region", "charges_bucket"]
    assert sample_pdf.src_id.is_unique
    assert len(sample_pdf.merge(valid_pdf, on=list(sample_pdf.columns))) == len(
        sample_pdf
    )
    assert (
        sample_pdf.groupby(strata_columns).size().to_dict()
        == np.ceil(valid_pdf.groupby(strata_columns).size() / 100).to_dict()
    )


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order(spark):
    population_df = spark.range(100_000).withColumn("stratum", F.lit("all"))
    sampled_ids, repartitioned_ids, reseeded_ids = (
        collect_values(stratified_sample(df, ["stratum"], "id", 100, seed), "id")
        for df, seed in (
            (population_df, 1),
            (population_df.repartition(5), 1),
            (population_df, 2),
        )
    )
    assert sampled_ids == repartitioned_ids != reseeded_ids
    assert len(sampled_ids) == 1000
    assert 440 < sum(row_id < 50_000 for row_id in sampled_ids) < 560


def test_suggested_rules_pass_on_history_and_fail_on_corrupted_batch(spark, tmp_path):
    def make_valid_row(src_id, batch_ts):
        return make_raw_row(
            src_id, batch_ts=batch_ts, age=20 + src_id % 50, region=f"office {src_id}"
        )

    historical_rows = [make_valid_row(src_id, BATCH_TS) for src_id in range(3000)] + [
        make_raw_row(-1, age=999, smoker="maybe")
    ]
    corrupted_fields = {"bmi": None, "smoker": "n", "charges": 400_000.0}
    corrupted_rows = [
        make_valid_row(src_id, RUN_TIME) | corrupted_fields
        for src_id in range(3000, 3100)
    ]
    latest_rows = corrupted_rows + [
        make_valid_row(src_id, RUN_TIME) for src_id in range(3100, 4000)
    ]
    manual_rules = [{"rule_id": 40, "column_name": "age", "kind": "between"}]
    data_dir = write_tables(
        tmp_path, raw_rows=historical_rows + latest_rows, quality_rules=manual_rules
    )

    suggestions_df = suggest_quality_rules(spark, data_dir)
    rules = {(rule.column_name, rule.kind): rule for rule in suggestions_df.collect()}

    failed_rules = {key for key, rule in rules.items() if rule.newest_verdict == "fail"}
    assert failed_rules == {
        ("bmi", "not_null"),
        ("smoker", "in_set"),
        ("smoker", "length"),
        ("charges", "between"),
    }
    assert rules["smoker", "in_set"].allowed == ["no"]
    assert ("region", "in_set") not in rules
    assert 69 <= rules["age", "between"].max_value < 80
    assert [key for key, rule in rules.items() if rule.hand_kept_rules] == [
        ("age", "between")
    ]
    assert min(rule.rule_id for rule in rules.values()) == 41

    expectations = read_expectations(
        suggestions_df.select(read_table(spark, data_dir, "quality_rules").columns)
    )
    results_df = apply_expectations(
        make_df(spark, historical_rows, "raw_rows"), expectations
    )
    assert set(collect_values(results_df, "verdict")) == {"pass"}


def test_fields_are_remapped_only_when_header_is_permutation_of_expected_columns(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "Charges,age,sex,bmi,children,region,smoker\n9.5,30,male,24,1,plains,no\n"
    )
    (tmp_path / "b.csv").write_text(
        "age,gender,bmi,children,region,smoker,charges\n40,male,24,1,no,plains,9.5\n"
    )
    assert collect_sorted_rows(
        read_csv_by_header(spark, str(tmp_path)).drop("file_id")
    ) == [
        (False, 40, "male", 24.0, 1, "no", "plains", 9.5, None),
        (True, 30, "male", 24.0, 1, "no", "plains", 9.5, None),
    ]
