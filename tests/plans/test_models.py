"""Validate models against NumPy reference fits or holdout data."""

import itertools
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverstar.plans.models import region_effects, tariff
from coverstar.plans.models.anomalies import flag_unusual_records
from coverstar.plans.models.pricing import (
    PRICING_EVALUATION,
    explain_charge_predictions,
    predict_charges,
)
from coverstar.plans.models.propensity import PROPENSITY_MODEL, claim_propensity_model
from coverstar.plans.models.risk_weights import refit_risk_weights
from coverstar.plans.models.segments import SEGMENT_CENTRES, customer_segments
from coverstar.plans.models.smoking import SMOKER_MODEL, impute_smoker
from coverstar.plans.models.tariff import RATING_FACTORS, balance_rating_factors
from coverstar.sources.store import TableStore
from tests.helpers import (
    BATCH_TS,
    RUN_TIME,
    assert_same_rows,
    make_df,
    run_query,
    make_raw_row,
    collect_sorted_rows,
    collect_values,
    write_tables,
)


def generate_population(num_rows: int) -> list[dict]:
    """Generate rows whose charges depend on age and smoking status, with the last 25% in the latest batch."""
    rng = np.random.default_rng(0)
    rows = []
    for src_id in range(num_rows):
        age = int(rng.integers(18, 70))
        is_smoker = rng.random() < 0.2
        charges = 2000 * np.exp(age / 30 + is_smoker + rng.normal(0, 0.1))
        features = {
            "age": age,
            "bmi": rng.normal(27, 3),
            "children": int(rng.integers(3)),
        }
        batch_ts = RUN_TIME if src_id >= 0.75 * num_rows else BATCH_TS
        rows.append(
            make_raw_row(
                src_id,
                **features,
                smoker=["no", "yes"][is_smoker],
                charges=charges,
                batch_ts=batch_ts,
            )
        )
    return rows


def test_refitted_weights_match_least_squares_solution(spark, data_dir):
    features_pdf = run_query(
        "SELECT 1 AS intercept, bmi, (smoker = 'yes')::INT AS smoker, age, charges FROM valid_rows",
        data_dir,
    )
    charges = features_pdf.pop("charges")
    coefficients, [rss], *_ = np.linalg.lstsq(features_pdf.astype(float), charges)
    r_squared = 1 - rss / (charges.var(ddof=0) * len(features_pdf))
    expected = [
        (term, coefficient, r_squared, len(features_pdf))
        for term, coefficient in zip(features_pdf.columns, coefficients)
    ]
    assert_same_rows(refit_risk_weights(spark, data_dir), expected, tolerance=1e-8)


@pytest.mark.parametrize(
    "change",
    [lambda row: {"smoker": "yes"}, lambda row: {"bmi": row["age"] * 0.1 + 20}],
)
def test_weights_are_null_when_design_matrix_is_rank_deficient(spark, tmp_path, change):
    weights_df = refit_risk_weights(
        spark,
        write_tables(
            tmp_path, raw_rows=[row | change(row) for row in generate_population(50)]
        ),
    )
    assert collect_sorted_rows(weights_df.drop("term")) == [(None, None, 50)] * 4


def test_constant_charges_yield_weights_with_null_r_squared(spark, tmp_path):
    weights_df = refit_risk_weights(
        spark,
        write_tables(
            tmp_path,
            raw_rows=[row | {"charges": 0.1} for row in generate_population(50)],
        ),
    )
    expected_weights = {"intercept": 0.1, "age": 0.0, "bmi": 0.0, "smoker": 0.0}
    assert_same_rows(
        weights_df,
        [(term, weight, None, 50) for term, weight in expected_weights.items()],
    )


def assert_balanced_product_of_stored_factors(spark, data_dir, store_dir):
    cells_pdf = balance_rating_factors(spark, data_dir, store_dir).toPandas()
    factors_df = TableStore(spark, store_dir).read(RATING_FACTORS)
    factors = {
        (column, value): factor
        for column, value, factor in collect_sorted_rows(factors_df)
    }
    valid_pdf = run_query(
        "SELECT *, smoker = 'yes' AS is_smoker FROM valid_rows", data_dir
    )
    rating_columns = ["age_group", "bmi_category", "is_smoker", "region"]
    observed_pdf = (
        valid_pdf.groupby(rating_columns).charges.agg(["size", "mean"]).reset_index()
    )
    assert_same_rows(
        cells_pdf.drop(columns="tariff").itertuples(index=False),
        observed_pdf.itertuples(index=False),
    )
    factor_product = 1.0
    for column in rating_columns:
        marginal_totals = (
            (cells_pdf.tariff * cells_pdf.row_count).groupby(cells_pdf[column]).sum()
        )
        np.testing.assert_allclose(
            marginal_totals, valid_pdf.groupby(column).charges.sum(), rtol=1e-9
        )
        factor_product *= np.array(
            [factors[column, str(value).lower()] for value in cells_pdf[column]]
        )
    np.testing.assert_allclose(cells_pdf.tariff, factor_product, rtol=1e-9)


def test_tariff_matches_observed_marginal_totals(spark, data_dir, tmp_path):
    assert_balanced_product_of_stored_factors(spark, data_dir, str(tmp_path))


def test_tariff_handles_collinear_factors(spark, tmp_path):
    rows = [
        make_raw_row(1, charges=0.01),
        make_raw_row(2, age=70, smoker="yes", charges=1e9),
        make_raw_row(3, bmi=40.0, region="islands"),
    ]
    data_dir = write_tables(tmp_path / "in", raw_rows=rows)
    assert_balanced_product_of_stored_factors(spark, data_dir, str(tmp_path / "out"))


def test_distributed_tariff_fit_is_balanced_with_many_regions(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tariff, "FEW_REGIONS", 3)
    assert_balanced_product_of_stored_factors(spark, sample_dir, str(tmp_path))


def test_predicted_charges_outperform_median_baseline_on_latest_batch(
    spark, sample_dir, tmp_path
):
    predictions_pdf = predict_charges(spark, sample_dir, str(tmp_path)).toPandas()
    valid_pdf = run_query("FROM valid_rows", sample_dir)
    is_latest = valid_pdf.batch_ts == valid_pdf.batch_ts.max()
    mae = (predictions_pdf.charges - predictions_pdf.predicted_charges).abs().mean()
    baseline_mae = (
        (predictions_pdf.charges - valid_pdf.charges[~is_latest].median()).abs().mean()
    )
    assert sorted(predictions_pdf.src_id) == sorted(valid_pdf.src_id[is_latest])
    assert mae < 0.4 * baseline_mae
    evaluation_df = TableStore(spark, str(tmp_path)).read(PRICING_EVALUATION)
    assert_same_rows(
        evaluation_df, [(len(predictions_pdf), mae, baseline_mae)], tolerance=0.01
    )


def test_predicted_charges_have_no_label_leakage_and_are_positive(spark, tmp_path):
    edge_case_fields = {
        "batch_ts": RUN_TIME,
        "sex": None,
        "children": None,
        "region": "unseen",
    }
    rows = [
        *generate_population(200),
        make_raw_row(-1, age=1, bmi=1e-9, **edge_case_fields),
        make_raw_row(-2, age=120, bmi=1e300, **edge_case_fields),
    ]
    relabelled_rows = [
        row | {"charges": 1.0} if row["batch_ts"] == RUN_TIME else row for row in rows
    ]
    original_predictions, relabelled_predictions = (
        collect_values(
            predict_charges(spark, write_tables(tmp_path / name, raw_rows=input_rows)),
            "predicted_charges",
            "src_id",
        )
        for name, input_rows in (("a", rows), ("b", relabelled_rows))
    )
    assert original_predictions == relabelled_predictions
    assert all(0 < prediction < 1e6 for prediction in original_predictions)


def test_high_cardinality_regions_each_get_a_distinct_effect(spark, tmp_path):
    def assign_region_and_charges(row):
        region_index = row["src_id"] % 120
        return row | {
            "region": f"r{region_index}",
            "charges": 1000
            * 1.03**region_index
            * (1.2 if row["smoker"] == "yes" else 1),
        }

    data_dir = write_tables(
        tmp_path,
        raw_rows=list(map(assign_region_and_charges, generate_population(4800))),
    )
    explanations_pdf = explain_charge_predictions(spark, data_dir).toPandas()
    mae = (explanations_pdf.charges - explanations_pdf.predicted_charges).abs().mean()
    assert (
        mae
        < 0.2
        * (explanations_pdf.charges - explanations_pdf.charges.median()).abs().mean()
    )
    assert explanations_pdf.region_effect.nunique() == 120
    scored_pdf = impute_smoker(spark, data_dir).toPandas()
    assert (
        (scored_pdf.smoker_probability > 0.5) == scored_pdf.known_smoker
    ).mean() > 0.95


def test_absorbed_region_effects_match_ridge_fit_with_one_hot_regions(
    spark, monkeypatch
):
    monkeypatch.setattr(region_effects, "PRIOR_ROWS", (3.0,))
    rows = [
        row | {"region": f"r{row['src_id'] ** 2 % 37}"}
        for row in generate_population(200)
    ]
    features = {"age": F.col("age"), "bmi": F.col("bmi")}
    fit = region_effects.fit_least_squares(
        make_df(spark, rows, "raw_rows"), features, F.col("charges")
    )
    regions, effects = zip(*collect_sorted_rows(fit.levels))
    design_matrix = np.array(
        [
            [1, row["age"], row["bmi"], *(row["region"] == name for name in regions)]
            for row in rows
        ]
    )
    penalty = np.diag([0, 0, 0, *[3] * len(regions)])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty,
        design_matrix.T @ [row["charges"] for row in rows],
    )
    actual = [
        *(fit.model.coefficients[name] for name in ("intercept", *features)),
        *effects,
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-3)


def test_predicted_charges_are_null_without_training_batches(spark, tmp_path):
    assert collect_sorted_rows(
        predict_charges(spark, write_tables(tmp_path, raw_rows=[make_raw_row(1)]))
    ) == [(1, 4000.0, None)]


def test_base_charges_and_feature_effects_sum_to_prediction(spark, data_dir):
    explanations_pdf = explain_charge_predictions(spark, data_dir).toPandas()
    total = explanations_pdf.base_charges + explanations_pdf.filter(like="_effect").sum(
        axis=1
    )
    np.testing.assert_allclose(total, explanations_pdf.predicted_charges, atol=1e-4)


def test_effects_are_attributed_to_predictive_features(spark, tmp_path):
    explanations_pdf = explain_charge_predictions(
        spark, write_tables(tmp_path, raw_rows=generate_population(2000))
    ).toPandas()
    assert (
        (explanations_pdf.smoker_effect > 0) == (explanations_pdf.smoker == "yes")
    ).all()
    assert explanations_pdf.age.corr(explanations_pdf.age_effect) > 0.95
    assert (
        explanations_pdf[
            ["bmi_effect", "children_effect", "sex_effect", "region_effect"]
        ]
        .abs()
        .mean()
        .max()
        < 300
    )


def test_smoker_classifier_has_high_auc_on_latest_batch(spark, sample_dir, tmp_path):
    scored_pdf = impute_smoker(spark, sample_dir, str(tmp_path)).toPandas()
    expected_pdf = run_query(
        """SELECT src_id FROM raw_rows
           WHERE age BETWEEN 1 AND 120 AND isfinite(bmi + charges) AND bmi > 0 AND charges > 0 AND region IS NOT NULL
           QUALIFY batch_ts = max(batch_ts) OVER () OR coalesce(lower(trim(smoker, ' ')), '') NOT IN ('yes', 'no')""",
        sample_dir,
    )
    smoker_scores, non_smoker_scores = (
        scored_pdf.smoker_probability[scored_pdf.known_smoker == label].values
        for label in (True, False)
    )
    auc = (smoker_scores[:, None] > non_smoker_scores).mean()
    assert sorted(scored_pdf.src_id) == sorted(expected_pdf.src_id)
    assert scored_pdf.smoker_probability.between(0, 1).all()
    assert auc > 0.95
    assert scored_pdf.dropna().smoker_probability.mean() == pytest.approx(
        scored_pdf.known_smoker.dropna().mean(), abs=0.03
    )
    model_metadata = TableStore(spark, str(tmp_path)).snapshot().notes[SMOKER_MODEL]
    assert model_metadata["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_smoker_probabilities_have_no_label_leakage(spark, tmp_path):
    rows = generate_population(200)
    relabelled_rows = [
        row | {"smoker": "yes"} if row["batch_ts"] == RUN_TIME else row for row in rows
    ]
    original_scores_df, relabelled_scores_df = (
        impute_smoker(spark, write_tables(tmp_path / name, raw_rows=input_rows)).drop(
            "known_smoker"
        )
        for name, input_rows in (("a", rows), ("b", relabelled_rows))
    )
    assert_same_rows(original_scores_df, relabelled_scores_df, tolerance=0)


def test_smoker_probability_is_null_without_smokers_in_training_data(spark, tmp_path):
    rows = [
        make_raw_row(1),
        make_raw_row(2, smoker=None),
        make_raw_row(3, smoker="yes", batch_ts=RUN_TIME),
    ]
    assert collect_sorted_rows(
        impute_smoker(spark, write_tables(tmp_path, raw_rows=rows))
    ) == [(2, None, None), (3, True, None)]


def test_claim_propensity_matches_maximum_likelihood_fit(spark, sample_dir, tmp_path):
    policies_pdf = run_query(
        """SELECT policy_id, least(end_date, DATE '2026-06-30') - start_date + 1 AS cover_days,
               EXISTS (FROM claims WHERE policy_id = p.policy_id AND claim_amount > 0) AS has_claim, age, bmi, smoker
           FROM latest_policies p
           WHERE age BETWEEN 1 AND 120 AND isfinite(bmi) AND bmi > 0 AND smoker IS NOT NULL
               AND end_date IS NOT NULL AND cover_days > 0""",
        sample_dir,
    )
    is_smoker = policies_pdf.smoker == "yes"
    design_matrix = np.c_[
        np.ones(len(policies_pdf)),
        policies_pdf.age,
        policies_pdf.bmi,
        np.log(policies_pdf.cover_days),
        is_smoker,
    ]
    coefficients = np.zeros(5)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        coefficients += np.linalg.solve(
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix,
            design_matrix.T @ (policies_pdf.has_claim - probabilities),
        )
    expected = zip(
        policies_pdf.policy_id,
        policies_pdf.cover_days,
        policies_pdf.has_claim,
        probabilities,
    )
    scored_df = claim_propensity_model(
        spark, sample_dir, str(tmp_path), valuation_day=date(2026, 6, 30)
    )
    assert_same_rows(scored_df, expected, tolerance=1e-8)
    model_df = TableStore(spark, str(tmp_path)).read(PROPENSITY_MODEL)
    assert sorted(collect_values(model_df, "coefficient")) == pytest.approx(
        sorted(coefficients)
    )


@pytest.mark.parametrize(
    "ages, claimants, expected",
    [
        ([30, 30, 30, 30], [0], [0.25] * 4),
        ([30, 40, 50, 60], [], [0.0] * 4),
        ([30, 40, 50, 60], [2, 3], [0.0, 0.0, 1.0, 1.0]),
        ([30, 30, 30, 60, 60], [0, 3], [1 / 3] * 3 + [0.5] * 2),
    ],
    ids=["all alike", "no claims", "separable", "bmi follows age"],
)
def test_claim_propensity_handles_degenerate_training_data(
    spark, tmp_path, ages, claimants, expected
):
    policy_fields = {
        "smoker": "no",
        "start_date": date(2026, 1, 1),
        "end_date": date(2099, 1, 1),
    }
    records = [
        {"record_id": n, "policy_id": n, "age": age, "bmi": age / 2, **policy_fields}
        for n, age in enumerate(ages)
    ]
    claims = [
        {"claim_no": n, "policy_id": n, "claim_amount": Decimal(1)} for n in claimants
    ]
    scored_df = claim_propensity_model(
        spark, write_tables(tmp_path, policy_records=records, claim_reports=claims)
    )
    assert collect_values(scored_df, "claim_probability", "policy_id") == pytest.approx(
        expected, abs=1e-6
    )


def test_segment_clustering_converges(spark, sample_dir, tmp_path):
    customers_pdf = run_query(
        """SELECT min(src_id) AS first_src_id, age, bmi, coalesce(children, 0) AS children, ln(avg(charges)) AS level
           FROM valid_rows GROUP BY age, sex, bmi, smoker, valid_rows.children ORDER BY 1""",
        sample_dir,
    ).set_index("first_src_id")
    segments_pdf = (
        customer_segments(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("first_src_id")
        .sort_index()
    )
    assert segments_pdf.index.equals(customers_pdf.index)
    np.testing.assert_allclose(np.log(segments_pdf.avg_charges), customers_pdf.level)

    scaled_pdf = (customers_pdf - customers_pdf.mean()) / customers_pdf.std(ddof=0)
    centroids_pdf = scaled_pdf.groupby(segments_pdf.segment).mean()
    sq_distances = ((scaled_pdf.values[:, None] - centroids_pdf.values) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_pdf)), segments_pdf.segment - 1
    ]
    assert list(centroids_pdf.index) == [1, 2, 3, 4, 5, 6]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() > 0.98
    assert assigned_sq_distances.sum() < 0.5 * (scaled_pdf.values**2).sum()
    assert TableStore(spark, str(tmp_path)).read(SEGMENT_CENTRES).count() == 6 * 4


@pytest.mark.parametrize(
    "bmis", [[20.0], [20.0, 21.0, 22.0], [20.0, 20.001, 20.002, 20.003, 20.004, 900.0]]
)
def test_segment_count_matches_distinct_point_count_up_to_k(spark, tmp_path, bmis):
    rows = [
        make_raw_row(n, bmi=bmi, sex=f"sex {sex}")
        for n, (bmi, sex) in enumerate(itertools.product(bmis, range(20)))
    ]
    segments = collect_values(
        customer_segments(spark, write_tables(tmp_path, raw_rows=rows)), "segment"
    )
    assert segments == sorted(list(range(1, len(bmis) + 1)) * 20)


def test_injected_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    anomalies = [
        make_raw_row(-3, age=19, bmi=27.0, charges=18_000.0),
        make_raw_row(-2, age=45, bmi=2.7, charges=9000.0),
        make_raw_row(
            -1, age=45, bmi=27.0, charges=9000.0, sex="plains", region="female"
        ),
    ]
    scored_df = flag_unusual_records(
        spark, write_tables(tmp_path, raw_rows=generate_population(3000) + anomalies)
    )
    reasons = dict(
        collect_sorted_rows(
            scored_df.where("is_unusual").select("src_id", "main_reason")
        )
    )
    assert scored_df.count() == 3003
    assert reasons == {-3: "charges", -2: "bmi", -1: "sex"}


def test_every_valid_row_has_finite_anomaly_score(spark, data_dir):
    scored_pdf = flag_unusual_records(spark, data_dir).toPandas()
    assert sorted(scored_pdf.src_id) == sorted(
        run_query("FROM valid_rows", data_dir).src_id
    )
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert scored_pdf.is_unusual.mean() < 0.1
