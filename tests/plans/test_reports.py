import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from coverstar.plans.reports.distribution import rank_customers
from coverstar.plans.reports.export import read_export, write_export
from coverstar.plans.reports.regions import region_report
from coverstar.plans.reports.reserving import apply_chain_ladder
from coverstar.plans.reports.risk import top_risk_customers
from coverstar.plans.reports.sketches import (
    CUSTOMER_SKETCHES,
    QUANTILE_POINTS,
    approx_charge_quantiles,
    approx_distinct_customers,
)
from coverstar.sources.store import TableStore
from coverstar.sql import with_shared_views
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    run_query,
    collect_sorted_rows,
    run_sql,
    collect_values,
)


def test_region_report_is_sorted_and_counts_every_join_match(spark):
    charges = [(1, 10.0), (1, math.nan), (2, 10.0), (3, None), (4, 99.0), (None, 99.0)]
    facts_df = make_df(spark, charges, "region_id int, charges double")
    regions_df = make_df(
        spark, [(1, "b"), (1, "b"), (2, "a"), (3, None), (None, "c")], "wh_regions"
    )
    assert region_report(facts_df, regions_df).collect() == [
        ("a", 10.0, 1, 1),
        ("b", 10.0, 4, 2),
        (None, None, 1, 3),
    ]


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    strings = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb\r",
        "\\",
        "\\N",
        "\\\\N",
        "#a",
        "\ta",
    ]
    strings += ["\ufeffé", "x" * 9999]
    numbers = [None, math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2]
    timestamps = [None, datetime.min, datetime.max]
    rows = [
        (text, numbers[n % 6], timestamps[n % 3], text)
        for n, text in enumerate(strings)
    ]
    original_df = make_df(
        spark, rows, "first string, number double, moment timestamp_ntz, last string"
    )

    write_export(original_df, str(tmp_path / "export"))

    assert_same_rows(
        read_export(spark, str(tmp_path / "export"), original_df.schema),
        rows,
        tolerance=0,
    )
    assert all(
        part_file.read_text().startswith("first,number,moment,last\n")
        for part_file in tmp_path.glob("export/*.csv")
    )
    with pytest.raises(AnalysisException):
        write_export(original_df, str(tmp_path / "export"))


def test_ranking_breaks_ties_by_id_and_cumulative_share_reaches_one(spark):
    ranked_df = rank_customers(
        spark.range(9000).selectExpr("id AS customer_id", "0.1D AS charges")
    )
    assert collect_values(ranked_df, "customer_id", "place") == list(range(9000))
    cumulative_shares = collect_values(ranked_df, "running_share", "place")
    assert cumulative_shares == sorted(cumulative_shares)
    assert cumulative_shares[-1] == 1


def test_chain_ladder_projects_recent_months_from_historical_development(spark):
    incremental_claims = {1: [100, 50, 15], 2: [200, 100], 3: [40]}
    cells = [
        (date(2026, month, 1), lag, Decimal(amount))
        for month, amounts in incremental_claims.items()
        for lag, amount in enumerate(amounts)
    ]
    triangle_df = make_df(
        spark, cells, "service_month date, lag_months int, claim_total decimal(22,2)"
    )
    assert collect_values(
        apply_chain_ladder(triangle_df, date(2026, 3, 31)), "reserve", "age_months"
    ) == pytest.approx([26, 30, 0])
    without_tail_df = apply_chain_ladder(
        triangle_df, date(2026, 3, 31), development_months=1
    )
    assert collect_values(without_tail_df, "reserve", "age_months") == pytest.approx(
        [20, 0, 0]
    )


def test_top_customers_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(top_risk_customers(spark, sample_dir))
    limit_nodes = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert limit_nodes[-1].endswith("100, Partial")


def test_approx_distinct_customers_is_within_five_percent(spark, data_dir, tmp_path):
    exact_query = """SELECT batch_ts, region, count(*), count(DISTINCT (age, sex, bmi, smoker, children))
               FROM valid_rows GROUP BY CUBE (batch_ts, region)"""
    estimates = collect_sorted_rows(
        approx_distinct_customers(spark, data_dir, str(tmp_path))
    )
    for estimate, expected in zip(
        estimates,
        collect_sorted_rows(run_sql(with_shared_views(exact_query), data_dir)),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])
    assert (
        max(
            map(
                len,
                collect_values(
                    TableStore(spark, str(tmp_path)).read(CUSTOMER_SKETCHES),
                    "customers",
                ),
            )
        )
        < 17_000
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    valid_pdf = run_query("FROM valid_rows", data_dir)
    charges_by_region = {None: valid_pdf.charges.values} | {
        region: group.values for region, group in valid_pdf.groupby("region").charges
    }
    estimates = collect_sorted_rows(approx_charge_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == collect_sorted_rows(
        (region, percentile)
        for region in charges_by_region
        for percentile in QUANTILE_POINTS
    )
    for region, percentile, row_count, estimate in estimates:
        charges = charges_by_region[region]
        assert row_count == len(charges) and estimate in charges
        assert np.sum(charges < estimate) <= (percentile / 100 + 0.001) * row_count + 1
        assert np.sum(charges <= estimate) >= (percentile / 100 - 0.001) * row_count - 1
