"""Test jobs on small inputs against hand-calculated results. The JSON payloads are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from coverstar.catalog import all_jobs
from tests.helpers import assert_same_rows, make_raw_row, write_tables

JOBS = all_jobs()
NAN, INF = math.nan, math.inf
HEADER = "age,sex,bmi,children,smoker,region,charges"
DAY1, DAY2, DAY3, DAY4, DAY5 = (datetime(2025, 1, day) for day in range(1, 6))


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(job, expected, options=None, **tables):
        assert_same_rows(
            JOBS[job](spark, write_tables(tmp_path, **tables), **options or {}),
            expected,
        )

    return run_and_compare


def numbered(*row_overrides):
    return [
        make_raw_row(number, **{"batch_ts": DAY1, **overrides})
        for number, overrides in enumerate(row_overrides)
    ]


def make_claim(claim_no, amount=None, **overrides):
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "claim_no": claim_no,
        "claim_amount": decimal_amount,
        "received_at": DAY1,
        **overrides,
    }


def make_payment(payment_id, amount=None, **overrides):
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "payment_id": payment_id,
        "amount": decimal_amount,
        "received_at": DAY1,
        **overrides,
    }


def make_january_payouts(*rows):
    return [
        (payout_id, claim_no, amount and Decimal(amount), day and date(2025, 1, day))
        for payout_id, (claim_no, amount, day) in enumerate(rows)
    ]


def make_policy_records(*rows):
    return [
        {"record_id": number, "policy_id": policy_id, **row}
        for number, (policy_id, row) in enumerate(rows)
    ]


def make_customer(customer_id, age=30, bmi=20.0, smoker="no", sex="male"):
    return customer_id, age, sex, bmi, smoker, 0, DAY1


def make_fact(
    claim_id, customer_id=1, region_id=1, charges=1.0, version="0.9", loaded_at=DAY1
):
    return claim_id, customer_id, region_id, charges, version, loaded_at


def test_validation_distinguishes_missing_from_out_of_range(check):
    valid = [{"age": 1}, {"age": 120, "region": "", "sex": None}]
    missing = [{"bmi": NAN, "age": 0}, {"smoker": None}]
    out_of_range = [{"age": 0}, {"age": 121}, {"charges": INF}]
    rows = numbered(*valid, *missing, *out_of_range, {"batch_ts": DAY2})
    check(
        "validation_metrics",
        [(DAY1, 7, 2, 5, 2, 3, 5 / 7), (DAY2, 1, 1, 0, 0, 0, 0.0)],
        raw_rows=rows,
    )


def test_header_check_classifies_csv_headers(check):
    unnormalized = '﻿ "AGE" ,\tsex' + HEADER[7:]
    reordered = "sex,age" + HEADER[7:]
    lines = [
        (1, " \t"),
        (1, unnormalized),
        (2, reordered),
        (3, f"{HEADER},"),
        (4, "age;sex,bmi"),
        (4, HEADER),
        (5, ""),
    ]
    expected = [
        (1, unnormalized, "ok", 0),
        (2, reordered, "reordered", 0),
        (3, f"{HEADER},", "mismatch", 0),
    ]
    check(
        "check_csv_headers",
        [*expected, (4, "age;sex,bmi", "mismatch", 6), (5, None, "empty", 7)],
        landed_files=[*((n, "a.csv", DAY1) for n in range(1, 6)), (6, "a.CSV", DAY1)],
        raw_lines=[(n, *line) for n, line in enumerate(lines)],
    )


def test_layer_reconciliation_accounts_for_every_line(check):
    lines = [
        "",
        HEADER,
        *["30,m,20,0,no,x,1.5"] * 2,
        "30,,20,0,no,x,10",
        " ",
        "0,m,20,0,no,x,100",
        HEADER,
    ]
    check(
        "reconcile_layers",
        [(1, 8, 3, 2, 1, 2, 13.0, 3.0), (2, 0, 0, 0, 0, 0, 0.0, 0.0)],
        landed_files=[(1, "a.csv", DAY1), (2, "b.csv", DAY1)],
        raw_lines=[(n, 1, line) for n, line in enumerate(lines)],
    )


def test_profile_statistics_exclude_nulls_and_non_finite_values(check):
    columns = {
        "age": [1, 1, 1, 5],
        "sex": ["m", "M", "\U0001f600é ", None],
        "bmi": [0.0, -0.0, NAN, -INF],
        "children": [None] * 4,
        "charges": [7.0, None, None, INF],
    }
    rows = numbered(*(dict(zip(columns, values)) for values in zip(*columns.values())))
    null_stats = (None,) * 4
    expected = [
        ("age", 0, 0, 2, 1.0, 5.0, 2.0, 2.0, None),
        ("sex", 1, 0, 3, *null_stats, 3),
        ("bmi", 0, 2, 1, 0.0, 0.0, 0.0, 0.0, None),
        ("children", 4, 0, 0, *null_stats, None),
        ("smoker", 0, 0, 1, *null_stats, 2),
        ("region", 0, 0, 1, *null_stats, 6),
        ("charges", 2, 1, 1, 7.0, 7.0, 7.0, None, None),
    ]
    check("profile_columns", expected, raw_rows=rows)


def test_batch_volume_and_lateness_thresholds_are_exclusive(check):
    hour = timedelta(hours=1)
    noon = DAY4 + timedelta(hours=12)
    sizes = {DAY1: 4, DAY4: 2, noon: 1, DAY5: 5}
    late_ts = DAY4 + hour + timedelta.resolution
    rows = [
        {"batch_ts": ts, "file_id": n}
        for n, (ts, size) in enumerate(sizes.items())
        for _ in range(size)
    ]
    expected = [
        (DAY1, 4, 0, DAY1 + hour, False, None, "normal"),
        (DAY4, 2, 2, late_ts, True, 4.0, "normal"),
        (noon, 1, 0, None, False, 3.0, "low"),
        (DAY5, 5, 0, None, False, 7 / 3, "high"),
    ]
    files = [(0, "a", DAY1 + hour), (1, "b", late_ts)]
    check(
        "batch_volume_monitor", expected, raw_rows=numbered(*rows), landed_files=files
    )


def test_drift_baseline_is_previous_batch_with_valid_rows(check):
    rows = numbered(
        {"age": 24}, {"batch_ts": DAY2, "age": 0}, {"batch_ts": DAY3, "age": 25}
    )
    unchanged = [
        (DAY3, feature, DAY1, 0.0, False)
        for feature in ("bmi_category", "charges_bucket")
    ]
    # One age bucket's share falls from 1/2 to 1/6, and another's rises by the same amount.
    check(
        "batch_drift",
        [(DAY3, "age_group", DAY1, 2 / 3 * math.log(3), True), *unchanged],
        raw_rows=rows,
    )


def test_batch_changes_detects_added_removed_and_changed_customers(check):
    before = [{"age": 1}, {"age": 2, "sex": None}, {"age": 3}, {"age": 4}]
    after = [
        {"age": 2, "sex": None, "region": " PLAINS"},
        {"age": 3},
        {"age": 3},
        {"age": 4, "charges": 4000.01},
    ]
    rows = numbered(
        *before, *({"batch_ts": DAY2, **row} for row in [*after, {"age": 5}])
    )
    changes = [
        (1, "removed", 1, 0),
        (3, "changed", 1, 2),
        (4, "changed", 1, 1),
        (5, "added", 0, 1),
    ]
    check(
        "batch_changes",
        [(DAY2, age, "female", 24.0, "no", 1, *rest) for age, *rest in changes],
        raw_rows=rows,
    )


def test_quality_report_deduplicates_redelivered_records(check):
    valid_claim = make_claim(1, 100, policy_id=1, claim_date=" 2024-02-29 ")
    claims = [
        valid_claim,
        valid_claim,
        make_claim(2, 0, claim_date="20240229"),
        make_claim(3, 5, policy_id=2),
    ]
    expected = [
        ("policy_id_null", 3, 1, False),
        ("claim_amount_null", 3, 0, True),
        ("claim_amount_range", 3, 1, False),
        ("date_format", 2, 1, False),
        ("duplicate_policy", 4, 2, False),
        ("premium_claim_ratio", 2, 1, False),
    ]
    policies = make_policy_records(
        (1, {}), (1, {}), (1, {}), (1, {"updated_at": DAY1}), (None, {}), (None, {})
    )
    payments = [
        make_payment(1, 1005, policy_id=1),
        make_payment(1, 1005, policy_id=1),
        make_payment(2, -5, policy_id=1),
    ]
    check(
        "quality_report",
        expected,
        claim_reports=claims,
        policy_records=policies,
        premium_payments=payments,
    )


def test_date_formats_match_only_valid_calendar_dates(check):
    date_strings = [
        None,
        "  ",
        "2024-02-29",
        " 0001-01-01",
        "12/31/2025",
        "20250105",
        "2025-02-29",
        "2025-3-7",
    ]
    claims = [make_claim(n, claim_date=text) for n, text in enumerate(date_strings)]
    expected = [
        ("missing", 2, 0.25, None, None),
        ("yyyy-MM-dd", 2, 0.25, date(1, 1, 1), date(2024, 2, 29)),
        ("MM/dd/yyyy", 1, 0.125, date(2025, 12, 31), date(2025, 12, 31)),
        ("yyyyMMdd", 1, 0.125, date(2025, 1, 5), date(2025, 1, 5)),
        ("unreadable", 2, 0.25, None, None),
    ]
    check("check_date_formats", expected, claim_reports=claims + claims[:3])


def test_duplicate_policy_check_reports_duplicates_and_conflicts_but_not_revisions(
    check,
):
    duplicates = [
        (1, {"status": "active", "bmi": NAN}),
        (1, {"status": " ACTIVE", "bmi": NAN}),
    ]
    conflicts = [
        (2, {"updated_at": DAY1, "charges": charges}) for charges in (1.0, 2.0, 1.0)
    ]
    policies = make_policy_records(
        *duplicates, *conflicts, (2, {"updated_at": DAY2}), (None, {}), (None, {})
    )
    check(
        "check_duplicate_policies",
        [(1, None, 2, 1, 0, 1), (2, DAY1, 3, 2, 2, 4)],
        policy_records=policies,
    )


def test_rescores_only_facts_with_unambiguous_customer(check):
    customers = [
        make_customer(1, 19, 27.9, "yes"),
        make_customer(1, 19, 27.9, " YES", "female"),
        make_customer(2),
        make_customer(2, age=31),
    ]
    facts = [
        make_fact(1, charges=5000.0),
        make_fact(1, charges=5000.0),
        make_fact(2, charges=NAN),
        make_fact(3, 2),
        make_fact(4, None),
    ]
    scored = [(1, 1, "medium", 62.17, "0.9", "1.0.0")] * 2 + [
        (2, 1, None, 62.17, "0.9", "0.9")
    ]
    unscored = [(3, 2, "low", None, "0.9", "0.9"), (4, None, "low", None, "0.9", "0.9")]
    check(
        "rescore_stored_facts",
        scored + unscored,
        wh_customers=customers,
        wh_claims=facts,
    )


def test_premium_conversion_uses_latest_rate_as_of_payment_date(check):
    format_body = '{{"base": "USD", "date": "2025-01-0{}", "rates": {{"EUR": {{"a": 1, "a": 2}}, "CAD": {}}}}}'.format
    responses = [
        (1, DAY3, format_body(2, 1.5)),
        (2, DAY2, format_body(2, 9)),
        (3, DAY5, format_body(5, 2)),
        (4, DAY5, format_body(4, 7) + ',"x":1'),
    ]
    cases = [
        ("cad ", DAY1, 10),
        ("cad ", DAY4, -10),
        ("CAD", DAY5, None),
        ("usd", None, 10),
        (None, DAY5, 10),
    ]
    payments = [
        make_payment(n, amount, currency=code, paid_at=ts)
        for n, (code, ts, amount) in enumerate(cases)
    ]
    expected = [
        (0, "CAD", None, None, None),
        (1, "CAD", DAY2.date(), 1.5, -15.0),
        (2, "CAD", DAY5.date(), 2.0, None),
        (3, "USD", None, 1.0, 10.0),
        (4, None, None, None, None),
    ]
    check(
        "convert_premiums",
        expected,
        premium_payments=payments * 2,
        rate_responses=responses,
    )


def test_cube_counts_all_joined_rows_and_distinct_customers(check):
    customers = [
        make_customer(1, smoker="no"),
        make_customer(1, smoker="no"),
        make_customer(2, smoker="Yes"),
        make_customer(3, age=0),
    ]
    facts = [
        make_fact(1, 1, charges=10.0),
        make_fact(2, 2, charges=40.0),
        make_fact(3, 3),
        make_fact(4, 2, charges=0.0),
        make_fact(5, 1, None),
    ]
    totals = [
        ("no", 2, 1, 20.0, 10.0),
        ("Yes", 1, 1, 40.0, 40.0),
        (None, 3, 2, 60.0, 20.0),
    ]
    group_keys = [
        (region, age, bmi)
        for region in ("a", None)
        for age in ("adult", None)
        for bmi in ("normal", None)
    ]
    expected = [(*key, *total) for key in group_keys for total in totals]
    check(
        "charges_cube",
        expected,
        wh_customers=customers,
        wh_regions=[(1, "a"), (None, "b")],
        wh_claims=facts,
    )


def test_tier_mix_uses_inclusive_lower_bounds_and_previous_batch_per_region(check):
    first_batch = [
        {"charges": charges} for charges in (4999.99, 5000.0, 15_000.0, 30_000.0)
    ]
    rows = numbered(
        *first_batch,
        {"batch_ts": DAY2, "region": "other"},
        {"batch_ts": DAY3, "region": " Plains"},
    )
    expected_later = [
        (DAY2, "other", 1, 0, 0, 0, 0.0, None),
        (DAY3, "plains", 1, 0, 0, 0, 0.0, 0.5),
    ]
    check(
        "charge_tier_mix",
        [(DAY1, "plains", 1, 1, 1, 1, 0.5, None), *expected_later],
        raw_rows=rows,
    )


def test_computes_smoker_surcharge_and_standard_error(check):
    samples = [
        ("yes", 16.0),
        (" YES", 24.0),
        ("no", 2.0),
        ("no", 8.0),
        ("former", 99.0),
    ]
    rows = numbered(
        *({"smoker": smoker, "charges": charges} for smoker, charges in samples),
        {"age": 60, "bmi": 30.0},
    )
    expected = [
        ("adult", "normal", 2, 2, 20.0, 5.0, 4.0, 5.0),
        ("senior", "obese", 0, 1, None, 4000.0, None, None),
    ]
    check("smoker_surcharge", expected, raw_rows=rows)


def test_percentiles_interpolate_and_include_duplicate_values(check):
    rows = numbered(
        *({"charges": charges} for charges in (10.0, 10.0, 20.0, 120.0)),
        {"smoker": "Yes", "charges": 7.0},
    )
    expected = [
        ("plains", False, 4, 10.0, 15.0, 45.0, 90.0, 117.0),
        ("plains", True, 1, *[7.0] * 5),
    ]
    check("charges_percentiles", expected, raw_rows=rows)


def test_outliers_are_strictly_outside_peer_group_iqr_bounds(check):
    charges = [69.0, 70.0, 100.0, *[105.0] * 5, 110.0, 120.0, 140.0, 141.0]
    rows = numbered(
        *({"charges": value} for value in charges), {"smoker": "yes", "charges": 1e6}
    )
    check(
        "charge_outliers",
        [(0, 69.0, 100.0, 110.0, "low"), (11, 141.0, 100.0, 110.0, "high")],
        raw_rows=rows,
    )


def test_correlations_exclude_null_children_pairwise(check):
    samples = [(10, 3.0, 1.0, 0), (20, 2.0, 3.0, 1), (30, 1.0, 2.0, None)]
    rows = numbered(
        *(
            dict(zip(("age", "bmi", "charges", "children"), sample))
            for sample in samples
        )
    )
    complete_pairs = [
        ("age", "bmi", 3, -1.0),
        ("age", "charges", 3, 0.5),
        ("bmi", "charges", 3, -0.5),
    ]
    children_pairs = [
        ("age", "children", 2, 1.0),
        ("bmi", "children", 2, -1.0),
        ("charges", "children", 2, 1.0),
    ]
    zero_variance_pairs = [
        (name, "smoker", 3, None) for name in ("age", "bmi", "charges")
    ] + [("children", "smoker", 2, None)]
    check(
        "factor_correlations",
        complete_pairs + children_pairs + zero_variance_pairs,
        raw_rows=rows,
    )


def test_rolling_loss_ratio_spans_twelve_calendar_months(check):
    january = datetime(2024, 1, 31)
    december = datetime(2024, 12, 1)
    next_january = DAY1
    policies = make_policy_records(
        (1, {"updated_at": DAY1, "region": " North"}), (1, {"region": "south"})
    )
    payments = [make_payment(1, 100, policy_id=1, paid_at=january)] * 2 + [
        make_payment(2, -5, policy_id=9, paid_at=DAY1)
    ]
    claims = [
        make_claim(n, 50, policy_id=1, reported_at=ts)
        for n, ts in enumerate((january, december, next_january))
    ]
    expected = [
        ("north", date(2024, 1, 1), 100, 50, 0.5, 0.5),
        ("north", date(2024, 12, 1), 0, 50, None, 1.0),
        ("north", date(2025, 1, 1), 0, 50, None, None),
        (None, date(2025, 1, 1), -5, 0, None, None),
    ]
    check(
        "monthly_loss_ratio",
        expected,
        policy_records=policies,
        premium_payments=payments,
        claim_reports=claims,
    )


def test_premium_is_earned_daily_through_valuation_day(check):
    coverage = {
        "start_date": date(2024, 1, 31),
        "end_date": date(2099, 1, 1),
        "charges": 730.0,
    }
    policies = make_policy_records(
        (1, coverage),
        (2, coverage | {"end_date": date(2024, 1, 31)}),
        (3, coverage | {"status": "Deleted "}),
    )
    months = [
        (None, date(2024, 1, 1), 2, 2, 4.0),
        (None, date(2024, 2, 1), 1, 29, 58.0),
    ]
    options = {"valuation_day": date(2024, 3, 2)}
    check(
        "earned_premium_by_month",
        [*months, (None, date(2024, 3, 1), 1, 2, 4.0)],
        options,
        policy_records=policies,
    )


def test_delivery_is_late_only_after_48_hours(check):
    claims = [
        make_claim(hours, reported_at=DAY1 - timedelta(hours=hours))
        for hours in (0, 48, 148)
    ] + [make_claim(1)]
    expected = [
        ("claim_reports", DAY1.date(), 4, 2, 1 / 3, 48.0, 128.0, 146.0),
        ("premium_payments", DAY1.date(), 1, 0, None, None, None, None),
    ]
    check(
        "feed_delivery_delays",
        expected,
        claim_reports=claims + claims[:2],
        premium_payments=[make_payment(1)],
    )


def test_renewal_retention_ignores_self_references_and_deleted_renewals(check):
    expired = {"end_date": DAY2.date(), "charges": 100.0}
    terms = [
        (1, expired),
        (2, expired | {"renews_policy_id": 2}),
        (3, expired),
        (4, expired | {"end_date": DAY3.date()}),
    ]
    renewals = [(n, {"renews_policy_id": 1, "charges": 11.0 * n}) for n in (10, 11)]
    policies = make_policy_records(
        *terms, *renewals, (12, {"renews_policy_id": 3, "status": "deleted"})
    )
    options = {"valuation_day": DAY3.date()}
    check(
        "renewal_retention",
        [(None, DAY1.date(), 3, 1, 1 / 3, 1.1)],
        options,
        policy_records=policies,
    )


def test_premium_due_accrues_daily_at_effective_rate(check):
    coverage = {"start_date": date(2025, 1, 1), "end_date": date(2025, 12, 31)}
    premiums = [
        (datetime(2025, 1, 9), 365.0),
        (datetime(2025, 6, 1), NAN),
        (datetime(2025, 12, 1, 23), 730.0),
    ]
    premiums.append((datetime(2026, 2, 1), 9999.0))
    policies = make_policy_records(
        *(
            (n, coverage | {"updated_at": ts, "charges": premium})
            for n in (1, 2)
            for ts, premium in premiums
        )
    )
    # Premium due: 334 days at $1 per day plus 31 days at $2 per day.
    payments = [
        make_payment(1, 396, policy_id=1, paid_at=DAY1),
        make_payment(2, 296, policy_id=2, paid_at=DAY1),
    ]
    expected = [(2, None, None, 396.0, 296, 100.0, 50.0)]
    options = {"valuation_day": date(2026, 6, 30)}
    check(
        "premium_arrears",
        expected,
        options,
        policy_records=policies,
        premium_payments=payments,
    )


def test_average_charge_change_decomposes_into_mix_and_price_effects(check):
    before = [
        {"charges": 10.0},
        {"smoker": "yes", "charges": 30.0},
        {"region": "gone"},
        {"batch_ts": DAY2, "age": 0},
    ]
    after = [{"smoker": " Yes", "charges": 45.0}] * 2 + [
        {"age": 60, "charges": 60.0},
        {"region": "new"},
    ]
    rows = numbered(*before, *({"batch_ts": DAY3, **row} for row in after))
    check(
        "charge_change_drivers",
        [(DAY3, "plains", 20.0, 50.0, 2.0, 1.25, 1)],
        raw_rows=rows,
    )


def test_claim_is_settled_once_cumulative_payouts_stay_at_or_above_claim_amount(check):
    claims = [make_claim(n, 100, reported_at=DAY2) for n in range(1, 5)] + [
        make_claim(5, 0),
        make_claim(6),
    ]
    reissued = [(1, 100, 1), (1, -100, 2), (1, 100, 4)]
    overpaid = [(2, 100, 1), (2, -100, 3), (2, 200, 3)]
    others = [
        (3, 40, 1),
        (3, 60, None),
        (5, 1, 1),
        (9, 2, 1),
        (None, 3, 1),
        (None, 4, 2),
        (8, None, 1),
    ]
    payouts = make_january_payouts(*reissued, *overpaid, *others)
    unsettled = [
        (3, 100, 40, "part_paid"),
        (4, 100, 0, "unpaid"),
        (5, 0, 1, "not_payable"),
    ]
    unsettled += [
        (6, None, 0, "not_payable"),
        (9, None, 2, "unknown_claim"),
        (None, None, 7, "unknown_claim"),
    ]
    settled = [
        (1, 100, 100, "settled", DAY4.date(), 2),
        (2, 100, 200, "overpaid", DAY1.date(), -1),
    ]
    expected = settled + [(*row, None, None) for row in unsettled]
    check(
        "reconcile_claim_payouts",
        expected,
        claim_reports=claims * 2,
        claim_payouts=payouts * 2,
    )


def test_double_payouts_exclude_instalments_and_fully_recovered_amounts(check):
    duplicates = [(1, 100, 1), (1, 100, 2)]
    instalments = [(2, 50, 1), (2, 50, 2)]
    recovered = [(3, 100, 1), (3, 100, 2), (3, -100, 3)]
    partially_recovered = [(4, 100, 1), (4, 100, 3), (4, -70, 4)]
    payouts = make_january_payouts(
        *duplicates,
        *instalments,
        *recovered,
        *partially_recovered,
        (9, 5, 1),
        (9, 5, 2),
    )
    expected = [(1, 100, 2, 0, DAY2.date(), 100), (4, 100, 2, 0, DAY3.date(), 30)]
    check(
        "double_payouts",
        expected,
        claim_reports=[make_claim(n, 100) for n in range(1, 5)],
        claim_payouts=payouts * 2,
    )


def test_unpaid_claims_are_aged_as_of_valuation_day(check):
    claims = [
        make_claim(n, 100, reported_at=ts)
        for n, ts in enumerate((DAY1, DAY2, DAY2, DAY2, datetime(2025, 2, 2)))
    ]
    payouts = [
        *make_january_payouts((1, 40, 5), (2, 100, 5), (3, -10, 5)),
        (9, 0, Decimal(100), date(2025, 2, 2)),
    ]
    expected = [(None, "31-60", 1, 100), (None, "0-30", 2, 160)]
    options = {"valuation_day": date(2025, 2, 1)}
    check(
        "unpaid_claims_aging",
        expected,
        options,
        claim_reports=claims * 2,
        claim_payouts=payouts,
    )


INVALID_WAREHOUSE = {
    "wh_customers": [
        make_customer(1),
        make_customer(1),
        make_customer(2, bmi=NAN, sex="é" * 10),
        make_customer(None, smoker="never "),
    ],
    "wh_regions": [(1, "a"), (1, "b"), (2, "a"), (3, "b")],
    "wh_claims": [
        *(
            make_fact(1, charges=9.0),
            make_fact(1, charges=2.0, loaded_at=DAY3),
            make_fact(2, 2, 9, loaded_at=DAY2),
        ),
        *(
            make_fact(2, loaded_at=DAY4),
            make_fact(3, None, charges=NAN, version=None),
            make_fact(4, 1, 2),
        ),
    ],
}


def test_warehouse_checks_detect_each_constraint_violation(spark, tmp_path, check):
    key_violations = [
        ("wh_customers", "customer_id", 1, None, 2, 1),
        ("wh_customers", "customer_id", None, None, 1, 1),
    ]
    key_violations += [("wh_regions", "region_id", 1, None, 2, 2)]
    key_violations += [("wh_regions", "region_name", None, n, 2, 2) for n in "ab"]
    key_violations += [
        ("wh_claims", "claim_id", claim_id, None, 2, 2) for claim_id in (1, 2)
    ]
    check("check_unique_keys", key_violations, **INVALID_WAREHOUSE)
    check(
        "check_foreign_keys",
        [("customer_id", None, 1, 0.0), ("region_id", 9, 1, 1.0)],
        **INVALID_WAREHOUSE,
    )
    lengths = [("wh_customers", "sex", 10, 0, 10), ("wh_customers", "smoker", 5, 1, 6)]
    lengths += [
        ("wh_regions", "region_name", 50, 0, 1),
        ("wh_claims", "job_version", 10, 0, 3),
    ]
    check("check_text_lengths", lengths, **INVALID_WAREHOUSE)
    null_violations = [
        ("wh_customers", "customer_id", 4),
        ("wh_claims", "customer_id", 6),
        ("wh_claims", "job_version", 6),
    ]
    failed_df = JOBS["check_not_null"](spark, str(tmp_path)).filter("NOT passed")
    assert_same_rows(
        failed_df, [(*violation, 1, False) for violation in null_violations]
    )


@pytest.mark.parametrize("fact_loads", [1, 4])
def test_constraints_apply_only_to_rows_passing_earlier_constraints(check, fact_loads):
    customers = [
        (1, "loaded", 20.0),
        (1, "repeated_key", 20.0),
        (2, "null_value", NAN),
        (None, "null_value", 20.0),
    ]
    regions = [
        (1, "loaded", "a"),
        (1, "repeated_key", "b"),
        (2, "repeated_name", "a"),
        (3, "loaded", "b"),
    ]
    facts = [
        (1, "loaded", 9.0),
        (1, "repeated_key", 2.0),
        (2, "no_customer", 1.0),
        (2, "loaded", 1.0),
    ]
    facts += [(3, "null_value", NAN), (4, "no_region", 1.0)]
    expected = [
        *(
            ("dim_customers", row_id, outcome, bmi, None, None)
            for row_id, outcome, bmi in customers
        ),
        *(
            ("dim_regions", row_id, outcome, None, name, None)
            for row_id, outcome, name in regions
        ),
        *(
            ("fact_claims", row_id, outcome, None, None, charges)
            for row_id, outcome, charges in facts
        ),
    ]
    check(
        "enforce_warehouse_constraints",
        expected,
        {"fact_loads": fact_loads},
        **INVALID_WAREHOUSE,
    )
