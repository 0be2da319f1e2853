from datetime import date, datetime, timedelta
from decimal import Decimal

from coverstar.plans.policies.claims import (
    join_claims_to_policy_as_of,
    find_resubmitted_bills,
)
from coverstar.plans.policies.currency import REJECTED_RESPONSES, load_currency_rates
from coverstar.plans.policies.dimension import (
    POLICIES,
    UNASSIGNED_RECORDS,
    merge_policy_load,
    build_policy_versions,
)
from coverstar.plans.policies.premiums import (
    PREMIUMS,
    REJECTED_PAYMENTS,
    find_payment_gaps,
    load_fact_premiums,
    compute_premium_balances,
)
from coverstar.sources.store import TableStore
from tests.helpers import (
    make_df,
    run_query,
    collect_sorted_rows,
    setting,
    collect_values,
    write_tables,
)

NEW_YEAR = datetime(2025, 1, 1)


def record(record_id, policy_id, day, status="active", **fields):
    updated_at = NEW_YEAR + timedelta(day)
    return {
        "record_id": record_id,
        "policy_id": policy_id,
        "updated_at": updated_at,
        "status": status,
        **fields,
    }


def test_late_and_replayed_loads_do_not_override_newer_updates_or_deletes(
    spark, tmp_path
):
    warehouse = TableStore(spark, str(tmp_path))
    first_batch = [
        record(1, 1, day=5),
        record(2, 2, day=5, status=" Deleted"),
        record(3, 3, day=5, status="deleted"),
    ]
    second_batch = [
        record(4, 1, day=4),
        record(5, 2, day=4),
        record(6, 3, day=6),
        record(7, None, day=1),
    ]
    for batch in (first_batch, second_batch, second_batch, first_batch):
        merge_policy_load(make_df(spark, batch, "policy_records"), warehouse)
    assert collect_sorted_rows(
        warehouse.read(POLICIES).select("policy_id", "record_id")
    ) == [(1, 1), (3, 6)]
    assert collect_values(warehouse.read(UNASSIGNED_RECORDS), "record_id") == [7]


def test_merges_small_load_into_dimension_too_large_to_broadcast(spark, tmp_path):
    warehouse = TableStore(spark, str(tmp_path))
    merge_policy_load(
        make_df(spark, [record(n, n, day=5) for n in range(1, 3001)], "policy_records"),
        warehouse,
    )
    changes = [
        record(-1, 1, day=6),
        record(-2, 2, day=4),
        record(-3, 3, day=6, status="deleted"),
        record(-4, 0, day=1),
    ]
    with setting(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        merge_policy_load(make_df(spark, changes, "policy_records"), warehouse)
    assert collect_values(warehouse.read(POLICIES), "record_id", "policy_id") == [
        -4,
        -1,
        2,
        *range(4, 3001),
    ]


def test_policy_versions_are_contiguous_across_partitions(spark):
    revisions = [
        record(day, 1, day, charges=float(day // 1500 % 2)) for day in range(16_000)
    ]
    records_df = make_df(spark, revisions, "policy_records")
    start_times = [NEW_YEAR + timedelta(day) for day in range(0, 16_000, 1500)]
    versions_df = build_policy_versions(records_df).select(
        "version_no", "valid_from", "valid_to"
    )
    assert collect_sorted_rows(versions_df) == list(
        zip(range(1, 12), start_times, [*start_times[1:], None])
    )


def test_resubmitted_bills_are_numbered_in_order_across_partitions(spark):
    bill = {"policy_id": 1, "claim_date": "20250101", "claim_amount": Decimal(5)}
    claims = [
        {"claim_no": n, "reported_at": NEW_YEAR - timedelta(n) if n else None, **bill}
        for n in range(9000)
    ]
    resubmissions_df = find_resubmitted_bills(
        make_df(spark, claims, "claim_reports")
    ).select("claim_no", "first_claim_no", "repeat_no")
    assert collect_sorted_rows(resubmissions_df) == [
        (n, 8999, 8999 - n) for n in range(8999)
    ]


def test_as_of_join_uses_policy_state_at_end_of_claim_date(spark):
    coverage_period = {"start_date": date(2025, 1, 1), "end_date": date(2025, 1, 3)}
    records = [
        record(1, 1, 1.999, **coverage_period),
        record(2, 1, 4, "deleted", **coverage_period),
    ]
    claims = [
        {"claim_no": day, "policy_id": 1, "claim_date": f"01/0{day}/2025"}
        for day in range(1, 6)
    ]
    joined_df = join_claims_to_policy_as_of(
        make_df(spark, claims, "claim_reports"),
        make_df(spark, records, "policy_records"),
    )
    assert collect_values(joined_df, "record_id", "claim_no") == [None, 1, 1, 1, 2]
    assert collect_values(joined_df, "covered", "claim_no") == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_payment_gap_exceeds_45_days_and_counts_only_claims_strictly_inside(spark):
    payments = [
        {"policy_id": 1, "amount": Decimal(1), "paid_at": NEW_YEAR + timedelta(day)}
        for day in (0, 45, 91)
    ]
    claims = [
        {
            "claim_no": day,
            "policy_id": 1,
            "claim_amount": Decimal(day),
            "reported_at": NEW_YEAR + timedelta(day),
        }
        for day in (10, 45, 46, 90, 90, 91, 200)
    ]
    gaps_df = find_payment_gaps(
        make_df(spark, payments, "premium_payments"),
        make_df(spark, claims, "claim_reports"),
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, date(2025, 2, 15), date(2025, 4, 2), 46, 2, Decimal(136))
    ]


def test_premium_balance_includes_coverage_and_payments_through_valuation_date(spark):
    policy = record(
        1, 1, 0, start_date=date(2025, 1, 1), end_date=date(2025, 12, 31), charges=730.0
    )
    payments = [
        {
            "payment_id": day,
            "policy_id": 1,
            "amount": Decimal(amount),
            "paid_at": NEW_YEAR + timedelta(day),
        }
        for day, amount in [(0, 60), (0, 60), (99, -10), (100, 60)]
    ]
    input_dfs = make_df(spark, payments, "premium_payments"), make_df(
        spark, [policy], "policy_records"
    )
    assert collect_sorted_rows(
        compute_premium_balances(*input_dfs, date(2025, 4, 10))
    ) == [(1, "active", None, 200.0, 50, 150.0, 75.0)]


def test_premium_load_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        load_fact_premiums(spark, odd_dir, str(tmp_path))
    facts_df, rejected_df = map(
        TableStore(spark, str(tmp_path)).read, (PREMIUMS, REJECTED_PAYMENTS)
    )
    assert collect_values(facts_df.union(rejected_df), "payment_id") == sorted(
        run_query("FROM payments", odd_dir).payment_id
    )
    assert set(collect_values(facts_df, "outcome")) == {"loaded"}
    assert "loaded" not in collect_values(rejected_df, "outcome")


def test_invalid_rate_responses_are_quarantined_with_rejection_reason(spark, tmp_path):
    # Synthetic API responses, most of them intentionally invalid.
    reason_by_response = {
        '{"base": "USD", "date": "2025-01-02", "rates": {"a": 1, "a": 3, "A ": 2, "b": "4", "c": 1e999}}': None,
        '{"base": "USD", "date": "2025-01-02", "rates": {"a": 9': "not_a_json_object",
        '{"base": "USD", "date": "2025-01-02", "rates": {"a": 9}},"x":1': "not_a_json_object",
        '{"base": "USD", "date": "2025-01-02", "rates": {"a": 9}},"end":true} junk': "not_a_json_object",
        '{"base": "USD", "date": "2025-01-02", "rates": {"a": 9}}] junk': "not_a_json_object",
        "<h1>Bad gateway</h1>": "not_a_json_object",
        '{"error": "too many requests"}': "no_rates",
        '{"base": "EUR", "date": "2025-01-02", "rates": {"a": 9}}': "other_base",
        '{"base": "USD", "date": "20250102", "rates": {"a": 9}}': "bad_date",
    }
    data_dir = write_tables(
        tmp_path / "in",
        rate_responses=[
            (n, NEW_YEAR, body) for n, body in enumerate(reason_by_response)
        ],
    )
    assert collect_sorted_rows(
        load_currency_rates(spark, data_dir, str(tmp_path / "out"))
    ) == [(date(2025, 1, 2), "A", 3.0, 0)]
    rejected_df = TableStore(spark, str(tmp_path / "out")).read(REJECTED_RESPONSES)
    assert (
        collect_values(rejected_df, "problem", "response_id")
        == list(reason_by_response.values())[1:]
    )
