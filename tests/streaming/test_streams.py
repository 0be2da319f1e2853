"""Test the stored output of the streaming jobs after each input batch, restarting the query between batches."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from inspect import getmodule
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coverstar.errors import CoverstarError
from coverstar.paths import SharedPath
from coverstar.plans.daily.ingest import ingest_raw_files
from coverstar.plans.warehouse.star import CUSTOMERS, FACTS, REGIONS
from coverstar.sources.raw_folder import RawFolder
from coverstar.sources.store import Release, Snapshot, TableStore
from coverstar.sources.tables import SCHEMAS
from coverstar.streaming import sink
from coverstar.streaming.active_policies import ACTIVE_POLICIES, track_active_policies
from coverstar.streaming.alerts import ALERTS, alert_on_high_costs
from coverstar.streaming.claims import (
    ACCEPTED_CLAIMS,
    DAILY_CLAIMS,
    LATE_CLAIMS,
    REJECTED_CLAIMS,
    stream_claim_intake,
    take_in_claims,
    total_daily_claims,
)
from coverstar.streaming.episodes import read_current_episodes, group_into_episodes
from coverstar.streaming.extracts import (
    REGION_REPORT,
    keep_region_report,
    keep_star_loaded,
    build_file_pickup_writer,
    stream_warehouse_load,
)
from coverstar.streaming.payment_match import (
    read_current_matches,
    match_claims_to_payments,
)
from coverstar.streaming.sink import run_available_now
from coverstar.streaming.state import StateTable
from tests.helpers import (
    BATCH_TS,
    make_arrow_table,
    assert_same_rows,
    run_query,
    make_raw_row,
    collect_sorted_rows,
    collect_values,
    write_tables,
)

NEW_YEAR = datetime(2025, 1, 1)


class StreamingJobRunner:
    """Writes rows to a streaming job's source directories and runs the job until all available input is processed."""

    def __init__(self, spark, folder: Path, job, *tables: str):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.tables = tables
        self.store = TableStore(spark, str(folder / "store"))
        self.deliveries = 0

    def deliver(self, *rows_per_table: list) -> Snapshot:
        self.deliveries += 1
        for table, rows in zip(self.tables, rows_per_table):
            (self.folder / table).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, table),
                self.folder / table / f"{self.deliveries}.parquet",
            )
        streams = (
            self.spark.readStream.schema(SCHEMAS[table]).parquet(
                str(self.folder / table)
            )
            for table in self.tables
        )
        run_available_now(self.job(*streams, self.store))
        return self.store.snapshot()


def make_claim(claim_no, day=0.0, amount=100, delay=0.0, **overrides):
    reported_at = NEW_YEAR + timedelta(day)
    timestamps = {
        "reported_at": reported_at,
        "received_at": reported_at + timedelta(delay),
    }
    claim_fields = {
        "policy_id": 1,
        "claim_date": "20250101",
        "claim_amount": Decimal(amount),
    }
    return {"claim_no": claim_no, **claim_fields, **timestamps} | overrides


def make_payment(day):
    return {
        "payment_id": day,
        "policy_id": 1,
        "amount": Decimal(1),
        "paid_at": NEW_YEAR + timedelta(day),
    }


@pytest.mark.parametrize("moment", ["before", "after"])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_publish(
    spark, tmp_path, monkeypatch, moment
):
    original_publish = Release.publish

    def failing_publish(release):
        if moment == "after":
            original_publish(release)
        raise OSError("crash")

    runner = StreamingJobRunner(spark, tmp_path, keep_region_report, "raw_rows")
    assert collect_values(
        runner.deliver([make_raw_row(1)]).read(REGION_REPORT), "policy_count"
    ) == [1]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "publish", failing_publish)
        runner.deliver([make_raw_row(2, charges=1000.0)])
    assert collect_sorted_rows(
        runner.deliver([make_raw_row(3, age=0)]).read(REGION_REPORT)
    ) == [("plains", 2, 1, 2500.0, BATCH_TS)]


def test_batch_retry_does_not_duplicate_facts_or_change_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    runner = StreamingJobRunner(spark, tmp_path, keep_star_loaded, "raw_rows")
    original_publish = Release.publish
    runner.deliver([make_raw_row(9, sex=None)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Release, "publish", lambda release: original_publish(release) or 1 / 0
        )
        runner.deliver([make_raw_row(1, region="islands"), make_raw_row(2, sex=None)])
    snapshot = runner.deliver()
    facts_df = snapshot.read(FACTS).select(
        "claim_id", "src_id", "customer_id", "region_id"
    )
    assert collect_sorted_rows(facts_df) == [(1, 9, 1, 1), (2, 1, 2, 2), (3, 2, 1, 1)]
    assert (snapshot.read(CUSTOMERS).count(), snapshot.read(REGIONS).count()) == (2, 2)


def test_streaming_warehouse_load_stores_all_valid_rows_with_one_id_per_natural_key(
    spark, data_dir
):
    customer_key = ["age", "sex", "bmi", "smoker", "children"]
    facts_df = stream_warehouse_load(spark, data_dir)
    expected = run_query(
        f"SELECT src_id, {', '.join(customer_key)}, region, charges FROM valid_rows",
        data_dir,
    ).convert_dtypes()
    expected = (
        expected.astype({"bmi": float, "charges": float})
        .astype(object)
        .where(expected.notna(), None)
    )
    assert_same_rows(
        facts_df.drop("customer_id", "region_id"), expected.itertuples(index=False)
    )
    for id_column, natural_key in (
        ("customer_id", customer_key),
        ("region_id", ["region_name"]),
    ):
        dim_df = facts_df.select(id_column, *natural_key).distinct()
        assert collect_values(dim_df, id_column) == list(
            range(1, dim_df.select(natural_key).distinct().count() + 1)
        )


def test_each_ingested_file_is_processed_once(spark, tmp_path):
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    target = SharedPath(spark, str(tmp_path / "enriched"))

    def ingest_and_process(file_name, region):
        (tmp_path / file_name).write_text(
            f"30,male,24,0,no,taken for the header,1\n30,male,24,0,no,{region},1\n"
        )
        ingest_raw_files(spark, str(tmp_path), str(raw_folder.path))
        run_available_now(build_file_pickup_writer(raw_folder, target))
        return collect_values(spark.read.parquet(str(target)), "region")

    assert ingest_and_process("a.csv", "First") == ["first"]
    (tmp_path / "raw/_SUCCESS").touch()
    (tmp_path / "raw/extract_upload.csv.tmp").write_text("30,male,24,0,no,torn,1\n" * 2)
    assert ingest_and_process("b.csv", "Second") == ["first", "second"]
    assert ingest_and_process("c.csv.tmp", "Third") == ["first", "second"]


def test_plain_file_in_source_directory_is_processed_once(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    target = SharedPath(spark, str(tmp_path / "enriched"))
    source_dir.mkdir()

    def write_and_process(*file_names):
        for name in file_names:
            (source_dir / name).write_bytes(
                f"\r30,male,24,0,no,taken for the header,1\r30,male,24,0,no,{name},1".encode()
            )
        run_available_now(
            build_file_pickup_writer(RawFolder(spark, str(source_dir)), target)
        )
        return collect_values(spark.read.parquet(str(target)), "region")

    assert write_and_process("extract_1.csv", "b.csv.tmp", "_SUCCESS") == [
        "extract_1.csv"
    ]
    assert (
        write_and_process("b.csv") == write_and_process() == ["b.csv", "extract_1.csv"]
    )


def test_redelivered_claims_are_deduplicated_with_all_columns_preserved(
    spark, tmp_path
):
    runner = StreamingJobRunner(spark, tmp_path, take_in_claims, "claim_reports")
    note = 'a "made-up"\nnote ' * 3000
    runner.deliver(
        [make_claim(1, day=9, note=note), make_claim(2, day=9, amount=0)] * 2
    )
    snapshot = runner.deliver(
        [
            make_claim(1, day=9, note=note),
            make_claim(2, day=9, amount=0),
            make_claim(3, day=-900),
        ]
    )
    assert collect_sorted_rows(
        snapshot.read(ACCEPTED_CLAIMS).select("claim_no", "note")
    ) == [(1, note), (3, None)]
    assert collect_sorted_rows(
        snapshot.read(REJECTED_CLAIMS).select("claim_no", "outcome")
    ) == [(2, "bad_amount")]


def test_live_job_continues_from_backfilled_tables(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, take_in_claims, "claim_reports")
    history_dir = write_tables(
        tmp_path / "history", claim_reports=[make_claim(n, day=n) for n in range(6)]
    )
    stream_claim_intake(spark, history_dir, str(runner.store.path))
    snapshot = runner.deliver([make_claim(5, day=5), make_claim(6, day=6)])
    assert collect_values(snapshot.read(ACCEPTED_CLAIMS), "claim_no") == list(range(7))
    with pytest.raises(CoverstarError, match="not empty"):
        stream_claim_intake(spark, history_dir, str(runner.store.path))


def test_micro_batch_folders_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "MERGE_EVERY", 2)

    def build_copy_writer(stream_df, store):
        schemas = {"copy": SCHEMAS["wh_regions"]}
        return sink.create_store_writer(
            stream_df,
            store,
            "copy",
            schemas,
            lambda batch, release: release.append("copy", batch),
        )

    runner = StreamingJobRunner(spark, tmp_path, build_copy_writer, "wh_regions")
    assert [len(runner.deliver([(n, "name")]).folders("copy")) for n in range(7)] == [
        1,
        2,
        1,
        2,
        2,
        3,
        1,
    ]
    assert collect_values(runner.store.read("copy"), "region_id") == list(range(7))


def test_late_claims_are_aggregated_separately_and_written_to_late_claims_table(
    spark, tmp_path
):
    runner = StreamingJobRunner(spark, tmp_path, total_daily_claims, "claim_reports")
    assert collect_sorted_rows(
        runner.deliver([make_claim(1, delay=2)]).read(DAILY_CLAIMS)
    ) == [(date(2025, 1, 1), None, 1, 100, 0, 0)]
    snapshot = runner.deliver(
        [make_claim(1, delay=2), make_claim(2, amount=7, delay=2.0001)]
    )
    assert collect_sorted_rows(snapshot.read(DAILY_CLAIMS)) == [
        (date(2025, 1, 1), None, 1, 100, 1, 7)
    ]
    assert collect_values(snapshot.read(LATE_CLAIMS), "claim_no") == [2]


def test_late_arriving_payment_updates_claim_match(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, match_claims_to_payments, "claim_reports", "premium_payments"
    )
    unpaid_df = read_current_matches(
        runner.deliver([make_claim(1, day=36)], [make_payment(0), make_payment(37)])
    )
    assert collect_sorted_rows(unpaid_df) == [(1, 1, None, False)]
    corrected_df = read_current_matches(
        runner.deliver(
            [make_claim(1, day=36), make_claim(2, day=37)], [make_payment(1)]
        )
    )
    assert collect_sorted_rows(corrected_df) == [
        (1, 1, date(2025, 1, 2), True),
        (2, 1, date(2025, 2, 7), True),
    ]


def test_late_arriving_claim_merges_two_episodes(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, group_into_episodes, "claim_reports")
    assert collect_values(
        read_current_episodes(runner.deliver([make_claim(1), make_claim(2, day=28)])),
        "claim_count",
    ) == [1, 1]
    merged_df = read_current_episodes(
        runner.deliver([make_claim(1), make_claim(3, day=14, delay=400)])
    )
    assert collect_sorted_rows(merged_df) == [
        (1, NEW_YEAR, NEW_YEAR + timedelta(28), 3, 300)
    ]


def test_alert_fires_once_on_claim_that_reaches_threshold(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, alert_on_high_costs, "claim_reports")
    expected_alert = (1, 2025, 3, NEW_YEAR + timedelta(1), 3, 30_000)
    assert (
        collect_sorted_rows(
            runner.deliver([make_claim(1, amount=29_000)] * 2).read(ALERTS)
        )
        == []
    )
    assert collect_sorted_rows(
        runner.deliver([make_claim(n, day=1, amount=500) for n in (4, 3, 2)]).read(
            ALERTS
        )
    ) == [expected_alert]
    snapshot = runner.deliver(
        [make_claim(3, day=1, amount=500), make_claim(5, day=2, amount=90_000)]
    )
    assert collect_sorted_rows(snapshot.read(ALERTS)) == [expected_alert]


def test_superseded_records_are_retracted_from_aggregates_without_precision_loss(
    spark, tmp_path
):
    def make_record(record_id, policy_id, day, region, charges, status="active"):
        values = {
            "status": status,
            "smoker": "yes",
            "region": region,
            "charges": charges,
        }
        return {
            "record_id": record_id,
            "policy_id": policy_id,
            "updated_at": NEW_YEAR + timedelta(day),
            **values,
        }

    runner = StreamingJobRunner(
        spark, tmp_path, track_active_policies, "policy_records"
    )
    first_snapshot = runner.deliver(
        [
            make_record(1, 1, 5, "a", 0.1),
            make_record(2, 2, 5, "a", 1e300),
            make_record(3, 3, 5, "b", 5e-324),
        ]
    )
    assert collect_sorted_rows(first_snapshot.read(ACTIVE_POLICIES)) == [
        ("a", 2, 2, 1e300),
        ("b", 1, 1, 5e-324),
    ]
    second_snapshot = runner.deliver(
        [
            make_record(4, 1, 4, "late", 9.0),
            make_record(5, 2, 6, "a", 1.0, "lapsed"),
            make_record(6, 3, 6, None, -1.0),
        ]
    )
    assert collect_sorted_rows(second_snapshot.read(ACTIVE_POLICIES)) == [
        (None, 1, 1, 0.0),
        ("a", 1, 1, 0.1),
    ]


def policy_record(number):
    return {"record_id": number, "policy_id": number, "status": "active"}


def monthly_claim(number):
    return make_claim(
        number,
        day=number % 1000,
        policy_id=number,
        received_at=NEW_YEAR + timedelta(minutes=number),
    )


def monthly_payment(number):
    return make_payment(number % 1000) | {"payment_id": number, "policy_id": number}


def get_input_files(df):
    return set(
        collect_values(df.select(F.input_file_name().alias("file")).distinct(), "file")
    )


STATEFUL_JOBS = [
    (track_active_policies, {"policy_records": policy_record}),
    (group_into_episodes, {"claim_reports": monthly_claim}),
    (alert_on_high_costs, {"claim_reports": monthly_claim}),
    (
        match_claims_to_payments,
        {"claim_reports": monthly_claim, "premium_payments": monthly_payment},
    ),
]


@pytest.mark.parametrize(("job", "feeds"), STATEFUL_JOBS)
def test_single_row_batch_scans_and_rewrites_small_fraction_of_state_files(
    spark, tmp_path, monkeypatch, job, feeds
):
    runner = StreamingJobRunner(spark, tmp_path, job, *feeds)
    scanned_files = set()
    original_scan = StateTable._scan
    snapshot_before = runner.deliver(
        *([make_row(number) for number in range(20_000)] for make_row in feeds.values())
    )
    state_tables = [
        table
        for table in vars(getmodule(job)).values()
        if isinstance(table, StateTable)
    ]
    files_before = {
        file
        for table in state_tables
        for file in get_input_files(table.read(snapshot_before))
    }

    def recording_scan(*args):
        df = original_scan(*args)
        scanned_files.update(get_input_files(df))
        return df

    with monkeypatch.context() as patch:
        patch.setattr(StateTable, "_scan", recording_scan)
        snapshot_after = runner.deliver(
            *([make_row(20_500)] for make_row in feeds.values())
        )
    files_after = {
        file
        for table in state_tables
        for file in get_input_files(table.read(snapshot_after))
    }
    assert 0 < len(files_before & scanned_files) <= len(files_before) / 10
    assert len(files_before - files_after) <= len(files_before) / 10
    assert all(table.read(snapshot_after).count() == 20_001 for table in state_tables)
