from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coverstar.errors import RetriesExhaustedError, SourceError
from coverstar.paths import SharedPath
from coverstar.plans.daily.journal import RunJournal
from coverstar.plans.daily.load import QUARANTINE_TABLE, load_warehouse
from coverstar.plans.daily.restart_drill import simulate_crash_before_facts
from coverstar.plans.daily.run import DailyRun, daily_run
from coverstar.plans.daily.transform import (
    backfill,
    reprocess_batch,
    transform,
    transform_latest_file,
)
from coverstar.plans.quality.raw_files import read_raw_csv
from coverstar.plans.warehouse.star import CUSTOMERS, FACTS, REGIONS
from coverstar.sources.extracts import ExtractTables
from coverstar.sources.processed_folder import (
    MAX_OPEN_BATCHES,
    REPLACED,
    ProcessedFolder,
)
from tests.helpers import (
    BATCH_TS,
    RUN_TIME,
    make_df,
    generate_raw_rows,
    make_raw_row,
    collect_sorted_rows,
    collect_values,
    work_done,
    write_tables,
)

HEADER = "age,sex,bmi,children,smoker,region,charges"
LATEST_FILE_LINES = [
    "",
    HEADER,
    "52,male,31.2,2,yes,Islands,38000",
    "30,female,24,1,no,plains,4000",
    "0,female,24,1,no,plains,4000",
    "30,,24,1,no,mountain,9000",
    "30,FEMALE,24,1,no,plains,5000.01",
]
EXPECTED_REPORT = [("islands", 38000.0, 1, 1), ("plains", 4500.01, 2, 2)]


@pytest.fixture
def source(spark, tmp_path):
    """Return a source whose latest completed file has neither the greatest name nor the highest ID."""
    listing = [
        (1, "a.csv", BATCH_TS + timedelta.resolution),
        (2, "b.csv", BATCH_TS),
        (3, "c.csv.tmp", RUN_TIME),
    ]
    lines = [(line_id, 1, line) for line_id, line in enumerate(LATEST_FILE_LINES)]
    lines += [
        (20, 2, HEADER),
        (21, 2, "70,male,20,0,no,older,1"),
        (30, 3, HEADER),
        (31, 3, "70,male,20,0,no,torn,1"),
    ]
    return ExtractTables(
        spark, write_tables(tmp_path / "source", landed_files=listing, raw_lines=lines)
    )


@pytest.fixture
def run(spark, tmp_path, source):
    return DailyRun.in_folder(
        SharedPath(spark, str(tmp_path / "lake")), source, RUN_TIME
    )


@pytest.fixture
def processed(spark, tmp_path):
    return ProcessedFolder(spark, str(tmp_path / "processed"))


def attempts(run):
    return [run.journal.attempts(stage) for stage in ("ingest", "transform", "load")]


def stored_rows(run):
    snapshot = run.warehouse.snapshot()
    return {
        name: collect_sorted_rows(snapshot.read(name)) for name in snapshot.table_names
    }


def test_resumed_run_produces_same_tables_as_uninterrupted_run(
    spark, tmp_path, source, run
):
    simulate_crash_before_facts(run)
    assert (tmp_path / "lake/warehouse" / CUSTOMERS).exists()
    assert run.warehouse.snapshot().table_names == []

    run.execute()
    run.execute()
    uninterrupted_run = DailyRun.in_folder(
        SharedPath(spark, str(tmp_path / "other")), source, RUN_TIME
    )
    uninterrupted_run.execute()

    assert (attempts(run), attempts(uninterrupted_run)) == ([1, 1, 2], [1, 1, 1])
    assert stored_rows(run) == stored_rows(uninterrupted_run)
    assert collect_sorted_rows(run.report()) == EXPECTED_REPORT
    assert collect_sorted_rows(run.warehouse.read(REGIONS)) == [
        (1, "islands"),
        (2, "plains"),
    ]
    assert collect_values(run.warehouse.read(FACTS), "customer_id", "claim_id") == [
        1,
        2,
        2,
    ]
    assert collect_values(run.warehouse.read(QUARANTINE_TABLE), "region") == [
        "mountain"
    ]


def test_second_run_on_same_lake_ingests_new_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for region in ("first", "second"):
        (tmp_path / "inbox" / f"{region}.csv").write_text(
            f"{HEADER}\n30,male,24,0,no,{region},1\n"
        )
        report_df = daily_run(
            spark, str(tmp_path / "inbox"), str(tmp_path / "lake"), database="daily"
        )
        assert collect_values(report_df, "region_name") == [region]
        assert collect_sorted_rows(spark.table("daily.dim_regions")) == [(1, region)]


def test_failed_stage_blocks_downstream_stages(spark, tmp_path, run):
    empty_source_run = replace(
        run, source=ExtractTables(spark, write_tables(tmp_path / "nothing"))
    )
    with pytest.raises(SourceError, match="no raw CSV"):
        empty_source_run.execute()
    assert attempts(run) == [1, 1, 0]


def test_stage_is_retried_until_it_succeeds(run):
    divisors = [0, 0, 1]
    run.journal.run("load", lambda: 1 / divisors.pop(0))
    assert run.journal.is_finished("load")
    assert run.journal.attempts("load") == 3


def test_stage_is_retried_at_most_twice_across_restarts(run):
    calls = []
    for journal in (run.journal, RunJournal(run.journal.folder)):
        with pytest.raises(RetriesExhaustedError):
            journal.run("load", lambda: calls.append(1) or 1 / 0)
    assert len(calls) == 3
    assert not run.journal.is_finished("load")


def test_transform_reports_row_counts_and_rerun_overwrites_only_its_partition(
    source, processed
):
    for run_time in (BATCH_TS, RUN_TIME, RUN_TIME):
        counts = transform(source, processed, run_time)
    assert (counts.rows_in, counts.rows_valid, counts.rows_dropped) == (5, 4, 1)
    assert processed.path.names() == [
        REPLACED,
        "batch=20260624_120000",
        "batch=20260625_060000",
    ]
    assert (
        collect_values(processed.read_all(), "batch_ts")
        == [BATCH_TS] * 4 + [RUN_TIME] * 4
    )


def test_reprocessing_overwrites_batch_even_when_result_is_empty(spark, processed):
    later_ts = BATCH_TS + timedelta(milliseconds=500)
    backfill(
        make_df(
            spark,
            [
                make_raw_row(1),
                make_raw_row(2, batch_ts=later_ts),
                make_raw_row(3, batch_ts=later_ts),
            ],
            "raw_rows",
        ),
        processed,
    )

    reprocess_batch(
        make_df(
            spark, [make_raw_row(4), make_raw_row(5, batch_ts=later_ts)], "raw_rows"
        ),
        processed,
        later_ts,
    )
    assert collect_values(processed.read_all(), "src_id") == [1, 5]
    reprocess_batch(
        make_df(spark, [make_raw_row(5, batch_ts=later_ts, age=0)], "raw_rows"),
        processed,
        later_ts,
    )
    assert collect_values(processed.read_all(), "src_id") == [1]


def test_backfill_avoids_sort_and_shuffle_and_restores_session_config(spark, processed):
    with work_done(spark) as metrics:
        backfill(generate_raw_rows(spark, 9000), processed)
    assert (metrics["held"], metrics["shuffled"]) == (0, 0)
    assert [
        processed.read_batch(BATCH_TS + timedelta(day)).count() for day in range(3)
    ] == [3000] * 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_backfill_handles_more_batches_than_max_concurrent_writers(spark, processed):
    timestamps = [BATCH_TS + timedelta(day) for day in range(MAX_OPEN_BATCHES + 3)] * 2
    raw_df = make_df(
        spark,
        [
            make_raw_row(src_id, batch_ts=batch_ts)
            for src_id, batch_ts in enumerate(timestamps)
        ],
        "raw_rows",
    )
    backfill(raw_df.coalesce(1), processed)
    stored_df = spark.read.parquet(str(processed.path)).select(
        "src_id", F.concat(F.lit("batch="), "batch")
    )
    assert collect_sorted_rows(stored_df) == [
        (src_id, processed.folder_of(batch_ts).name)
        for src_id, batch_ts in enumerate(timestamps)
    ]


def test_reprocessing_preserves_batch_on_failure_and_does_not_change_latest_batch(
    spark, processed
):
    raw_df = make_df(
        spark, [make_raw_row(1), make_raw_row(2, batch_ts=RUN_TIME)], "raw_rows"
    )
    backfill(raw_df, processed)
    with pytest.raises(PySparkException):
        reprocess_batch(
            raw_df.withColumn("sex", F.raise_error("unreadable").cast("string")),
            processed,
            RUN_TIME,
        )
    reprocess_batch(raw_df, processed, BATCH_TS)
    assert collect_values(processed.read_newest(), "src_id") == [2]
    assert collect_values(spark.read.parquet(str(processed.path)), "src_id") == [1, 2]


def test_partially_written_batch_is_not_treated_as_committed(
    spark, tmp_path, processed
):
    backfill(
        make_df(
            spark, [make_raw_row(1), make_raw_row(2, batch_ts=RUN_TIME)], "raw_rows"
        ),
        processed,
    )
    (tmp_path / "processed/batch=20260625_060000/_temporary").mkdir()
    assert collect_values(processed.read_newest(), "src_id") == [1]
    for batch_ts in (RUN_TIME, datetime(2020, 1, 1)):
        with pytest.raises(SourceError):
            processed.read_batch(batch_ts)


@pytest.mark.parametrize("job", [transform_latest_file, load_warehouse])
def test_marker_files_and_incomplete_uploads_are_ignored(spark, tmp_path, job):
    listing = [
        (1, "typed/_SUCCESS", BATCH_TS),
        (2, "raw/a.csv.tmp", BATCH_TS),
        (3, "typed/0.parquet.tmp", BATCH_TS),
    ]
    with pytest.raises(SourceError):
        job(spark, write_tables(tmp_path, landed_files=listing))


def test_finds_latest_batch_and_file_among_200_000_objects_each(spark, tmp_path):
    listing = [
        (n, f"{n}/data.{['parquet', 'csv'][n % 2]}", BATCH_TS - timedelta(seconds=n))
        for n in range(400_000)
    ]
    rows = [make_raw_row(1, file_id=0, region="newest"), make_raw_row(2, file_id=2)]
    lines = [(line_id, 1, line) for line_id, line in enumerate(LATEST_FILE_LINES)]
    data_dir = write_tables(
        tmp_path, landed_files=listing, raw_rows=rows, raw_lines=lines
    )
    assert collect_values(load_warehouse(spark, data_dir), "region_name") == ["newest"]
    assert transform_latest_file(spark, data_dir).count() == 4
    assert read_raw_csv(spark, data_dir).count() == 5
