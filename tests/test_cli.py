from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from coverstar.cli import build_parser, main
from tests.helpers import collect_sorted_rows


def test_daily_run_processes_plain_csv_file(spark, tmp_path, capsys):
    source_file = tmp_path / "extract.csv"
    source_file.write_text(
        "age,sex,bmi,children,smoker,region,charges\n30,male,24,0,no,Plains,1200.5\n"
    )
    assert (
        main(["daily_run", str(source_file), "--lake-dir", str(tmp_path / "lake")]) == 0
    )
    assert "plains|     1200.5|" in capsys.readouterr().out
    assert sorted(path.name for path in (tmp_path / "lake").iterdir()) == [
        "processed",
        "raw",
        "runs",
        "warehouse",
    ]


def test_stages_run_separately_using_previous_stage_output(spark, tmp_path):
    source_file, raw_dir, processed_dir, warehouse_dir, report_dir = (
        str(tmp_path / name)
        for name in ("extract.csv", "raw", "processed", "warehouse", "report")
    )
    (tmp_path / "extract.csv").write_text(
        "header\n30,male,24,0,no,Plains,1000\n50,male,24,0,no,plains,2000\n"
    )
    assert main(["ingest_raw_files", source_file, "--raw-dir", raw_dir]) == 0
    assert (
        main(["transform_latest_file", raw_dir, "--processed-dir", processed_dir]) == 0
    )
    assert (
        main(["load_warehouse", processed_dir, "--warehouse-dir", warehouse_dir]) == 0
    )
    assert main(["avg_charges_by_region", warehouse_dir, "--save-to", report_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(report_dir)) == [
        ("plains", 1500.0, 2, 1)
    ]


def test_save_to_writes_result_but_does_not_overwrite(spark, sample_dir, tmp_path):
    args = ["check_text_lengths", sample_dir, "--save-to", str(tmp_path / "result")]
    assert main(args) == 0
    assert len(collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))) == 4
    assert main(args) == 1


def test_failed_job_returns_exit_code_one(spark, tmp_path, caplog):
    assert main(["ingest_raw_files", str(tmp_path / "absent")]) == 1
    assert "cannot read" in caplog.text


def test_option_types_are_inferred_from_defaults():
    parse = build_parser().parse_args
    assert parse(
        ["daily_run", "in", "--run-time", "2026-01-02T08:00+02:00"]
    ).run_time == datetime(2026, 1, 2, 6)
    assert parse(
        ["earned_premium_by_month", "in", "--valuation-day", "2026-01-02"]
    ).valuation_day == date(2026, 1, 2)
    assert parse(
        ["check_premium_claim_ratio", "in", "--bounds", "0.3", "3"]
    ).bounds == [Decimal("0.3"), Decimal(3)]
    assert parse(["export_segment", "in", "--region-names", "plains"]).region_names == [
        "plains"
    ]
    assert parse(["audit_sample", "in", "--seed", "7"]).seed == 7
    assert (
        parse(["append_fact_claims", "in", "--rehearse-retry"]).rehearse_retry is True
    )
    assert parse(["load_warehouse", "in", "--database", "star"]).database == "star"


def test_run_time_defaults_to_now():
    run_time = build_parser().parse_args(["daily_run", "in"]).run_time
    assert datetime.now(UTC) - run_time.replace(tzinfo=UTC) < timedelta(minutes=1)
