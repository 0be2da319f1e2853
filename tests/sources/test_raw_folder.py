import os
from datetime import datetime
from pathlib import Path

import pytest

from coverstar.errors import SourceError
from coverstar.plans.daily.ingest import ingest_raw_files
from coverstar.plans.daily.transform import transform_latest_file
from coverstar.plans.quality.raw_files import (
    check_csv_headers,
    read_csv_by_header,
    read_raw_csv,
    reconcile_layers,
)
from coverstar.sources import byte_ranges, raw_folder
from coverstar.sources.csv_folder import CsvFolder
from coverstar.sources.extracts import ExtractTables
from coverstar.sources.raw_folder import RawFolder
from tests.helpers import (
    run_query,
    collect_sorted_rows,
    setting,
    collect_values,
    write_tables,
)


def read_landed_files(raw_dir: Path) -> dict[str, bytes]:
    parts = {file.name: sorted(file.glob("*/part-*")) for file in raw_dir.iterdir()}
    return {
        name: b"".join(map(Path.read_bytes, paths)) for name, paths in parts.items()
    }


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_concatenated_parts_match_source_bytes(spark, data_dir, tmp_path):
    ingest_raw_files(spark, data_dir, str(tmp_path))
    expected = run_query(
        """SELECT strftime(last_modified, 'extract_%Y%m%d_%H%M%S_') || file_id || '.csv',
               coalesce(string_agg(line || chr(10), '' ORDER BY line_id), '')
           FROM csv_files LEFT JOIN raw_lines USING (file_id) GROUP BY ALL""",
        data_dir,
    )
    assert read_landed_files(tmp_path) == {
        name: text.encode() for name, text in expected.values
    }


def test_ingest_does_not_overwrite_landed_files(spark, tmp_path):
    listing = [(1, "a.csv", datetime(2026, 1, 1)), (2, "b.csv", datetime(2026, 1, 1))]
    first_source = write_tables(
        tmp_path / "first", landed_files=listing[:1], raw_lines=[(1, 1, "original")]
    )
    second_source = write_tables(
        tmp_path / "second",
        landed_files=listing,
        raw_lines=[(1, 1, "changed"), (2, 2, "new")],
    )
    ingest_raw_files(spark, first_source, str(tmp_path / "raw"))
    before = get_modification_times(tmp_path / "raw")

    result = ingest_raw_files(spark, second_source, str(tmp_path / "raw"))

    assert collect_sorted_rows(result) == [
        (1, "20260101_000000", 1, 9),
        (2, "20260101_000000", 1, 4),
    ]
    assert before.items() <= get_modification_times(tmp_path / "raw").items()


def test_ingest_preserves_bytes_and_line_order_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 20_000)
    lines = [
        "\ufeffage,sex\r",
        *(f"{number},río \r" for number in range(9000)),
        "",
        "last",
    ]
    source = tmp_path / "in box"
    raw_dir = tmp_path / "raw = layer"
    source.mkdir()
    (source / "daily extract.csv").write_bytes(
        content := "\n".join([*lines, ""]).encode()
    )
    (source / "next.csv.tmp").write_text("unfinished")
    os.utime(source / "daily extract.csv", (0, 86_400))

    with setting(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result = ingest_raw_files(spark, str(source), str(raw_dir))
        raw = RawFolder(spark, str(raw_dir))
        assert collect_values(raw.body(raw.files()), "line", "line_id") == [
            line.removesuffix("\r") for line in lines[1:]
        ]

    assert collect_sorted_rows(result.drop("file_id")) == [
        ("19700102_000000", len(lines), len(content))
    ]
    assert list(read_landed_files(raw_dir).values()) == [content]
    assert len(list(raw_dir.glob("*/part=*"))) > 3
    assert collect_sorted_rows(
        ingest_raw_files(spark, str(raw_dir), str(tmp_path / "copy"))
    ) == collect_sorted_rows(result)
    assert read_landed_files(tmp_path / "copy") == read_landed_files(raw_dir)


def test_single_task_ingests_files_with_special_character_names_separately(
    spark, tmp_path
):
    contents = {
        "a+b 100%.csv": "first\nlonger than all the others\n",
        "río [1] {x}*.csv": "\ufeffsecond\nfile\n",
        "mark.csv": "\ufeff\n",
        "empty.csv": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    with setting(spark, {"spark.sql.files.minPartitionNum": "1"}):
        ingest_raw_files(spark, str(tmp_path), str(tmp_path / "raw"))
    assert sorted(read_landed_files(tmp_path / "raw").values()) == sorted(
        text.encode() for text in contents.values()
    )


def test_file_with_more_than_32768_splits_preserves_bytes_and_line_order(
    spark, tmp_path
):
    lines = [f"{number:07d}" for number in range(44_000)]
    (tmp_path / "huge.csv").write_bytes(content := "\n".join(lines).encode())
    with setting(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "10",
            "spark.sql.files.maxPartitionNum": "64",
        },
    ):
        ingest_raw_files(spark, str(tmp_path / "huge.csv"), str(tmp_path / "raw"))
        assert (
            collect_values(CsvFolder(spark, str(tmp_path)).lines(), "line", "line_id")
            == lines
        )
    assert list(read_landed_files(tmp_path / "raw").values()) == [content]


def test_line_endings_are_preserved_and_do_not_affect_job_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 1)
    header = "age,sex,bmi,children,region,smoker,charges"
    input_dir = tmp_path / "inbox"
    lines = [
        " ",
        header,
        '30,male,24,1,"north, \\ upper",no,9.5',
        "",
        "#31,male",
        "32,male,24,1,north,no,7",
    ]
    contents = [
        (eol.join(lines) + suffix).encode()
        for eol in ("\n", "\r\n", "\r")
        for suffix in (eol, "")
    ]
    contents.append("\ufeff{}\r{}\r\n{}\n{}\r{}\r{}".format(*lines).encode())
    input_dir.mkdir()
    for number, content in enumerate(contents):
        (input_dir / f"{number}.csv").write_bytes(content)

    result = ingest_raw_files(spark, str(input_dir), str(tmp_path / "raw"))
    assert sorted(read_landed_files(tmp_path / "raw").values()) == sorted(contents)
    assert collect_sorted_rows(result.select("line_count", "byte_count")) == sorted(
        (6, len(content)) for content in contents
    )
    for source in (str(input_dir), str(tmp_path / "raw")):
        assert (
            collect_sorted_rows(check_csv_headers(spark, source).drop("file_id"))
            == [(header, "reordered", 0)] * 7
        )
        assert (
            collect_sorted_rows(reconcile_layers(spark, source).drop("file_id"))
            == [(6, 3, 1, 0, 2, 16.5, 16.5)] * 7
        )
        assert (
            collect_values(read_raw_csv(spark, source), "corrupt_line")
            == [None] * 14 + ["#31,male"] * 7
        )
        regions = [None] * 7 + ["north"] * 7 + ["north, \\ upper"] * 7
        assert collect_values(read_csv_by_header(spark, source), "region") == regions
        assert collect_values(transform_latest_file(spark, source), "age") == [30, 32]


def test_failed_ingest_leaves_no_partial_output(spark, odd_dir, tmp_path, monkeypatch):
    copy_parts = ExtractTables.copy_parts
    monkeypatch.setattr(
        ExtractTables, "copy_parts", lambda *args: copy_parts(*args) and 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        ingest_raw_files(spark, odd_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_raw_folder_listing_matches_source(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_folder, "FILES_PER_JOB", 4)
    ingest_raw_files(spark, odd_dir, str(tmp_path))
    assert (
        RawFolder(spark, str(tmp_path)).files() == ExtractTables(spark, odd_dir).files()
    )


@pytest.mark.parametrize("source", [None, "", "/no/such/folder"])
def test_unset_or_missing_source_raises_source_error(spark, source):
    with pytest.raises(SourceError):
        ingest_raw_files(spark, source)
