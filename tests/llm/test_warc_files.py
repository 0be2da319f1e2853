"""All archives in these tests, including the deliberately corrupted ones, are synthetic."""

import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverstar.llm.revisits import resolve_revisits
from coverstar.llm.warc_files import MAX_HEAD_BYTES, read_warc_files, split_records
from tests.helpers import collect_sorted_rows

DOUBLE_CRLF = b"\r\n\r\n"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(block, *fields):
    return (
        "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"]).encode()
        + DOUBLE_CRLF
        + block
    )


def make_capture_record(record_type, day, status, body, *fields):
    capture_fields = (
        "WARC-Target-URI: http://example.org/",
        f"WARC-Date: 2026-01-0{day}T00:00:00Z",
    )
    return record(
        f'HTTP/1.1 {status}\r\nETag: "a"'.encode() + DOUBLE_CRLF + body,
        f"WARC-Type: {record_type}",
        *capture_fields,
        *fields,
    )


def gzip_records(*records):
    return b"".join(gzip.compress(raw_record + DOUBLE_CRLF) for raw_record in records)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    blocks=st.lists(
        st.binary(max_size=30)
        | st.sampled_from([DOUBLE_CRLF, record(b"inner") + DOUBLE_CRLF])
    )
)
def test_records_round_trip_with_arbitrary_payloads(blocks):
    archive = b"".join(record(block) + DOUBLE_CRLF for block in blocks)
    rows = list(split_records(io.BytesIO(archive)))
    assert [row["record"] for row in rows] == list(map(record, blocks))
    assert all(archive.startswith(row["record"], row["offset"]) for row in rows)


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        (b"junk", "no record begins here"),
        (
            b"WARC/1.1\r\nWARC-Type: response" + DOUBLE_CRLF,
            "the header has no end or no length",
        ),
        (
            b"WARC/1.1\r\nContent-Length: 1\r\nX: "
            + b"x" * MAX_HEAD_BYTES
            + DOUBLE_CRLF,
            "the header has no end or no length",
        ),
        (
            b"WARC/1.1\r\nContent-Length: 999999999999999" + DOUBLE_CRLF + b"short",
            "the record is cut off",
        ),
    ],
    ids=["junk", "no length", "endless header", "absurd length"],
)
def test_reports_corruption_after_preceding_valid_records(damage, fault):
    valid_record = record(b"sound")
    rows = list(split_records(io.BytesIO(valid_record + DOUBLE_CRLF + damage)))
    assert rows == [
        {"offset": 0, "record": valid_record},
        {"offset": len(valid_record + DOUBLE_CRLF), "fault": fault},
    ]


def test_reads_all_compression_layouts_and_isolates_truncated_files(spark, tmp_path):
    small = record(b"\xff\x00")
    large = record(bytes(range(256)) * 40_000)
    complete_files = {
        "plain.warc": small + DOUBLE_CRLF + large + DOUBLE_CRLF,
        "by record %20.warc.gz": gzip_records(small, large),
        "by_file.warc.gz": gzip_records(small + DOUBLE_CRLF + large),
        "misnamed.warc.gz": small + DOUBLE_CRLF + large,
    }
    incomplete_files = {
        "cut.warc.gz": gzip_records(small, large)[:-999],
        "empty.warc": b"",
        "unfinished.warc.gz.open": gzip_records(small),
    }
    for name, content in (complete_files | incomplete_files).items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc_files(spark, str(tmp_path))
    result_df = records_df.selectExpr(
        "substring_index(file, '/', -1)", "length(record)", "fault IS NOT NULL"
    )
    expected = [
        (name, len(raw_record), False)
        for name in complete_files
        for raw_record in (small, large)
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        [*expected, ("cut.warc.gz", len(small), False), ("cut.warc.gz", None, True)]
    )


def test_resolves_revisit_to_response_from_earlier_crawl(spark, tmp_path):
    crawls = {
        "first": make_capture_record("response", 1, 200, b"page"),
        "second": make_capture_record("revisit", 2, 304, b"", NOT_MODIFIED),
    }
    for name, raw_record in crawls.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(
            gzip_records(raw_record) + b"junk"
        )
    resolved_df = resolve_revisits(read_warc_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        resolved_df.selectExpr("url", "outcome", "string(payload)")
    ) == [("example.org/", "resolved", "page")]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_warc_files(spark, str(tmp_path)).collect() == []
