import gzip
import hashlib
import zlib

from coverstar.plans.daily.uploads import land_csv_uploads
from coverstar.plans.quality.raw_files import check_csv_headers
from coverstar.sql import equivalent_sql, with_shared_views
from tests.helpers import BATCH_TS, collect_sorted_rows, run_sql, write_tables

# Synthetic CSV with a blank line, a Latin-1 byte, a row with missing fields and an invalid age.
LINES = [
    b"",
    b"AGE,sex,bmi,children,smoker,region,charges",
    b"30,male,24,1,no,r\xedo,9",
    b"30,male",
    b"0,,24,1,no,x,9",
]
TEXT = b"\n".join(LINES)


def write_uploads(output_dir, files):
    return write_tables(
        output_dir,
        csv_uploads=[
            (n, key, BATCH_TS, content) for n, (key, content) in enumerate(files)
        ],
    )


def test_counts_are_independent_of_line_endings_and_compression_and_corrupt_gzip_is_isolated(
    spark, tmp_path
):
    compressed = gzip.compress(TEXT)
    valid_files = [
        ("a.csv", newline.join(LINES) + newline) for newline in (b"\n", b"\r\n", b"\r")
    ] + [("a.csv", b"\xef\xbb\xbf" + TEXT)]
    valid_files += [
        ("a.csv.gz", compressed),
        ("a.csv.gz", gzip.compress(TEXT[:50]) + gzip.compress(TEXT[50:])),
    ]
    empty_files = [("a.csv", b""), ("a.csv.gz", gzip.compress(b""))]
    corrupt_files = [
        ("a.csv.gz", content)
        for content in (
            b"",
            TEXT,
            compressed[:-3],
            compressed + b"x",
            compressed[:-5] + b"wrong",
        )
    ]
    ignored_files = [("a.csv.tmp", TEXT), ("a.CSV", TEXT), ("_SUCCESS", b"")]
    manifest_df = land_csv_uploads(
        spark,
        write_uploads(
            tmp_path, valid_files + empty_files + corrupt_files + ignored_files
        ),
        str(tmp_path / "raw"),
    )

    contents = [content for _, content in valid_files + empty_files + corrupt_files]
    expected_results = (
        [("ok", 5, 3, 1, 1)] * 6
        + [("empty", 0, 0, 0, 0)] * 2
        + [("unreadable", None, None, None, None)] * 5
    )
    assert collect_sorted_rows(manifest_df) == [
        (n, len(content), hashlib.sha256(content).hexdigest(), *expected_results[n])
        for n, content in enumerate(contents)
    ]
    assert sorted(
        path.read_bytes() for path in tmp_path.glob("raw/*/upload_20260624_120000_*")
    ) == sorted(contents)


def test_landed_upload_is_not_overwritten(spark, tmp_path):
    first_manifest, second_manifest = (
        collect_sorted_rows(
            land_csv_uploads(
                spark,
                write_uploads(tmp_path / name, [("a.csv", content)]),
                str(tmp_path / "raw"),
            )
        )
        for name, content in (("first", TEXT), ("second", b"changed"))
    )
    assert first_manifest == second_manifest


def test_sample_upload_results_match_reference_sql_on_raw_lines(
    spark, sample_dir, tmp_path
):
    listing, lines = [], []
    completed_uploads_query = (
        "FROM csv_uploads WHERE object_key LIKE '%.csv' OR object_key LIKE '%.csv.gz'"
    )
    for file_id, key, _, content in collect_sorted_rows(
        run_sql(completed_uploads_query, sample_dir)
    ):
        try:
            csv_bytes = gzip.decompress(content) if key.endswith(".gz") else content
        except (OSError, EOFError, zlib.error):
            continue
        listing.append((file_id, "a.csv", BATCH_TS))
        lines += [
            (file_id, line.decode(errors="replace"))
            for line in csv_bytes.removeprefix(b"\xef\xbb\xbf").splitlines()
        ]
    reference_dir = write_tables(
        tmp_path,
        landed_files=listing,
        raw_lines=[(n, *line) for n, line in enumerate(lines)],
    )
    counts_query = """SELECT file_id, (SELECT count(*) FROM raw_lines l WHERE l.file_id = f.file_id),
                    count(line_id), count(corrupt_line), count(*) FILTER (is_valid)
                FROM csv_files f LEFT JOIN checked_extract_rows USING (file_id) GROUP BY file_id"""

    manifest_df = (
        land_csv_uploads(spark, sample_dir)
        .filter("verdict <> 'unreadable'")
        .drop("byte_count", "content_sha256")
    )
    assert collect_sorted_rows(manifest_df.drop("verdict")) == collect_sorted_rows(
        run_sql(with_shared_views(counts_query), reference_dir)
    )
    expected_statuses = run_sql(
        equivalent_sql(check_csv_headers), reference_dir
    ).select(["file_id", "verdict"])
    assert collect_sorted_rows(
        manifest_df.select("file_id", "verdict")
    ) == collect_sorted_rows(expected_statuses)
