"""Land the CSV files uploaded by branch offices and build a receipt for each.

Uploads are written by the same tasks that read them. Corrupt gzip files are quarantined
in a separate folder, so Spark can read the entire folder of readable files.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.functions.dates import format_compact_timestamp
from coverstar.functions.numbers import coalesce_zero
from coverstar.operators.validation import is_valid
from coverstar.paths import SharedPath, without_globs
from coverstar.scratch import materialize, output_folder
from coverstar.sources.csv_folder import extract_header_lines, read_data_lines
from coverstar.sources.csv_lines import classify_header, parse_lines
from coverstar.sources.tables import has_table, read_table
from coverstar.workers import distribute_package, get_task_filesystem

READABLE = "uploads"
UNREADABLE = "unreadable_uploads"

_CSV_SUFFIX_PATTERN = r"(\.csv(?:\.gz)?)\z"
_COUNTS = ("line_count", "row_count", "corrupt_rows", "valid_rows")
# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most about 16 MB.
_COMPRESSED_CHUNK_BYTES = 1 << 14


def land_uploads(uploads_df: DataFrame, raw: SharedPath) -> DataFrame:
    """Write completed uploads not yet in `raw`. Returns file_id, is_readable, byte_count and content_sha256."""
    distribute_package(raw.spark)
    suffix = F.regexp_extract("object_key", _CSV_SUFFIX_PATTERN, 1)
    file_name = F.concat(
        F.lit("upload_"),
        format_compact_timestamp("last_modified"),
        F.lit("_"),
        "file_id",
        suffix,
    )
    completed_df = uploads_df.filter(suffix != "").select(
        "file_id", file_name.alias("name"), "content"
    )
    schema = (
        "file_id bigint, is_readable boolean, byte_count bigint, content_sha256 string"
    )
    return materialize(
        completed_df.mapInArrow(partial(_land_batches, raw=str(raw)), schema)
    )


def build_upload_receipts(landed_df: DataFrame, raw: SharedPath) -> DataFrame:
    """Add each file's header validation verdict and its line and row counts to the output of `land_uploads`."""
    spark, folder = raw.spark, raw / READABLE
    paths = [without_globs(folder)] if folder.exists() else []
    text_df = spark.read.text(paths)
    data_lines_df = read_data_lines(spark.read, paths)
    line_counts_df = text_df.groupBy(_file_id()).agg(F.count("*").alias("line_count"))
    row_counts_df = (
        parse_lines(data_lines_df.select(_file_id(), "*").toDF("file_id", "line"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count("corrupt_line").alias("corrupt_rows"),
            F.count_if(is_valid()).alias("valid_rows"),
        )
    )
    for stats_df in (
        extract_header_lines(text_df, _file_id()),
        line_counts_df,
        row_counts_df,
    ):
        landed_df = landed_df.join(stats_df, "file_id", "left")
    is_readable = F.col("is_readable")
    return landed_df.select(
        "file_id",
        "byte_count",
        "content_sha256",
        F.when(is_readable, classify_header(F.col("header_line")))
        .otherwise("unreadable")
        .alias("verdict"),
        *(F.when(is_readable, coalesce_zero(name)).alias(name) for name in _COUNTS),
    )


def land_csv_uploads(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Land the uploaded `.csv` and `.csv.gz` files byte for byte and return receipts for their senders.

    Landed files are never overwritten. Returns one row per file, computed from the landed copy: size, SHA-256,
    header verdict, and counts of lines, rows, corrupt rows and valid rows. Line endings and compression
    do not affect the counts. Corrupt gzip files are also landed, with verdict `unreadable` and null counts.
    """
    if not has_table(spark, data_dir, "csv_uploads"):
        raise SourceError(f"cannot read the table csv_uploads in {data_dir}")
    raw = output_folder(spark, raw_dir, "raw")
    return build_upload_receipts(
        land_uploads(read_table(spark, data_dir, "csv_uploads"), raw), raw
    )


def is_valid_gzip(content: bytes) -> bool:
    """Return whether `content` is one or more complete gzip members with valid checksums and no trailing data."""
    decompressor = zlib.decompressobj(wbits=31)
    try:
        for start in range(0, len(content), _COMPRESSED_CHUNK_BYTES):
            chunk = content[start : start + _COMPRESSED_CHUNK_BYTES]
            while chunk:
                decompressor = (
                    zlib.decompressobj(wbits=31) if decompressor.eof else decompressor
                )
                decompressor.decompress(chunk)
                chunk = decompressor.unused_data
    except zlib.error:
        return False
    return decompressor.eof


def _land_batches(
    batches: Iterator[pa.RecordBatch], raw: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = get_task_filesystem(raw)
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_land_file(filesystem, root, **upload) for upload in batch.to_pylist()]
        )


def _land_file(
    filesystem: FileSystem, root: str, file_id: int, name: str, content: bytes
) -> dict:
    def exists_in(folder: str) -> bool:
        return filesystem.get_file_info(f"{root}/{folder}/{name}").type == FileType.File

    folder = next(filter(exists_in, (READABLE, UNREADABLE)), None)
    if folder is None:
        folder = (
            UNREADABLE
            if name.endswith(".gz") and not is_valid_gzip(content)
            else READABLE
        )
        filesystem.create_dir(f"{root}/{folder}")
        temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{root}/{folder}/{name}")
    with filesystem.open_input_file(f"{root}/{folder}/{name}") as file:
        stats = {
            "byte_count": file.size(),
            "content_sha256": hashlib.file_digest(file, "sha256").hexdigest(),
        }
    return {"file_id": file_id, "is_readable": folder == READABLE, **stats}


def _file_id() -> Column:
    stem = F.substring_index("_metadata.file_name", ".", 1)
    return F.substring_index(stem, "_", -1).cast("bigint").alias("file_id")
