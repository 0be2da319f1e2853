"""Read `.warc` and `.warc.gz` files into one row per record, as input for `resolve_revisits`.

Spark lists the files and distributes them across tasks. Each task streams its files and holds one batch of
records in memory at a time, so archives can be any size and no records are shuffled.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from coverstar.paths import SharedPath, without_globs
from coverstar.session import shuffle_partitions
from coverstar.workers import distribute_package, get_task_filesystem

BATCH_BYTES = 8 << 20
MAX_HEAD_BYTES = 1 << 20

_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record": pa.binary(),
        "fault": pa.string(),
    }
)
_CHUNK_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_LINE_ENDS = (b"\r\n", b"\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$")


class _CorruptArchiveError(Exception):
    """Raised when the input is not a complete WARC record."""


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the archives in `input_dir` into one row per record: file, offset, record and fault.

    `offset` is in uncompressed bytes. Compression is detected from magic bytes rather than the file name, and
    may be per record or per file. A corrupt or truncated file yields the records before the error, then one row
    with a null record and the error message in `fault`; other files are unaffected. An empty file yields no rows.
    """
    distribute_package(spark)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(without_globs(SharedPath(spark, input_dir))).select("path")
    return files.repartition(shuffle_partitions(spark), "path").mapInArrow(
        _read_files, from_arrow_schema(_SCHEMA)
    )


def split_records(stream: BinaryIO) -> Iterator[dict]:
    """Split a stream into records by Content-Length, since a payload may itself look like a record."""
    offset = 0
    try:
        while line := stream.readline(MAX_HEAD_BYTES):
            if line in _LINE_ENDS:
                offset += len(line)
                continue
            record = _read_record(line, stream)
            yield {"offset": offset, "record": record}
            offset += len(record)
    except (_CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"offset": offset, "fault": str(error)}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _read_file(uri) for batch in batches for uri in batch["path"].to_pylist()
    ):
        rows.append(row)
        buffered_bytes += len(row["file"]) + len(row.get("record", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    filesystem, path = get_task_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _CHUNK_BYTES
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file) if file.peek().startswith(_GZIP_MAGIC) else file
        )
        yield from ({"file": uri, **row} for row in split_records(stream))


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    if not first_line.startswith(b"WARC/"):
        raise _CorruptArchiveError("no record begins here")
    record, line = bytearray(first_line), first_line
    while line and line not in _LINE_ENDS:
        record += (line := stream.readline(MAX_HEAD_BYTES - len(record)))
    length_match = _CONTENT_LENGTH.search(record)
    if not line or not length_match:
        raise _CorruptArchiveError("the header has no end or no length")
    record_size = len(record) + int(length_match[1])
    # Read in chunks so that a corrupt Content-Length cannot allocate more memory than the file's contents need.
    while len(record) < record_size and (
        chunk := stream.read(min(_CHUNK_BYTES, record_size - len(record)))
    ):
        record += chunk
    if len(record) < record_size:
        raise _CorruptArchiveError("the record is cut off")
    return bytes(record)
