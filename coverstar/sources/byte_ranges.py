"""Distributed byte-for-byte copy of text files, split into parts on line boundaries.

Spark's text reader drops line terminators and the byte order mark, so it cannot make an exact copy. Instead,
each task reads and writes raw byte ranges. Only the list of ranges is shuffled.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar.functions.text import BYTE_ORDER_MARK
from coverstar.operators.ordered import MAX_SLICES
from coverstar.paths import SharedPath
from coverstar.session import shuffle_partitions
from coverstar.workers import distribute_package, get_task_filesystem

# Default range size, increased for files that would otherwise have more than `MAX_SLICES` ranges.
RANGE_BYTES = 128 << 20

_CHUNK_BYTES = 1 << 20
_LINE_END = re.compile(rb"[\r\n]")
_CONTENT = re.compile(rb"[^ \t\r\n]")


def copy_in_ranges(files: DataFrame, folder: SharedPath) -> dict[int, int]:
    """Copy `files` (file_id, uri, size) as `ExtractSource.copy_parts` describes, and return line counts by file_id."""
    with_step = files.filter("size > 0").withColumn(
        "step", F.expr(f"greatest({RANGE_BYTES}, size div {MAX_SLICES} + 1)")
    )
    ranges = with_step.withColumn(
        "part", F.explode(F.expr("sequence(0, (size - 1) div step + 1)"))
    )
    return _copy_distributed(ranges, partial(_copy_range, str(folder)))


def copy_presplit_files(parts: DataFrame, folder: SharedPath) -> dict[int, int]:
    """Like `copy_in_ranges`, but for files already split into `parts` (file_id, part, uri, size)."""
    return _copy_distributed(parts, partial(_copy_part, str(folder)))


def _copy_distributed(parts: DataFrame, copy: Callable[..., int]) -> dict[int, int]:
    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "file_id": batch["file_id"],
                    "lines": [copy(**row) for row in batch.to_pylist()],
                }
            )

    distribute_package(parts.sparkSession)
    repartitioned = parts.repartition(
        shuffle_partitions(parts.sparkSession), "file_id", "part"
    )
    return dict(
        repartitioned.mapInArrow(copy_partition, "file_id bigint, lines bigint")
        .groupBy("file_id")
        .sum("lines")
        .collect()
    )


def _copy_part(folder: str, file_id: int, part: int, uri: str, size: int) -> int:
    filesystem, path = get_task_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return _write(_read_chunks(file, 0, size), folder, file_id, part)


def _copy_range(
    folder: str, file_id: int, uri: str, size: int, step: int, part: int
) -> int:
    """Copy the header for part 0; for any other part, copy the data lines that start in its byte range."""
    filesystem, path = get_task_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        bom = BYTE_ORDER_MARK.encode()
        text_start = len(bom) if file.read_at(len(bom), 0) == bom else 0
        header_end = _find_line_end(
            file, _find_byte(file, _CONTENT, text_start, size), size
        )
        boundaries = (
            max(_find_line_end(file, index * step, size), header_end)
            for index in (part - 1, part)
        )
        start, end = boundaries if part else (0, header_end)
        return (
            _write(_read_chunks(file, start, end), folder, file_id, part)
            if start < end
            else 0
        )


def _write(chunks: Iterator[bytes], folder: str, file_id: int, part: int) -> int:
    """Write one part to a hidden temp file and rename it, so task retries are safe. Returns the line count."""
    filesystem, path = get_task_filesystem(
        f"{folder}/file_id={file_id}/part={part:05d}"
    )
    filesystem.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    line_count = 0
    last_byte = b""
    with filesystem.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
            line_count += (
                chunk.count(b"\n")
                + chunk.count(b"\r")
                - (last_byte + chunk).count(b"\r\n")
            )
            last_byte = chunk[-1:]
    filesystem.move(temp_path, f"{path}/part-0.txt")
    return line_count + (last_byte not in b"\r\n")


def _find_line_end(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the exclusive end offset of the line containing `offset`, including its terminator."""
    eol_offset = _find_byte(file, _LINE_END, offset, size)
    return (
        size
        if eol_offset + 1 >= size
        else eol_offset + 1 + (file.read_at(2, eol_offset) == b"\r\n")
    )


def _find_byte(file: pa.NativeFile, pattern: re.Pattern, start: int, size: int) -> int:
    for index, chunk in enumerate(_read_chunks(file, start, size)):
        if match := pattern.search(chunk):
            return start + index * _CHUNK_BYTES + match.start()
    return size


def _read_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    return (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, _CHUNK_BYTES)
    )
