"""The raw layer: an unmodified, write-once copy of every source file under a timestamped name.

A file may be too large for a single task to write, so it lands as a directory of parts:

    extract_20260618_060036_101.csv/
        receipt.json        source location, modification time, line count and byte count
        part=00000/         the header, with any blank lines before it
        part=00001/ ...     the remaining lines, in order

Concatenating the parts in name order reproduces the file byte for byte. The header has its own
part, so readers can skip it by path and read the other parts in parallel, in batch or streaming mode.
LF, CRLF and CR are all treated as line endings.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.functions.dates import format_compact_timestamp
from coverstar.paths import ScratchDirectory, SharedPath, without_globs
from coverstar.scratch import scratch_scope
from coverstar.session import run_in_parallel
from coverstar.sources.byte_ranges import copy_presplit_files
from coverstar.sources.csv_folder import extract_header_lines
from coverstar.sources.csv_lines import line_position
from coverstar.sources.extracts import (
    CSV_SUFFIX,
    ExtractFile,
    ExtractSource,
    FileSelection,
)
from coverstar.sources.tables import SCHEMAS

FILES_PER_JOB = 10_000

_PREFIX = "extract_"
_RECEIPT = "receipt.json"
_PATH = "_metadata.file_path"
_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "part-*.txt"}


class RawFolder(ExtractSource):
    """Stores landed files and serves as the extract source for the transform job."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.path = SharedPath(spark, path)

    def has_files(self) -> bool:
        """Return whether any file has landed, which distinguishes the raw layer from a plain CSV directory."""
        return any((self.path / name / _RECEIPT).exists() for name in self._names()[:1])

    def folder_of(self, file: ExtractFile) -> SharedPath:
        """Return a file's target directory. The file ID prevents collisions between equal timestamps."""
        return self.path / f"{_PREFIX}{file.stamp}_{file.file_id}{CSV_SUFFIX}"

    @scratch_scope()
    def land(
        self, source: ExtractSource, files: Sequence[ExtractFile]
    ) -> list[ExtractFile]:
        """Copy the files that have not landed yet, in batches, and return them.

        Files are staged in a hidden directory and then renamed, so partial copies are never visible.
        """
        landed_names = set(self._names())
        pending_files = [
            file for file in files if self.folder_of(file).name not in landed_names
        ]
        for batch in batched(pending_files, FILES_PER_JOB):
            with ScratchDirectory(self.path, "_incoming") as staging_dir:
                line_counts = source.copy_parts(batch, staging_dir)
                commit_tasks = (
                    partial(
                        self._put_in_place,
                        file,
                        staging_dir,
                        line_counts.get(file.file_id, 0),
                    )
                    for file in batch
                )
                run_in_parallel(self.spark, *commit_tasks)
        return pending_files

    def listing(self) -> DataFrame:
        return self.receipts().select("file_id", "object_key", "last_modified")

    def receipts(self) -> DataFrame:
        """Return the listing with each landed file's formatted timestamp, line_count and byte_count."""
        reader = self.spark.read.schema(
            f"{SCHEMAS['landed_files']}, line_count bigint, byte_count bigint"
        )
        receipts_df = reader.options(
            recursiveFileLookup="true", pathGlobFilter=_RECEIPT
        ).json(self._patterns(None))
        return receipts_df.withColumn(
            "stamp", format_compact_timestamp("last_modified")
        )

    def newest(self) -> ExtractFile:
        """Return the latest file. Names sort chronologically, so only receipts from the latest second are read."""
        names = self._names()
        if not names:
            raise SourceError("there is no raw CSV file")
        latest_prefix = names[-1].rpartition("_")[0]
        receipts = [
            (self.path / name / _RECEIPT).read_json()
            for name in names
            if name.startswith(latest_prefix)
        ]
        return max(
            ExtractFile(
                datetime.fromisoformat(receipt["last_modified"]),
                receipt["file_id"],
                receipt["object_key"],
            )
            for receipt in receipts
        )

    def lines(self, files: FileSelection = None) -> DataFrame:
        return _with_line_ids(self._read(files))

    def headers(self) -> DataFrame:
        return extract_header_lines(
            self._read(None).filter(_part_number() == 0), _file_id()
        )

    def body(self, files: FileSelection = None) -> DataFrame:
        return _with_line_ids(self._read(files).filter(_part_number() > 0))

    def copy_parts(
        self, files: Sequence[ExtractFile], output_dir: SharedPath
    ) -> dict[int, int]:
        listing_df = (
            self.spark.read.format("binaryFile")
            .options(**_READ_OPTIONS)
            .load(self._patterns(files))
        )
        parts_df = listing_df.select(_file_id(), _part_number(), "path", "length").toDF(
            "file_id", "part", "uri", "size"
        )
        return copy_presplit_files(parts_df, output_dir)

    def stream_body(self) -> DataFrame:
        """Stream file_id and line, excluding headers, from files as they land."""
        text_df = self.spark.readStream.options(**_READ_OPTIONS).text(
            f"{without_globs(self.path)}/{_PREFIX}*{CSV_SUFFIX}"
        )
        return text_df.filter(_part_number() > 0).select(
            _file_id().alias("file_id"), F.col("value").alias("line")
        )

    def _put_in_place(
        self, file: ExtractFile, staging_dir: SharedPath, line_count: int
    ) -> None:
        parts_dir = staging_dir / f"file_id={file.file_id}"
        counts = {
            "line_count": line_count,
            "byte_count": parts_dir.size() if line_count else 0,
        }
        (parts_dir / _RECEIPT).create_json(
            asdict(file) | {"last_modified": file.last_modified.isoformat()} | counts
        )
        parts_dir.move_to(self.folder_of(file))

    def _names(self) -> list[str]:
        return [
            name
            for name in self.path.names()
            if name.startswith(_PREFIX) and name.endswith(CSV_SUFFIX)
        ]

    def _patterns(self, files: FileSelection) -> list[str]:
        if files is None:
            return [without_globs(self.path)] if self.path.exists() else []
        return [without_globs(self.folder_of(file)) for file in files]

    def _read(self, files: FileSelection) -> DataFrame:
        return self.spark.read.options(**_READ_OPTIONS).text(self._patterns(files))


def _with_line_ids(text: DataFrame) -> DataFrame:
    line_id = F.shiftleft(_part_number(), 48) + line_position()
    return text.select(
        _file_id().alias("file_id"),
        line_id.alias("line_id"),
        F.col("value").alias("line"),
    )


def _part_number() -> Column:
    return F.substring(F.substring_index(_PATH, "=", -1), 1, 5).cast("bigint")


def _file_id() -> Column:
    file_stem = F.substring_index(F.substring_index(_PATH, "/", -3), CSV_SUFFIX, 1)
    return F.substring_index(file_stem, "_", -1).cast("bigint")
