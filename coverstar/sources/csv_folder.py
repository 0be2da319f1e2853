"""Read plain CSV files with any mix of LF, CRLF and CR line endings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from coverstar.errors import SourceError
from coverstar.functions.text import is_blank
from coverstar.paths import FileEntry, SharedPath, without_globs
from coverstar.small import create_small_df
from coverstar.sources.byte_ranges import copy_in_ranges
from coverstar.sources.csv_lines import EXTRACT_COLUMNS, line_position
from coverstar.sources.extracts import (
    CSV_SUFFIX,
    ExtractFile,
    ExtractSource,
    FileSelection,
)

# Make the CSV reader skip blank lines and each file's header without splitting the remaining lines.
_WHOLE_LINE_OPTIONS = {
    "header": "true",
    "sep": "\x1e\x1f\x1e",
    "quote": "",
    "escape": "",
}
# Name the single column after the expected header, since the reader logs a warning for each mismatch.
_LINE_SCHEMA = f"`{','.join(EXTRACT_COLUMNS)}` string"
# Avoid reading the part files of directories with a .csv suffix, such as landed extracts.
_FILE_FILTER_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{CSV_SUFFIX}",
}


class CsvFolder(ExtractSource):
    """Extract source backed by a CSV file or a directory of them. Each file ID is a hash of the file name."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.path = SharedPath(spark, path)
        if not self.path.exists():
            raise SourceError(f"cannot read {path}")

    def listing(self) -> DataFrame:
        entries = (
            {
                "name": entry.path.encoded_name,
                "object_key": str(entry.path),
                "last_modified": entry.modified_at,
            }
            for entry in self._entries()
        )
        listing_df = create_small_df(
            self.spark, entries, "name string, object_key string, last_modified string"
        )
        return listing_df.select(
            _file_id("name"), "object_key", F.col("last_modified").cast("timestamp_ntz")
        )

    def lines(self, files: FileSelection = None) -> DataFrame:
        return _with_line_ids(
            self.spark.read.options(**_FILE_FILTER_OPTIONS).text(self._patterns(files))
        )

    def headers(self) -> DataFrame:
        return extract_header_lines(
            self.spark.read.options(**_FILE_FILTER_OPTIONS).text(self._patterns(None)),
            _file_id(),
        )

    def body(self, files: FileSelection = None) -> DataFrame:
        return _with_line_ids(
            read_data_lines(
                self.spark.read.options(**_FILE_FILTER_OPTIONS), self._patterns(files)
            )
        )

    def copy_parts(
        self, files: Sequence[ExtractFile], output_dir: SharedPath
    ) -> dict[int, int]:
        sizes = {str(entry.path): entry.size for entry in self._entries()}
        manifest = (
            {
                "file_id": file.file_id,
                "uri": file.object_key,
                "size": sizes[file.object_key],
            }
            for file in files
        )
        return copy_in_ranges(
            create_small_df(
                self.spark, manifest, "file_id bigint, uri string, size bigint"
            ),
            output_dir,
        )

    def _entries(self) -> list[FileEntry]:
        named_entries = ((entry, entry.path.name) for entry in self.path.files())
        return [
            entry
            for entry, name in named_entries
            if name.endswith(CSV_SUFFIX) and not name.startswith((".", "_"))
        ]

    def _patterns(self, files: FileSelection) -> list[str]:
        paths = (
            [entry.path for entry in self._entries()]
            if files is None
            else [file.object_key for file in files]
        )
        return list(map(without_globs, paths))


def stream_data_lines(source_dir: SharedPath) -> DataFrame:
    """Stream file_id and line, excluding headers, from CSV files as they arrive in the directory."""
    lines_df = read_data_lines(
        source_dir.spark.readStream.options(**_FILE_FILTER_OPTIONS),
        f"{without_globs(source_dir)}/*{CSV_SUFFIX}",
    )
    return lines_df.select(_file_id(), _line(lines_df))


def read_data_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read the non-blank lines after each file's header into a single column."""
    return reader.schema(_LINE_SCHEMA).options(**_WHOLE_LINE_OPTIONS).csv(paths)


def extract_header_lines(text_df: DataFrame, file_id: Column) -> DataFrame:
    """Return file_id and header_line from a text scan. Like the CSV reader, search only each file's first split."""
    first_split_df = text_df.filter(
        (F.col("_metadata.file_block_start") == 0) & ~is_blank("value")
    )
    indexed_df = first_split_df.select(
        file_id.alias("file_id"),
        "value",
        F.monotonically_increasing_id().alias("place"),
    )
    return indexed_df.groupBy("file_id").agg(
        F.min_by("value", "place").alias("header_line")
    )


def _with_line_ids(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(_file_id(), line_position().alias("line_id"), _line(scan_df))


def _line(scan_df: DataFrame) -> Column:
    return F.col(f"`{scan_df.columns[0]}`").alias("line")


def _file_id(name_col: str = "_metadata.file_name") -> Column:
    return F.shiftrightunsigned(F.xxhash64(name_col), 1).alias("file_id")
