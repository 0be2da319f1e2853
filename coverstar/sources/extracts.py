"""The source interface for daily CSV extracts and its table-backed implementation."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.functions.dates import TIMESTAMP_FORMAT
from coverstar.functions.text import is_blank
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.ordered import SLICE_COLUMN, RangeSlices
from coverstar.paths import SharedPath
from coverstar.session import run_in_parallel
from coverstar.small import create_small_df
from coverstar.sources.csv_lines import find_header_ids
from coverstar.sources.tables import has_table, read_table

# Excludes incomplete uploads (".csv.tmp") and marker files.
CSV_SUFFIX = ".csv"


@dataclass(frozen=True, order=True)
class ExtractFile:
    """Metadata for one source CSV file. Ordered by modification time, so `max` returns the latest."""

    last_modified: datetime
    file_id: int
    object_key: str

    @property
    def stamp(self) -> str:
        return self.last_modified.strftime(TIMESTAMP_FORMAT)


# A subset of a source's files, or None for all files.
FileSelection = Sequence[ExtractFile] | None


class ExtractSource(ABC):
    """Base class for sources that list CSV files and read their lines."""

    spark: SparkSession

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return file_id, object_key and last_modified for each fully uploaded CSV file."""

    @abstractmethod
    def lines(self, files: FileSelection = None) -> DataFrame:
        """Return file_id, line_id and line for every line. line_id defines the order within a file."""

    def files(self) -> list[ExtractFile]:
        """Collect the listing, oldest first. Intended for work that already needs a file system call per file."""
        return sorted(ExtractFile(**row.asDict()) for row in self.listing().collect())

    def newest(self) -> ExtractFile:
        """Return the most recently uploaded file, breaking ties by highest file ID."""
        latest_row = (
            self.listing().orderBy(F.desc("last_modified"), F.desc("file_id")).first()
        )
        if latest_row is None:
            raise SourceError("there is no raw CSV file")
        return ExtractFile(**latest_row.asDict())

    def headers(self) -> DataFrame:
        """Return file_id and header_line (the first non-blank line) for each file that has one."""
        lines_df = self.lines()
        header_ids_df = with_size_stats(
            find_header_ids(lines_df).withColumnRenamed("header_id", "line_id")
        )
        headers_df = join_dimension(
            lines_df, header_ids_df, ["file_id", "line_id"], "left_semi"
        )
        return headers_df.select("file_id", F.col("line").alias("header_line"))

    def body(self, files: FileSelection = None) -> DataFrame:
        """Like `lines`, but return only the lines after each file's header. Blank lines may be omitted."""
        lines_df = self.lines(files)
        joined_df = join_dimension(
            lines_df, with_size_stats(find_header_ids(lines_df)), ["file_id"], "inner"
        )
        return joined_df.filter(F.col("line_id") > F.col("header_id")).drop("header_id")

    def copy_parts(
        self, files: Sequence[ExtractFile], output_dir: SharedPath
    ) -> dict[int, int]:
        """Write each file in parallel as `file_id=ID/part=NNNNN/part-*.txt` and return line counts by file ID.

        Part 0 ends with the header, and the remaining parts follow in numeric order.
        """
        lines_df = self.lines(files)
        file_stats_df = lines_df.groupBy("file_id").agg(
            F.count("*").alias("lines"),
            F.min(F.when(~is_blank("line"), F.col("line_id"))).alias("header_id"),
        )
        slices, file_stats = run_in_parallel(
            self.spark,
            lambda: RangeSlices.of(lines_df, ["file_id", "line_id"]),
            file_stats_df.collect,
        )
        header_ids_df = create_small_df(
            self.spark,
            (row.asDict() for row in file_stats),
            "file_id bigint, header_id bigint",
        )
        part_number = F.when(
            F.col("line_id") > F.col("header_id"), F.col(SLICE_COLUMN) + 1
        ).otherwise(0)
        (
            join_dimension(slices.assign(lines_df), header_ids_df, ["file_id"])
            .withColumn("part", F.lpad(part_number.cast("string"), 5, "0"))
            .repartitionById(slices.count, SLICE_COLUMN)
            .sortWithinPartitions("file_id", "part", "line_id")
            .select("file_id", "part", "line")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_id", "part")
            .text(str(output_dir), compression="none", lineSep="\n")
        )
        return {row.file_id: row.lines for row in file_stats}


class ExtractTables(ExtractSource):
    """Extract source backed by the landed_files and raw_lines tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        for name in ("landed_files", "raw_lines"):
            if not has_table(spark, data_dir, name):
                raise SourceError(f"cannot read the table {name} in {data_dir}")
        self.spark = spark
        self._objects = read_table(spark, data_dir, "landed_files").filter(
            F.col("object_key").endswith(CSV_SUFFIX)
        )
        self._lines = read_table(spark, data_dir, "raw_lines")

    def listing(self) -> DataFrame:
        return self._objects

    def lines(self, files: FileSelection = None) -> DataFrame:
        if files is None:
            return join_dimension(
                self._lines, self._objects.select("file_id"), ["file_id"], "left_semi"
            )
        return self._lines.filter(
            F.col("file_id").isin([file.file_id for file in files])
        )
