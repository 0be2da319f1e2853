"""The processed layer: one Parquet directory of enriched rows per batch."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.functions.dates import TIMESTAMP_FORMAT
from coverstar.paths import ScratchDirectory, SharedPath
from coverstar.session import unsorted_writes

ENRICHED_SCHEMA = """src_id bigint, batch_ts timestamp_ntz,
    age int, sex string, bmi double, children int, smoker string, region string, charges double,
    bmi_category string, age_group string, risk_score double, charges_bucket string,
    ingestion_timestamp string, job_version string"""

# Archive directory for overwritten batches. Spark ignores it because of the leading underscore.
REPLACED = "_replaced"

# Maximum concurrent batch writers per task. Each buffers at most one row group in memory.
MAX_OPEN_BATCHES = 32
ROW_GROUP_BYTES = 16 * 2**20

_PREFIX = "batch="


class ProcessedFolder:
    """Stores batches in `batch=<timestamp>` partitions so that each can be reprocessed independently.

    A batch is staged in a hidden directory and then swapped in, so a failed job preserves the previous data.
    """

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.path = SharedPath(spark, path)

    def folder_of(self, batch_ts: datetime) -> SharedPath:
        fractional_seconds = f".{batch_ts.microsecond:06d}".rstrip("0").rstrip(".")
        return (
            self.path
            / f"{_PREFIX}{batch_ts.strftime(TIMESTAMP_FORMAT)}{fractional_seconds}"
        )

    def write_batch(self, df: DataFrame, batch_ts: datetime) -> None:
        """Overwrite the partition for `batch_ts` with `df`."""
        with ScratchDirectory(self.path, "_incoming") as staging_dir:
            df.write.parquet(str(staging_dir))
            self._swap_in(staging_dir, self.folder_of(batch_ts))

    def write_batches(self, df: DataFrame) -> None:
        """Overwrite all batch partitions present in `df` in one job, leaving the others unchanged."""
        partition_value = F.translate(F.col("batch_ts").cast("string"), " -:", "_")
        with ScratchDirectory(self.path, "_incoming") as staging_dir:
            with unsorted_writes(df.sparkSession, MAX_OPEN_BATCHES):
                writer = df.withColumn("batch", partition_value).write.option(
                    "parquet.block.size", ROW_GROUP_BYTES
                )
                writer.parquet(str(staging_dir), partitionBy="batch")
            for folder in _list_batch_folders(staging_dir):
                self._swap_in(folder, self.path / folder.name)

    def read_batch(self, batch_ts: datetime) -> DataFrame:
        """Read one batch, which must be committed."""
        folder = self.folder_of(batch_ts)
        if not _is_committed(folder):
            raise SourceError(f"there is no finished batch in {folder}")
        return self._read([folder])

    def read_newest(self) -> DataFrame:
        """Read the committed batch with the latest batch timestamp, regardless of when it was written."""
        for folder in reversed(_list_batch_folders(self.path)):
            if _is_committed(folder):
                return self._read([folder])
        raise SourceError(f"there is no finished batch in {self.path}")

    def read_all(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(list(filter(_is_committed, _list_batch_folders(self.path))))

    def _read(self, folders: list[SharedPath]) -> DataFrame:
        reader = self.spark.read.schema(ENRICHED_SCHEMA).option(
            "pathGlobFilter", "*.parquet"
        )
        return reader.parquet(*map(str, folders))

    def _swap_in(self, staged_dir: SharedPath, target_dir: SharedPath) -> None:
        if target_dir.exists():
            target_dir.move_to(
                self.path / REPLACED / f"{target_dir.name}-{uuid.uuid4().hex}"
            )
        staged_dir.move_to(target_dir)


def _list_batch_folders(parent: SharedPath) -> list[SharedPath]:
    """List batch directories, oldest first. Their timestamped names sort chronologically."""
    return [parent / name for name in parent.names() if name.startswith(_PREFIX)]


def _is_committed(folder: SharedPath) -> bool:
    """Check that a batch has Parquet files and no `_temporary` directory from an uncommitted in-place write."""
    names = folder.names()
    return "_temporary" not in names and any(
        name.endswith(".parquet") for name in names
    )
