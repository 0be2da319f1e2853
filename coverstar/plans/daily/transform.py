"""The transform job and its backfill over all batches."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.dates import timestamp_literal, utc_now
from coverstar.operators.batches import in_batch, get_latest_batch_ts
from coverstar.operators.enrichment import enrich
from coverstar.operators.validation import is_valid
from coverstar.scratch import output_folder, scratch_scope
from coverstar.sources.csv_lines import EXTRACT_COLUMNS, parse_lines
from coverstar.sources.discovery import open_source
from coverstar.sources.extracts import ExtractSource
from coverstar.sources.processed_folder import ProcessedFolder
from coverstar.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformCounts:
    """Row counts for one file before and after validation."""

    rows_in: int
    rows_valid: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_valid

    def __str__(self) -> str:
        return f"{self.rows_in} rows in, {self.rows_valid} valid, {self.rows_dropped} dropped"


@scratch_scope()
def transform(
    source: ExtractSource, processed: ProcessedFolder, run_time: datetime
) -> TransformCounts:
    """Write the valid, enriched rows of the latest source file as the batch for `run_time`.

    Row counts are collected during the write, so the file is parsed only once.
    """
    latest_file = source.newest()
    parsed = parse_lines(source.body([latest_file])).select(
        F.col("line_id").alias("src_id"),
        timestamp_literal(run_time).alias("batch_ts"),
        *EXTRACT_COLUMNS,
    )
    observation = Observation()
    observed = parsed.observe(
        observation,
        F.count("*").alias("rows_in"),
        F.count_if(is_valid()).alias("rows_valid"),
    )
    processed.write_batch(enrich(observed), run_time)

    counts = TransformCounts(**observation.get)
    log.info("transformed %s: %s", latest_file.object_key, counts)
    return counts


def transform_latest_file(
    spark: SparkSession,
    source: str,
    processed_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate and enrich the latest CSV file, and write it as the Parquet batch for `run_time`.

    `source` is the ingest job's raw directory, or any source that job supports. A rerun overwrites
    only this batch. Returns the stored rows, with their bands, risk score and lineage.
    """
    processed = ProcessedFolder(spark, output_folder(spark, processed_dir, "processed"))
    run_time = run_time or utc_now()
    transform(open_source(spark, source), processed, run_time)
    return processed.read_batch(run_time).drop("src_id", "batch_ts")


def backfill(raw_rows: DataFrame, processed: ProcessedFolder) -> None:
    """Enrich and write all batches of typed raw rows in a single scan, without a shuffle."""
    processed.write_batches(_enrich_raw_rows(raw_rows))


def reprocess_batch(
    raw_rows: DataFrame, processed: ProcessedFolder, batch_ts: datetime
) -> None:
    """Re-enrich and overwrite one batch, for example after its extract was corrected."""
    processed.write_batch(
        _enrich_raw_rows(raw_rows.filter(in_batch(batch_ts))), batch_ts
    )


def backfill_enriched_batches(
    spark: SparkSession,
    data_dir: str,
    processed_dir: str | None = None,
    rehearse_redo: bool = False,
) -> DataFrame:
    """Backfill the processed layer from all typed batches, writing one directory per batch.

    If `rehearse_redo` is set, the latest batch is then reprocessed, which overwrites only its directory.
    Returns all stored enriched rows.
    """
    raw_rows = read_table(spark, data_dir, "raw_rows")
    processed = ProcessedFolder(spark, output_folder(spark, processed_dir, "processed"))
    backfill(raw_rows, processed)
    if rehearse_redo and (batch_ts := get_latest_batch_ts(raw_rows)):
        reprocess_batch(raw_rows, processed, batch_ts)
    return processed.read_all()


def _enrich_raw_rows(raw_rows: DataFrame) -> DataFrame:
    return enrich(raw_rows.select("src_id", "batch_ts", *EXTRACT_COLUMNS))
