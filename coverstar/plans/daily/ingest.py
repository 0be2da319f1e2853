"""The ingest job."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coverstar.functions.dates import format_compact_timestamp
from coverstar.scratch import output_folder
from coverstar.sources.discovery import open_source
from coverstar.sources.extracts import ExtractSource
from coverstar.sources.raw_folder import RawFolder

log = logging.getLogger(__name__)


def ingest(source: ExtractSource, raw: RawFolder) -> None:
    """Copy source files to the raw layer, skipping those already ingested."""
    files = source.files()
    landed = raw.land(source, files)
    log.info("landed %d of %d source files in %s", len(landed), len(files), raw.path)


def ingest_raw_files(
    spark: SparkSession, source: str, raw_dir: str | None = None
) -> DataFrame:
    """Store an unmodified copy of each source CSV under a timestamped name, so any day can be reprocessed.

    `source` is a data directory, a directory of CSV files or a single CSV file. The job is idempotent.
    Returns one row per source file, with the line and byte counts of its copy.
    """
    extracts = open_source(spark, source)
    raw = RawFolder(spark, output_folder(spark, raw_dir, "raw"))
    ingest(extracts, raw)
    source_files = extracts.listing().select(
        "file_id", format_compact_timestamp("last_modified").alias("stamp")
    )
    ingested_files = raw.receipts().join(
        source_files, ["file_id", "stamp"], "left_semi"
    )
    return ingested_files.select("file_id", "stamp", "line_count", "byte_count")
