"""Detect the type of extract source at a path."""

from pyspark.sql import SparkSession

from coverstar.sources.csv_folder import CsvFolder
from coverstar.sources.extracts import ExtractSource, ExtractTables
from coverstar.sources.raw_folder import RawFolder
from coverstar.sources.tables import has_table


def open_source(spark: SparkSession, path: str) -> ExtractSource:
    """Open the extract source at `path`: a data directory, the ingest job's raw layer, or plain CSV files."""
    if has_table(spark, path, "landed_files"):
        return ExtractTables(spark, path)
    raw_folder = RawFolder(spark, path)
    return raw_folder if raw_folder.has_files() else CsvFolder(spark, path)
