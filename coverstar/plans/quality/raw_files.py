"""Raw CSV file inspection: row parsing, header validation and line count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import coalesce_zero, total
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.validation import is_loadable, is_valid
from coverstar.sources.csv_lines import (
    EXTRACT_COLUMNS,
    parse_header_names,
    classify_header,
    parse_lines,
)
from coverstar.sources.discovery import open_source
from coverstar.sources.extracts import ExtractSource


def read_raw_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read all CSV files with the fixed schema and no validation, to inspect the data as it was sent.

    Returns one row per line after a file's header. A malformed line does not fail the job: its parseable
    fields are kept, and the full line is returned in `corrupt_line`.
    """
    return parse_lines(open_source(spark, source).body().drop("line_id"))


def read_file_headers(extracts: ExtractSource) -> DataFrame:
    """Return each file's `header_line` (null for an empty file), its cleaned column `names` and a `verdict`."""
    headers = extracts.listing().join(extracts.headers(), "file_id", "left")
    header_line = F.col("header_line")
    return headers.select(
        "file_id",
        header_line,
        parse_header_names(header_line).alias("names"),
        classify_header(header_line).alias("verdict"),
    )


def check_csv_headers(spark: SparkSession, source: str) -> DataFrame:
    """Validate each file's header against the schema. Header changes matter because columns are read by position.

    Returns one row per file with its header, a verdict (ok, reordered, mismatch or empty) and the
    number of missing columns.
    """
    extracts = open_source(spark, source)
    expected_names = F.lit(list(EXTRACT_COLUMNS))
    missing_count = F.size(
        F.coalesce(F.array_except(expected_names, "names"), expected_names)
    )
    return (
        read_file_headers(extracts)
        .withColumn("missing_count", missing_count)
        .drop("names")
    )


def read_csv_by_header(spark: SparkSession, source: str) -> DataFrame:
    """Read all CSV files like `read_raw_csv`, but map columns by name when a header is reordered.

    If read by position, such a file can pass validation with swapped columns, e.g. region and smoker.
    Returns one row per line after a file's header, with `was_reordered` set for remapped files.
    """
    extracts = open_source(spark, source)
    expected_names = F.lit(list(EXTRACT_COLUMNS))
    was_reordered = F.col("verdict") == "reordered"
    header_names = F.when(was_reordered, F.col("names")).otherwise(expected_names)
    positions = F.transform(
        expected_names, lambda name: F.array_position(header_names, name).cast("int")
    ).alias("places")
    layouts = read_file_headers(extracts).select(
        "file_id", was_reordered.alias("was_reordered"), positions
    )
    body = join_dimension(extracts.body(), with_size_stats(layouts), ["file_id"])
    return parse_lines(body, places="places").drop("line_id", "places")


def reconcile_layers(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile line counts per file to verify that no data is lost between layers.

    Returns one row per file. Its skipped, dropped, set-aside and loadable counts sum to its total line
    count. Also includes the total charges of the valid rows and of the loadable rows.
    """
    extracts = open_source(spark, source)
    landed_counts = extracts.lines().groupBy("file_id").agg(F.count("*").alias("lines"))
    parsed_rows = parse_lines(extracts.body()).withColumn("valid", is_valid())
    valid = F.col("valid")
    loadable = F.col("valid") & is_loadable()
    parsed_totals = parsed_rows.groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.count_if(valid).alias("valid"),
        F.count_if(loadable).alias("loadable"),
        total("charges", where=valid).alias("charges_valid"),
        total("charges", where=loadable).alias("charges_loadable"),
    )
    file_totals = (
        extracts.listing()
        .join(landed_counts, "file_id", "left")
        .join(parsed_totals, "file_id", "left")
    )
    return file_totals.select(
        "file_id",
        coalesce_zero("lines").alias("lines_landed"),
        (coalesce_zero("lines") - coalesce_zero("rows")).alias("lines_skipped"),
        (coalesce_zero("rows") - coalesce_zero("valid")).alias("rows_dropped"),
        (coalesce_zero("valid") - coalesce_zero("loadable")).alias("rows_set_aside"),
        coalesce_zero("loadable").alias("rows_loadable"),
        coalesce_zero("charges_valid").alias("charges_valid"),
        coalesce_zero("charges_loadable").alias("charges_loadable"),
    )
