"""Flat CSV extracts of the warehouse for tools that cannot read Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverstar.operators.copies import (
    COPIES_COLUMN,
    expand_duplicates,
    deduplicate_with_counts,
)
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.plans.warehouse.star import Star
from coverstar.scratch import output_folder, scratch_scope

# Spark's defaults trim strings, truncate timestamps to milliseconds and conflate nulls with empty strings.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_export(df: DataFrame, path: str) -> None:
    r"""Write CSV files with a header to a new directory.

    Null is written as \N. Strings resembling this marker are escaped with an extra backslash, which `read_export` removes.
    """
    escaped_columns = {
        name: F.regexp_replace(name, r"\A(\\+N)\z", r"\\$1")
        for name in _text_columns(df.schema)
    }
    df.withColumns(escaped_columns).write.options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_export` losslessly, including multiline strings."""
    df = (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )
    return df.withColumns(
        {
            name: F.regexp_replace(name, r"\A\\(\\+N)\z", "$1")
            for name in _text_columns(schema)
        }
    )


def filter_facts_by_segment(
    facts: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    smoker: str,
    region_names: Sequence[str],
) -> DataFrame:
    """Return the facts for the given smoker status and regions, as stored and without cleaning.

    Every join match is kept. Customer rows are deduplicated before the join, and the result is then
    expanded by their duplicate counts.
    """
    selected_regions = regions.filter(F.col("region_name").isin(*region_names))
    region_facts = join_dimension(
        facts, with_size_stats(selected_regions), ["region_id"], "inner"
    )
    segment = customers.filter(F.col("smoker") == smoker).select(
        "customer_id", "age", "sex", "bmi"
    )
    joined = join_dimension(
        region_facts,
        with_size_stats(deduplicate_with_counts(segment)),
        ["customer_id"],
        "inner",
    )
    return expand_duplicates(
        joined.select(
            "claim_id",
            "region_name",
            "age",
            "sex",
            "bmi",
            "charges",
            "loaded_at",
            COPIES_COLUMN,
        )
    )


def export_segment(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    smoker: str = "yes",
    region_names: Sequence[str] = ("southeast", "southwest"),
) -> DataFrame:
    """Export the facts for the given smoker status and regions as CSV, for tools that cannot read Parquet.

    The export is lossless and applies no cleaning: nulls, empty strings, whitespace, NaN and microseconds
    are all preserved. Returns the rows read back from the export.
    """
    star = Star.open(spark, data_dir)
    path = str(output_folder(spark, export_dir, "export"))
    with scratch_scope():
        segment_facts = filter_facts_by_segment(
            star.facts, star.customers, star.regions, smoker, region_names
        )
        write_export(segment_facts, path)
    return read_export(spark, path, segment_facts.schema)


def _text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType.typeName() == "string"]
