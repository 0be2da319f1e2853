"""Fuzzy matching to distinguish misspelled region names from new regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.operators.enrichment import validate_and_clean
from coverstar.plans.warehouse.star import REGION_DIMENSION
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table


def find_unknown_regions(raw_rows: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the cleaned region names of valid rows that are not in `known_df`, with row and batch counts."""
    counts_by_batch = (
        validate_and_clean(raw_rows)
        .groupBy(F.col("region").alias("region_name"), "batch_ts")
        .count()
    )
    totals = counts_by_batch.groupBy("region_name").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("batch_count")
    )
    return totals.join(known_df, "region_name", "left_anti")


def fuzzy_match_regions(unknown_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match each unknown name to the closest known name within edit distance 1, comparing only letters and digits.

    Two such strings become equal after deleting at most one character from each, so joining on these
    deletion variants avoids a cross join.
    """
    variants = _deletion_variants(unknown_df.select("region_name"))
    lookup = _deletion_variants(known_df).withColumnsRenamed(
        {"region_name": "suggested_name", "letters": "their_letters"}
    )
    candidates = variants.join(lookup, "form").withColumn(
        "edits", F.levenshtein("letters", "their_letters", threshold=1)
    )
    best_match = F.min(
        F.struct("edits", F.col("region_id").alias("suggested_id"), "suggested_name")
    )
    suggestions = (
        candidates.filter(F.col("edits") >= 0)
        .groupBy("region_name")
        .agg(best_match.alias("nearest"))
    )
    return suggestions.select(
        "region_name", "nearest.suggested_id", "nearest.suggested_name", "nearest.edits"
    )


def suggest_region_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an existing region for each unknown region name, since a single unknown name aborts a guarded load.

    Returns one row per unknown name, with the number of affected rows and batches. Matching ignores
    non-alphanumeric characters and allows one edit. A name without a suggestion is probably a new region.
    """
    known_df = REGION_DIMENSION.ids(read_table(spark, data_dir, "wh_regions"))
    unknown_df = materialize(
        find_unknown_regions(read_table(spark, data_dir, "raw_rows"), known_df)
    )
    return unknown_df.join(
        fuzzy_match_regions(unknown_df, known_df), "region_name", "left"
    )


def _deletion_variants(names: DataFrame) -> DataFrame:
    """Explode each name into its normalized `letters` and every single-character deletion, hashed as `form`."""
    normalized = names.withColumn(
        "letters", F.regexp_replace("region_name", r"[^\p{L}\p{N}]", "")
    ).filter("letters != ''")
    positions = F.sequence(F.lit(1), F.length("letters") + 1)
    hashes = F.transform(
        positions,
        lambda position: F.xxhash64(
            F.overlay("letters", F.lit(""), position, F.lit(1))
        ),
    )
    return normalized.withColumn("form", F.explode(F.array_distinct(hashes)))
