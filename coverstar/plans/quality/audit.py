"""Stratified sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.rating import CHARGE_TIERS
from coverstar.operators.enrichment import validate_and_clean
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.order_statistics import values_at_ranks
from coverstar.sources.tables import read_table


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in `one_in` rows per stratum, rounded up, adding the stratum size as `stratum_rows`.

    Each row gets a seeded, collision-free hash of its unique 64-bit ID. The rows with the smallest
    hashes in each stratum are selected, using a threshold found by rank without sorting the stratum.
    """
    hashed = rows.withColumn("_ticket", F.xxhash64(F.lit(seed), id_col))
    threshold_ranks = {"_last_ticket": f"ceil(row_count / {one_in})"}
    thresholds = values_at_ranks(
        hashed,
        strata,
        "_ticket",
        threshold_ranks,
        even_share=F.col("_ticket") / 2.0**64 + 0.5,
    )
    sampled = join_dimension(
        hashed, with_size_stats(thresholds), strata, null_safe=True
    ).filter(F.col("_ticket") <= F.col("_last_ticket"))
    return sampled.select(*rows.columns, F.col("row_count").alias("stratum_rows"))


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a random sample of valid rows for manual audit, stratified by region and premium tier.

    Returns the sampled rows with their stratum size. The sample is deterministic for a given input and seed.
    """
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows"))
    tiered = rows.select("src_id", "region", CHARGE_TIERS.label(), "charges")
    return stratified_sample(
        tiered, ["region", CHARGE_TIERS.name], "src_id", one_in, seed
    )
