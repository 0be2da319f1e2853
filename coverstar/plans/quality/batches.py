"""Volume monitoring, drift detection and change detection across batches.

Window functions here run on data already aggregated to a few rows per batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when, null_as_false
from coverstar.functions.dates import cast_to_date
from coverstar.functions.rating import AGE_GROUPS, BMI_CATEGORIES, CHARGE_TIERS, Bands
from coverstar.operators.enrichment import CUSTOMER_KEY, validate_and_clean
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.sources.tables import read_table

UPLOAD_DEADLINE = timedelta(hours=1)
BASELINE_BATCHES = 7
VOLUME_TOLERANCE = 2
DRIFT_THRESHOLD = 0.1


def batch_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the daily feed for missed days, late uploads and volume anomalies.

    Returns one row per batch. Its volume is "low" if under half, or "high" if over twice, the mean
    row count of the previous seven batches.
    """
    file_counts = (
        read_table(spark, data_dir, "raw_rows").groupBy("batch_ts", "file_id").count()
    )
    batches = (
        file_counts.join(read_table(spark, data_dir, "landed_files"), "file_id", "left")
        .groupBy("batch_ts")
        .agg(
            F.sum("count").alias("row_count"), F.max("last_modified").alias("landed_at")
        )
    )
    window = Window.orderBy("batch_ts")
    row_count = F.col("row_count")
    baseline = F.avg("row_count").over(window.rowsBetween(-BASELINE_BATCHES, -1))
    days_since_previous = F.datediff(
        cast_to_date("batch_ts"), cast_to_date(F.lag("batch_ts").over(window))
    )
    volume_rules = [
        (row_count * VOLUME_TOLERANCE < baseline, "low"),
        (row_count > baseline * VOLUME_TOLERANCE, "high"),
    ]
    return batches.select(
        "batch_ts",
        "row_count",
        F.greatest(days_since_previous - 1, F.lit(0)).alias("missed_days"),
        "landed_at",
        null_as_false(
            F.col("landed_at") > F.col("batch_ts") + F.lit(UPLOAD_DEADLINE)
        ).alias("is_late"),
        baseline.alias("usual_rows"),
        case_when(volume_rules, otherwise="normal").alias("volume"),
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution drift between batches, which often indicates an upstream issue.

    Returns one row per batch and binned feature (age, BMI, charges), with the population stability index
    (PSI) against the previous batch and whether it exceeds `DRIFT_THRESHOLD`.
    """
    features = (AGE_GROUPS, BMI_CATEGORIES, CHARGE_TIERS)
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows"))
    banded = rows.select("batch_ts", *(bands.label() for bands in features))
    distributions = banded.groupBy("batch_ts").agg(*map(_smoothed_shares, features))
    window = Window.partitionBy("feature").orderBy("batch_ts")
    batch_pairs = (
        distributions.unpivot(
            "batch_ts", [bands.name for bands in features], "feature", "shares"
        )
        .withColumns(
            {
                "previous_ts": F.lag("batch_ts").over(window),
                "previous_shares": F.lag("shares").over(window),
            }
        )
        .filter(F.col("previous_ts").isNotNull())
    )
    terms = F.zip_with(
        "shares",
        "previous_shares",
        lambda curr, prev: (curr - prev) * F.ln(curr / prev),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    psi_scores = batch_pairs.select(
        "batch_ts", "feature", "previous_ts", psi.alias("psi")
    )
    return psi_scores.withColumn("drifted", F.col("psi") > DRIFT_THRESHOLD)


def _smoothed_shares(bands: Bands) -> Column:
    """Compute each band's share of rows, with additive smoothing of 0.5 to avoid log(0) for empty bands."""
    smoothed_total = F.count("*") + 0.5 * len(bands.labels)
    shares = (
        (F.count_if(F.col(bands.name) == label) + 0.5) / smoothed_total
        for label in bands.labels
    )
    return F.array(*shares).alias(bands.name)


def diff_consecutive_batches(rows: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed in each batch of cleaned `rows`.

    Each row is counted twice: as new in its own batch and as old in the next. Consecutive batches are
    therefore compared by aggregation alone, which avoids skew from customers with many rows.
    """
    window = Window.orderBy("batch_ts")
    batch_sequence = (
        rows.select("batch_ts")
        .distinct()
        .withColumns(
            {
                "previous_ts": F.lag("batch_ts").over(window),
                "next_ts": F.lead("batch_ts").over(window),
            }
        )
    )
    comparison_batches = F.array(
        "next_ts", F.when(F.isnotnull("previous_ts"), F.col("batch_ts"))
    )
    exploded = join_dimension(
        rows, with_size_stats(batch_sequence), ["batch_ts"]
    ).select(
        *CUSTOMER_KEY,
        "region",
        "charges",
        F.posexplode(comparison_batches).alias("is_new", "batch_ts")
    )
    value_counts = (
        exploded.filter(F.isnotnull("batch_ts"))
        .groupBy("batch_ts", *CUSTOMER_KEY, "region", "charges")
        .agg(F.sum(1 - F.col("is_new")).alias("before"), F.sum("is_new").alias("after"))
    )
    rows_before = F.sum("before")
    rows_after = F.sum("after")
    has_changed = F.bool_or(F.col("before") != F.col("after"))
    customers = value_counts.groupBy("batch_ts", *CUSTOMER_KEY).agg(
        case_when(
            [
                (rows_before == 0, "added"),
                (rows_after == 0, "removed"),
                (has_changed, "changed"),
            ]
        ).alias("change_kind"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
    )
    return customers.filter(F.isnotnull("change_kind"))


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the full daily snapshots, so consumers can process customers incrementally.

    Returns one row per batch and customer who was added or removed since the previous batch, or whose
    regions or charges changed, with that customer's row counts in both batches.
    """
    return diff_consecutive_batches(
        validate_and_clean(read_table(spark, data_dir, "raw_rows"))
    )
