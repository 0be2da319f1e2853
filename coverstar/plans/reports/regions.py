"""Charges by region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.numbers import is_finite, ratio
from coverstar.functions.rating import CHARGE_TIERS
from coverstar.operators.enrichment import validate_and_clean
from coverstar.operators.joins import fits_broadcast
from coverstar.operators.ordered import RangeSlices, row_number
from coverstar.plans.warehouse.star import Star
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table


def region_report(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Return average charges and policy count per region name, sorted by average charges descending.

    Facts are pre-aggregated by region id before the join, so only one row per region is shuffled or
    ranked. The result matches joining the unaggregated facts: a duplicate dimension row counts twice.
    """
    finite_charges = F.when(is_finite("charges"), F.col("charges"))
    region_totals = facts.groupBy("region_id").agg(
        F.count("*").alias("facts"),
        F.count(finite_charges).alias("charged"),
        F.sum(finite_charges).alias("charges"),
    )
    avg_charges = F.round(ratio(F.sum("charges"), F.sum("charged")), 2)
    grouped = region_totals.join(regions, "region_id").groupBy("region_name")
    report = grouped.agg(
        avg_charges.alias("avg_charges"), F.sum("facts").alias("policy_count")
    )
    sort_keys = {
        "lacks_average": F.isnull("avg_charges"),
        "falling_average": -F.col("avg_charges"),
        "lacks_name": F.isnull("region_name"),
        "name": F.col("region_name"),
    }
    keyed = report.withColumns(sort_keys)
    if fits_broadcast(regions):
        ranked = keyed.withColumn(
            "report_order",
            F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint"),
        )
    else:
        # Region names are free text, so their cardinality may be too high to rank in a single task.
        keyed = materialize(keyed)
        ranked = RangeSlices.of(keyed, list(sort_keys)).window(
            keyed, report_order=row_number()
        )
    return ranked.drop(*sort_keys).orderBy("report_order")


def avg_charges_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard warehouse report of average policy charges per region.

    Returns one row per region name with facts, sorted by average charges descending. Rows with non-finite
    charges are included in the policy count but excluded from the average.
    """
    star = Star.open(spark, data_dir)
    return region_report(star.facts, star.regions)


def charge_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate premium tiers to show whether a region's portfolio is shifting towards the higher tiers.

    Returns one row per batch and region, with the row count per tier, the share of the top two tiers,
    and that share in the region's previous batch.
    """
    rows = validate_and_clean(read_table(spark, data_dir, "raw_rows")).select(
        "batch_ts", "region", CHARGE_TIERS.label()
    )
    tier = F.col(CHARGE_TIERS.name)
    tier_mix = rows.groupBy("batch_ts", "region").agg(
        *(
            F.count_if(tier == label).alias(f"{label}_count")
            for label in CHARGE_TIERS.labels
        ),
        ratio(F.count_if(tier.isin(*CHARGE_TIERS.labels[-2:])), F.count("*")).alias(
            "upper_share"
        ),
    )
    batch_window = Window.partitionBy("region").orderBy("batch_ts")
    return tier_mix.withColumn(
        "previous_upper_share", F.lag("upper_share").over(batch_window)
    )
