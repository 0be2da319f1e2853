"""Delivery latency metrics for the claim and payment feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.dates import truncate_to_month
from coverstar.functions.numbers import ratio
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import DELIVERY_DEADLINE
from coverstar.operators.order_statistics import exact_percentiles
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table

# Maps each feed to its event ID column and event time column.
FEEDS = {
    "claim_reports": ("claim_no", "reported_at"),
    "premium_payments": ("payment_id", "paid_at"),
}
DELAY_PERCENTILES = (50, 90, 99)

_SECONDS_PER_HOUR = 3600
_GROUP_COLUMNS = ["feed", "received_month"]


def compute_event_delays(
    deliveries: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Return one row per event with its month of receipt, delay in hours and delivery count."""
    events = deliveries.groupBy(id_column, time_column, "received_at").agg(
        F.count("*").alias("deliveries")
    )
    delay_seconds = (
        (F.col("received_at") - F.col(time_column)).cast("decimal(18,6)").cast("double")
    )
    return events.select(
        truncate_to_month("received_at").alias("received_month"),
        (delay_seconds / _SECONDS_PER_HOUR).alias("hours"),
        "deliveries",
    )


def feed_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delays and duplicate deliveries of claims and payments, to help set streaming job deadlines.

    Returns one row per feed and month of receipt with the event and duplicate counts. The share of late
    events and the exact delay percentiles (in hours) only include events with a known delay.
    """
    events = materialize(
        union_by_name(
            compute_event_delays(
                read_table(spark, data_dir, feed), *columns
            ).withColumn("feed", F.lit(feed))
            for feed, columns in FEEDS.items()
        )
    )
    is_late = F.col("hours") > DELIVERY_DEADLINE.total_seconds() / _SECONDS_PER_HOUR
    counts = events.groupBy(_GROUP_COLUMNS).agg(
        F.count("*").alias("event_count"),
        F.sum(F.col("deliveries") - 1).alias("repeat_count"),
        ratio(F.count_if(is_late), F.count("hours")).alias("late_share"),
    )
    percentiles = exact_percentiles(
        events.dropna(subset="hours"), _GROUP_COLUMNS, "hours", DELAY_PERCENTILES
    ).drop("row_count")
    renamed_percentiles = percentiles.withColumnsRenamed(
        {f"p{pct}": f"p{pct}_hours" for pct in DELAY_PERCENTILES}
    )
    return counts.join(renamed_percentiles, _GROUP_COLUMNS, "left")
