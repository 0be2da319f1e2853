"""Claim development triangles and incurred but not reported (IBNR) reserves by service month.

Window functions here run over monthly triangle cells, so their input size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstar.functions.dates import (
    cast_to_date,
    month_index,
    truncate_to_month,
    utc_today,
)
from coverstar.functions.numbers import sum_money, coalesce_zero, ratio
from coverstar.operators.combine import union_by_name
from coverstar.operators.feeds import (
    has_positive_claim_amount,
    deduplicate_claims,
    service_date,
)
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table

# Claims are expected to be reported within this many months. A longer lag usually indicates a mistyped date.
DEVELOPMENT_MONTHS = 24


def aggregate_claims_by_lag(claims: DataFrame) -> DataFrame:
    """Return the claim count and total amount per service month and reporting lag in months."""
    reported_date = cast_to_date("reported_at").alias("reported")
    deduplicated = deduplicate_claims(
        claims.filter(has_positive_claim_amount()),
        service_date(),
        reported_date,
        "claim_amount",
    )
    lag_months = month_index("reported") - month_index("service_date")
    return (
        deduplicated.filter(F.col("reported") >= F.col("service_date"))
        .groupBy(
            truncate_to_month("service_date").alias("service_month"),
            lag_months.alias("lag_months"),
        )
        .agg(
            F.count("*").alias("claim_count"),
            sum_money("claim_amount").alias("claim_total"),
        )
    )


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim development triangle used for reserving.

    Returns one row per service month and lag with claims, including the month's running total. Claims
    with a missing or unparseable date, or reported before their service date, are excluded.
    """
    triangle = aggregate_claims_by_lag(read_table(spark, data_dir, "claim_reports"))
    lag_window = Window.partitionBy("service_month").orderBy("lag_months")
    return triangle.withColumn("running_total", F.sum("claim_total").over(lag_window))


def apply_chain_ladder(
    triangle: DataFrame,
    valuation_day: date,
    development_months: int = DEVELOPMENT_MONTHS,
) -> DataFrame:
    """Project each service month to its ultimate cost using the chain-ladder method.

    `triangle` is the output of `aggregate_claims_by_lag` for claims reported by the valuation date.
    The growth rate at a lag is its incremental amount divided by the prior cumulative amount of the months
    that have reached it. A month's development factor is the product of its remaining link ratios (1 + rate).
    """
    age_months = month_index(F.lit(valuation_day)) - month_index("service_month")
    monthly_totals = triangle.groupBy("service_month").agg(
        sum_money("claim_total").alias("reported_total")
    )
    diagonal = monthly_totals.withColumn("lag_months", age_months)
    lag_totals = (
        union_by_name(
            [
                triangle.select("lag_months", "claim_total"),
                diagonal.select("lag_months", "reported_total"),
            ]
        )
        .groupBy("lag_months")
        .agg(
            sum_money("claim_total").alias("added"),
            sum_money("reported_total").alias("too_young"),
        )
    )
    # Exclude each month's entire total from the denominator of the lags it has not reached yet.
    lag_window = Window.orderBy("lag_months")
    prior_total = F.sum(F.col("added") - F.col("too_young")).over(
        lag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    log_growth = F.when(
        F.col("lag_months") <= development_months, F.log1p(ratio("added", prior_total))
    )
    later_lags = Window.orderBy(F.desc("lag_months")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    factors = lag_totals.withColumn("growth", log_growth).withColumn(
        "factor", F.exp(coalesce_zero(F.sum("growth").over(later_lags)))
    )

    reported_total = F.col("reported_total").cast("double")
    return diagonal.join(factors, "lag_months").select(
        "service_month",
        F.col("lag_months").alias("age_months"),
        "reported_total",
        F.col("factor").alias("development_factor"),
        (reported_total * F.col("factor")).alias("ultimate_total"),
        (reported_total * (F.col("factor") - 1)).alias("reserve"),
    )


def claim_reserves(
    spark: SparkSession,
    data_dir: str,
    valuation_day: date | None = None,
    development_months: int = DEVELOPMENT_MONTHS,
) -> DataFrame:
    """Estimate IBNR reserves using the chain-ladder method.

    Returns one row per service month, with the reported total, the estimated ultimate cost and their
    difference as the reserve. Use a month-end valuation date, since a partial month is treated as complete.
    """
    valuation_day = valuation_day or utc_today()
    claims = read_table(spark, data_dir, "claim_reports").filter(
        cast_to_date("reported_at") <= F.lit(valuation_day)
    )
    return apply_chain_ladder(
        materialize(aggregate_claims_by_lag(claims)), valuation_day, development_months
    )
