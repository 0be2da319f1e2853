"""Warehouse integrity checks for constraints that Parquet does not enforce.

Each job takes either a data directory containing the source warehouse or the output directory of a load job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import is_positive, total
from coverstar.operators import constraints
from coverstar.operators.combine import combine_single_rows, union_by_name
from coverstar.operators.enrichment import CUSTOMER_KEY
from coverstar.plans.warehouse.star import (
    CUSTOMERS,
    FACTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REGIONS,
    Star,
)

# Declared constraints other than primary and foreign keys. All columns of the three tables are also NOT NULL.
UNIQUE_COLUMNS = {REGIONS: "region_name"}
TEXT_LENGTHS = {
    CUSTOMERS: {"age_group": 20, "sex": 10, "bmi_category": 20, "smoker": 5},
    REGIONS: {"region_name": 50},
    FACTS: {"charges_bucket": 20, "job_version": 10},
}


def reconcile(customers: DataFrame, regions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row of reconciliation metrics: row, orphan and distinct member counts, and the minimum charge."""
    metrics = combine_single_rows(
        customers.agg(
            F.count("*").alias("customer_rows"),
            F.count_distinct(F.struct(*CUSTOMER_KEY)).alias("distinct_customers"),
        ),
        regions.agg(
            F.count("*").alias("region_rows"),
            F.count_distinct("region_name").alias("distinct_regions"),
        ),
        facts.agg(
            F.count("*").alias("fact_rows"),
            F.min(F.nanvl("charges", F.lit(None))).alias("min_charges"),
        ),
        constraints.count_orphans(facts, customers, "customer_id", "customer_orphans"),
        constraints.count_orphans(facts, regions, "region_id", "region_orphans"),
    )
    return metrics.select(
        "customer_rows",
        "region_rows",
        "fact_rows",
        "customer_orphans",
        "region_orphans",
        "distinct_customers",
        "distinct_regions",
        "min_charges",
    )


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warehouse reconciliation metrics for review after each load.

    Returns one row with each table's row count, the number of facts without a matching customer or region,
    the distinct member count of each dimension and the minimum charge.
    """
    star = Star.open(spark, data_dir)
    return reconcile(star.customers, star.regions, star.facts)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate ids and region names. Duplicates cause join fan-out.

    Returns one row per violating value. `distinct_rows` is 1 for exact duplicates and higher for conflicting rows.
    """
    star = Star.open(spark, data_dir)
    violations = union_by_name(
        constraints.find_key_violations(star.tables[table], key)
        .withColumnRenamed(key, value_column)
        .withColumns(
            {"table_name": F.lit(star.names[table]), "column_name": F.lit(key)}
        )
        for value_column, keys in (
            ("id_value", PRIMARY_KEYS),
            ("name_value", UNIQUE_COLUMNS),
        )
        for table, key in keys.items()
    )
    return violations.select(
        "table_name",
        "column_name",
        "id_value",
        "name_value",
        "row_count",
        "distinct_rows",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL violations in every warehouse column.

    Returns one row per column with a `passed` flag. NaN and empty strings do not count as null. For a
    warehouse seeded from the source warehouse, only the columns present in the seed data are checked.
    """
    star = Star.open(spark, data_dir)
    null_counts = union_by_name(
        _with_table_name(
            star.names[table], constraints.count_nulls(rows.drop(*star.gaps(table)))
        )
        for table, rows in star.tables.items()
    )
    return null_counts.withColumn("passed", F.col("violations") == 0)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, since reports silently drop those facts.

    Returns one row per missing id, including null, with its fact count and total charges.
    """
    star = Star.open(spark, data_dir)
    total_charges = total("charges", where=is_positive("charges"))
    return union_by_name(
        constraints.find_orphan_keys(
            star.facts, star.tables[dimension], key, total_charges
        )
        .select(F.lit(key), "*")
        .toDF("column_name", "missing_id", "fact_count", "total_charges")
        for key, dimension in FOREIGN_KEYS.items()
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that exceed their declared column length and would be rejected by a database.

    Returns one row per text column present in the warehouse, with the length of its longest value.
    """
    star = Star.open(spark, data_dir)
    results = []
    for table, rows in star.tables.items():
        max_lengths = {
            column: limit
            for column, limit in TEXT_LENGTHS[table].items()
            if column in rows.columns
        }
        results.append(
            _with_table_name(
                star.names[table],
                constraints.count_length_violations(rows, max_lengths),
            )
        )
    return union_by_name(results)


def _with_table_name(table_name: str, results: DataFrame) -> DataFrame:
    return results.select(F.lit(table_name).alias("table_name"), "*")
