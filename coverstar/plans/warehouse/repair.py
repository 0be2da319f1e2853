"""Warehouse repair jobs. They publish corrected copies without modifying the original files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar import JOB_VERSION
from coverstar.functions.numbers import is_positive, coalesce_zero
from coverstar.functions.rating import CHARGE_TIERS, RISK_WEIGHTS, risk_score
from coverstar.functions.text import clean_text_columns
from coverstar.operators.enrichment import CUSTOMER_KEY
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.operators.latest import deduplicate_consistent_keys
from coverstar.operators.validation import is_valid
from coverstar.plans.warehouse.star import (
    CUSTOMERS,
    FACTS,
    LOADED_BATCHES,
    REGIONS,
    SEEN_BATCHES,
    STAR_SCHEMAS,
    Star,
    append_standing,
)
from coverstar.scratch import scratch_scope
from coverstar.session import run_in_parallel
from coverstar.sources.store import TableStore

RETIRED_CUSTOMERS = "retired_customers"
RESCORED_FACTS = "rescored_fact_claims"


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate customer_id to its survivor_id, the smallest id with the same natural key.

    An id shared by different customers is excluded, since its facts cannot be attributed to one of them.
    """
    keys = customers.select("customer_id", *CUSTOMER_KEY).withColumns(
        clean_text_columns("sex", "smoker")
    )
    consistent = with_size_stats(deduplicate_consistent_keys(keys, "customer_id"))
    groups = consistent.groupBy(*CUSTOMER_KEY).agg(
        F.min("customer_id").alias("survivor_id"), F.count("*").alias("ids")
    )
    matched = join_dimension(
        consistent,
        with_size_stats(groups.filter(F.col("ids") > 1)),
        CUSTOMER_KEY,
        "inner",
        null_safe=True,
    )
    return matched.filter(F.col("customer_id") != F.col("survivor_id")).select(
        "customer_id", "survivor_id"
    )


@scratch_scope()
def fold_duplicates(star: Star, warehouse: TableStore) -> DataFrame:
    """Write the star schema with duplicate customers merged, plus a log of retired ids. Returns the log."""
    customers, facts = star.customers, star.facts
    fact_counts = facts.groupBy("customer_id").agg(F.count("*").alias("facts_moved"))
    id_mapping = find_duplicate_customers(customers).join(
        fact_counts, "customer_id", "left"
    )
    with warehouse.release() as release:
        release.create(STAR_SCHEMAS)
        release.notes |= {
            name: star.notes.get(name, []) for name in (SEEN_BATCHES, LOADED_BATCHES)
        }
        retired = release.append(
            RETIRED_CUSTOMERS,
            id_mapping.withColumn("facts_moved", coalesce_zero("facts_moved")),
        )
        survivors = join_dimension(customers, retired, ["customer_id"], "left_anti")
        repaired = {
            CUSTOMERS: survivors,
            REGIONS: star.regions,
            FACTS: _remap_customer_ids(facts, retired),
        }
        release.clear(*repaired)
        write_steps = (
            partial(append_standing, release, name, df, star.gaps(name))
            for name, df in repaired.items()
        )
        run_in_parallel(warehouse.spark, *write_steps)
    return retired


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers stored under multiple ids, keeping the smallest id and remapping their facts to it.

    The output is a regular warehouse that checks, reports and loads can open. Returns one row per
    retired id, with its surviving id and the number of remapped facts.
    """
    return fold_duplicates(
        Star.open(spark, data_dir), TableStore.for_output(spark, warehouse_dir)
    )


def recompute_fact_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Recompute charge tier and risk score with the current rules. Each is null if its stored inputs are unusable.

    Only facts with both values get the current job version; `previous_version` keeps the old one.
    """
    factors = customers.select("customer_id", *RISK_WEIGHTS).withColumns(
        clean_text_columns("smoker")
    )
    scores = (
        deduplicate_consistent_keys(factors, "customer_id")
        .filter(is_valid(*RISK_WEIGHTS))
        .select("customer_id", risk_score())
    )
    scored = join_dimension(
        facts.drop("risk_score"), with_size_stats(scores), ["customer_id"]
    ).withColumns(
        {
            "charges_bucket": F.when(is_positive("charges"), CHARGE_TIERS.label()),
            "previous_version": F.col("job_version"),
        }
    )
    is_rescored = F.isnotnull("charges_bucket") & F.isnotnull("risk_score")
    return scored.withColumn(
        "job_version", F.when(is_rescored, JOB_VERSION).otherwise(F.col("job_version"))
    )


def rescore_stored_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the facts with charge tier and risk score backfilled for older loads using the current rules.

    Returns one row per fact. The score is null for a customer id with conflicting risk factors.
    """
    star = Star.open(spark, data_dir)
    with scratch_scope(), TableStore.for_output(
        spark, warehouse_dir
    ).release() as release:
        rescored = release.replace(
            RESCORED_FACTS, recompute_fact_scores(star.facts, star.customers)
        )
    return rescored.select(
        "claim_id",
        "customer_id",
        "charges_bucket",
        "risk_score",
        "previous_version",
        "job_version",
    )


def _remap_customer_ids(facts: DataFrame, id_mapping: DataFrame) -> DataFrame:
    remapped = join_dimension(facts, id_mapping, ["customer_id"]).withColumn(
        "customer_id", F.coalesce("survivor_id", "customer_id")
    )
    return remapped.select(facts.columns)
