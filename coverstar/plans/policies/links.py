"""Link policies into renewal chains, and into households through shared payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.operators.feeds import latest_policies
from coverstar.operators.graph import connected_components, trace_to_roots
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.scratch import materialize
from coverstar.sources.tables import read_table


def find_first_terms(records: DataFrame) -> DataFrame:
    """Find the earliest known term in each policy's renewal chain and the number of renewals since."""
    edges = (
        latest_policies(records, "renews_policy_id")
        .select("policy_id", "renews_policy_id")
        .toDF("node", "parent")
    )
    outcome_rules = [(F.isnull("root"), "loop"), (F.col("dangling"), "broken")]
    return trace_to_roots(edges).select(
        F.col("node").alias("policy_id"),
        F.col("root").alias("first_policy_id"),
        F.col("depth").cast("int").alias("renewal_count"),
        case_when(outcome_rules, otherwise="complete").alias("outcome"),
    )


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every policy back through its renewals to measure policyholder retention.

    Returns one row per policy, with its first known term and renewal count. The outcome is
    "complete", "broken" if that term renews an unknown policy, or "loop" if the chain contains a cycle.
    """
    return find_first_terms(read_table(spark, data_dir, "policy_records"))


def assign_households(payments: DataFrame) -> DataFrame:
    """Group policies into connected components by shared payer, with each component's minimum ID and size.

    Each policy is linked to its payer's minimum policy ID instead of pairwise, so a broker with a
    million policies adds only a million edges.
    """
    policy_payers = materialize(
        payments.dropna(subset="policy_id").select("policy_id", "payer_id").distinct()
    )
    hubs = policy_payers.groupBy("payer_id").agg(
        F.min("policy_id").alias("hub"), F.count("*").alias("policies")
    )
    edges = join_dimension(
        policy_payers,
        with_size_stats(hubs.filter(F.col("policies") > 1)),
        ["payer_id"],
        "inner",
    )
    members = with_size_stats(
        connected_components(edges.select("policy_id", "hub").toDF("node", "neighbour"))
    )

    households = members.groupBy("component").agg(
        F.min("node").alias("household_id"), F.count("*").alias("household_size")
    )
    assignments = join_dimension(
        members, with_size_stats(households), ["component"]
    ).withColumnRenamed("node", "policy_id")
    return (
        policy_payers.select("policy_id")
        .distinct()
        .join(assignments, "policy_id", "left")
        .select(
            "policy_id",
            F.coalesce("household_id", "policy_id").alias("household_id"),
            F.coalesce("household_size", F.lit(1)).alias("household_size"),
        )
    )


def payer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies into households by shared payer, a stronger signal than matching demographics.

    Policies share a household if payers connect them directly or transitively. Returns one row per
    policy with payments, with its household's minimum policy ID and size.
    """
    return assign_households(read_table(spark, data_dir, "premium_payments"))
