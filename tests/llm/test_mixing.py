import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import MIXING, balance_sources
from coverstar.llm.mixing import MixingPolicy, mix_sources, compute_source_budgets
from coverstar.llm.queries import source_mixture
from coverstar.operators import ordered
from tests.helpers import make_df, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)

SOURCE_SIZES = [(None, 1_000), ("books", 50_000), ("code", 150_000), ("web", 2_000_000)]
TOKEN_COUNTS = np.array([size for _, size in SOURCE_SIZES])


def compute_budgets(spark, **policy_kwargs):
    sources = make_df(spark, SOURCE_SIZES, "source string, tokens bigint")
    return (
        compute_source_budgets(sources, MixingPolicy(**policy_kwargs))
        .orderBy("tokens")
        .toPandas()
    )


def entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_exponent_meets_target_entropy(spark):
    plan = compute_budgets(spark, target_entropy=0.8, max_epochs=1000)
    raw_weights = TOKEN_COUNTS ** plan.exponent[0]
    assert plan.weight.tolist() == pytest.approx(raw_weights / raw_weights.sum())
    assert entropy(plan.weight) == pytest.approx(0.8, abs=1e-5)
    assert plan.budget.sum() == pytest.approx(TOKEN_COUNTS.sum(), abs=2)


def test_max_epochs_overrides_target_entropy_with_fixed_token_budget(spark):
    plan = compute_budgets(
        spark, target_entropy=0.8, max_epochs=4, token_budget=1_000_000
    )
    assert (plan.budget / plan.tokens).max() == pytest.approx(4, abs=1e-3)
    assert plan.budget.sum() == pytest.approx(1_000_000, abs=2)
    assert entropy(plan.weight) < 0.8


def test_tiny_source_does_not_shrink_mixture_below_min_size(spark):
    assert (
        compute_budgets(
            spark, target_entropy=1, max_epochs=2, min_size=0
        ).budget.tolist()
        == [2000] * 4
    )
    for min_size in (0.5, 1):
        plan = compute_budgets(spark, target_entropy=1, max_epochs=2, min_size=min_size)
        assert plan.budget.sum() == pytest.approx(
            min_size * TOKEN_COUNTS.sum(), rel=1e-4
        )
        assert plan.budget[0] == 2000


def compute_budgets_for_sizes(spark, sizes, policy):
    sources = make_df(
        spark,
        [(str(n), size) for n, size in enumerate(sizes)],
        "source string, tokens bigint",
    )
    plan = (
        compute_source_budgets(sources, policy)
        .orderBy(F.col("source").cast("int"))
        .toPandas()
    )
    assert plan.weight.tolist() == pytest.approx(
        plan.budget / plan.budget.sum(), abs=1e-6
    )
    return plan.budget.tolist()


@pytest.mark.parametrize("policy", [MIXING, MixingPolicy()])
def test_tiny_sources_do_not_prevent_downsampling_dominant_source(spark, policy):
    sizes = [1_600_000_000] + [168_000_000] * 19
    tiny_sizes = [300, 1, 1, 2000]
    baseline_budgets = compute_budgets_for_sizes(spark, sizes, policy)
    budgets = compute_budgets_for_sizes(spark, sizes + tiny_sizes, policy)
    assert budgets[:20] == pytest.approx(baseline_budgets, rel=1e-5)
    assert budgets[20:] == [policy.max_epochs * size for size in tiny_sizes]
    assert budgets[0] / sum(budgets) == pytest.approx(0.112, abs=0.001)


@pytest.mark.parametrize("sources", [1, 20])
def test_single_null_source_row_does_not_shrink_balanced_corpus(spark, sources):
    rows = [(n, str(n % sources) if n else None, "some words") for n in range(2001)]
    docs = make_df(spark, rows, "doc_id bigint, source string, text string")
    assert collect_sorted_rows(balance_sources(spark, docs, "")) == collect_sorted_rows(
        rows
    )


def test_retains_sources_at_epoch_limit_and_downsamples_dominant_source(spark):
    small_sizes = [300, 60_000, 139_700, 300_000, 500_000]
    assert compute_budgets_for_sizes(spark, [*small_sizes, 2_000_000], MIXING) == [
        *small_sizes,
        1_000_000,
    ]


def test_corpus_above_target_entropy_is_not_rebalanced(spark):
    assert (
        compute_budgets(spark, target_entropy=0.1).budget.tolist()
        == TOKEN_COUNTS.tolist()
    )


def test_rejects_token_budget_unreachable_within_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        compute_budgets(spark, max_epochs=1, token_budget=10**7)


def test_samples_each_source_by_block_until_budget_is_exhausted(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SLICE", 20)
    rng = random.Random(0)
    policy = MixingPolicy(target_entropy=0.95, block_bits=4, seed=3)
    rows = [
        (n, rng.choices(["web", "code", None], [80, 15, 5])[0], rng.randint(1, 99))
        for n in range(3000)
    ]
    docs = make_df(spark, rows, "doc_id bigint, source string, size bigint")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("tokens"))
    remaining_budgets = dict(
        compute_source_budgets(sizes, policy).select("source", "budget").collect()
    )

    expected = []
    doc_epochs = docs.withColumn("epoch", F.explode(F.lit(list(range(5)))))
    for row in doc_epochs.orderBy(
        "epoch", policy.block_rank(F.col("epoch")), policy.lot()
    ).collect():
        remaining_budgets[row.source] -= row.size
        if remaining_budgets[row.source] >= 0:
            expected.append((row.doc_id, row.epoch))

    mixture = mix_sources(docs, policy, F.col("size")).toPandas()
    assert sorted(zip(mixture.doc_id, mixture.epoch)) == sorted(expected)
    assert mixture.epoch.max() >= 3
    assert mixture.position.between(0, 1).all()
    for _, source_docs in mixture.groupby("source", dropna=False):
        assert source_docs["size"].sum() / mixture["size"].sum() == pytest.approx(
            source_docs.weight.max(), abs=0.002
        )
        assert (source_docs.position < 0.5).mean() == pytest.approx(0.5, abs=0.15)


def test_edge_case_rows_from_single_source_are_sampled_exactly_once(spark):
    docs = make_texts_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.lit(None).cast("string")
    )
    mixture = mix_sources(
        with_conflicting_columns(docs, "epoch", "row", "tokens", "rank")
    )
    actual = collect_sorted_rows(
        mixture.select("doc_id", "text", "row", "rank", "epoch", "weight")
    )
    assert actual == collect_sorted_rows(
        (*row, "mine", "mine", 0, 1.0) for row in EDGE_CASE_ROWS
    )
    assert not re.search("Python|Arrow|Exchange hash", get_executed_plan(mixture))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mixture(spark, write_corpus(tmp_path)).collect() == []
