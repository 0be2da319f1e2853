"""Temperature-based source mixing, using only Spark SQL functions.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 preserves the
corpus distribution, and 0 weights all sources equally. Bisection finds the exponent that flattens the
weights to a target entropy. A source whose weight would exceed the epoch limit is capped, and the excess
is redistributed to the others. Tiny sources are sampled normally, but are excluded when choosing the
exponent and mixture size, since no downsampling of the others could bring them up to their weight.

The weights are then converted to token budgets. Each source is read in epochs until its budget is
exhausted, with a new permutation of its blocks of adjacent ids in each epoch. The permutations are
hash-based, so one cutoff per source defines where its last epoch ends, and the number of times each
row is sampled can be computed independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coverstar.operators.joins import join_on, join_dimension
from coverstar.operators.ordered import RangeSlices, running_sum
from coverstar.scratch import materialize

# Each pass over the sources evaluates five bisection steps at once, for a final exponent precision of 2^-20.
BISECTIONS_PER_PASS = 5
BISECTION_PASSES = 4
# The smallest sources count as tiny if, at the epoch limit, they together fill at most this share of the mixture.
TINY_SHARE = 0.01

_RANK_BITS = 62


@dataclass(frozen=True)
class MixingPolicy:
    """Constraints on the source mixture.

    `target_entropy` is a fraction of the entropy of uniform weights over the non-tiny sources. A corpus
    that already meets it keeps its proportions. No source is read more than `max_epochs` times.

    The mixture has `token_budget` tokens. If unset, the mixture matches the corpus size, but may shrink to
    the fraction `min_size` of it before the epoch limit caps a source's weight. Blocks span 2^`block_bits` ids.
    """

    target_entropy: float = 0.99
    max_epochs: float = 4.0
    token_budget: int | None = None
    min_size: float = 1.0
    block_bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or self.max_epochs <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "target_entropy lies from 0 to 1, max_epochs is positive and token_budget not negative"
            )
        if self.token_budget is None and not 0 <= self.min_size <= min(
            1, self.max_epochs
        ):
            raise ValueError("min_size lies from 0 to 1, and cannot exceed max_epochs")

    def block_rank(self, epoch: Column) -> Column:
        """Return the rank, in the epoch's permutation, of the block containing a row (source, doc_id)."""
        block_hash = F.xxhash64(
            F.lit(self.seed),
            "source",
            epoch.cast("bigint"),
            F.shiftright("doc_id", self.block_bits),
        )
        return F.shiftrightunsigned(block_hash, 64 - _RANK_BITS)

    def lot(self) -> Column:
        """Return the hash used as the sort key for documents within a block."""
        return F.xxhash64(F.lit(self.seed), "doc_id")


def estimate_token_count(text_col: str = "text") -> Column:
    """Estimate the token count without a tokenizer, as the word count plus one end-of-text token."""
    return (
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"\S+")).cast("bigint")
        + 1
    )


def mix_sources(
    docs: DataFrame, policy: MixingPolicy = MixingPolicy(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of `docs` (doc_id, source) once per epoch in which it is sampled, with three added columns.

    `epoch` is zero-based, and `weight` is the source's weight. `position`, from 0 to 1, orders the blocks
    of a source and interleaves the sources: sort by it to get the training order. A source never exceeds
    its budget, and any shortfall is smaller than the first document that does not fit. Rows are not
    shuffled unless there are too many sources to broadcast one row per source.

    `tokens` is the per-row token count and defaults to `estimate_token_count`; nulls and values below 1
    count as 1. A null source is treated as a regular source. Rows of a source with the same doc_id,
    including null, are all counted and sampled together. Empty input produces empty output.
    """
    keys = [F.col("source"), F.col("doc_id").cast("bigint")]
    token_count = F.greatest(
        estimate_token_count() if tokens is None else tokens, F.lit(1)
    ).cast("bigint")
    doc_tokens = materialize(docs.select(*keys, token_count.alias("tokens")))
    budgets = compute_source_budgets(
        materialize(doc_tokens.groupBy("source").agg(F.sum("tokens").alias("tokens"))),
        policy,
    )
    cutoffs = materialize(_cuts(doc_tokens, budgets, policy))

    rows = docs.select(*keys, F.struct("*").alias("row"))
    rows = join_dimension(
        rows,
        cutoffs,
        ["source"],
        "inner",
        null_safe=True,
        keys_like=doc_tokens,
        salt_by=["doc_id"],
    )
    epoch = F.col("epoch")
    last_epoch = F.col("last_epoch")
    candidates = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    candidates = candidates.withColumn("rank", policy.block_rank(epoch))
    fits_cutoff_block = (F.col("rank") == F.col("cut_rank")) & (
        policy.lot() <= F.col("cut_lot")
    )
    sampled = candidates.filter(
        (epoch < last_epoch) | (F.col("rank") < F.col("cut_rank")) | fits_cutoff_block
    )

    progress = epoch + F.col("rank") / 2.0**_RANK_BITS
    end = last_epoch + (F.col("cut_rank") + 1) / 2.0**_RANK_BITS
    row = F.col("row").withField("epoch", epoch).withField("weight", F.col("weight"))
    return sampled.select(
        row.withField("position", progress / end).alias("row")
    ).select("row.*")


def compute_source_budgets(sources: DataFrame, policy: MixingPolicy) -> DataFrame:
    """Add exponent, weight and budget columns to `sources` (source, tokens), which has one row per source."""
    corpus_stats = sources.selectExpr(
        "count(*) AS sources", "sum(tokens) AS tokens", "min(tokens) AS smallest"
    ).first()
    if not corpus_stats.sources:
        return sources.withColumns(
            {
                "exponent": F.lit(1.0),
                "weight": F.lit(0.0),
                "budget": F.lit(0).cast("bigint"),
            }
        )
    if policy.token_budget is None:
        min_tokens = policy.min_size * corpus_stats.tokens
        max_tokens = corpus_stats.tokens
    elif policy.token_budget > policy.max_epochs * corpus_stats.tokens:
        raise ValueError(
            f"{policy.max_epochs} epochs of {corpus_stats.tokens} tokens cannot fill the token budget"
        )
    else:
        min_tokens = max_tokens = policy.token_budget

    is_tiny = F.col("tokens") <= _max_tiny_source_tokens(
        sources, corpus_stats, min_tokens / policy.max_epochs
    )
    best_trial = _bisect_exponent(sources.filter(~is_tiny), policy)
    max_uncapped_tokens = policy.max_epochs * (
        1 / best_trial.epochs_per_token + corpus_stats.tokens - best_trial.tokens
    )
    total_tokens = min(max(max_uncapped_tokens, min_tokens), max_tokens)

    token_limit = F.col("tokens") * policy.max_epochs
    weight = _cap_weights(
        sources,
        F.pow("tokens", best_trial.exponent),
        F.try_divide(token_limit, F.lit(total_tokens)),
    )
    budget = F.least(F.round(weight * total_tokens), F.floor(token_limit)).cast(
        "bigint"
    )
    return sources.withColumns(
        {"exponent": F.lit(best_trial.exponent), "weight": weight, "budget": budget}
    )


def _max_tiny_source_tokens(
    sources: DataFrame, corpus_stats: Row, epoch_tokens: float
) -> int:
    """Return the token count of the largest tiny source, or 0 if there is none.

    `epoch_tokens` is the minimum mixture size divided by the epoch limit. A source that can fill an
    equal share is never tiny, and sources of equal size are always classified the same way.
    """
    tiny_budget = TINY_SHARE * epoch_tokens
    equal_share = epoch_tokens / corpus_stats.sources
    if corpus_stats.smallest > tiny_budget or corpus_stats.smallest >= equal_share:
        return 0
    small_sources = sources.filter(F.col("tokens") < equal_share)
    totals_by_size = materialize(
        small_sources.groupBy("tokens").agg(F.sum("tokens").alias("sum"))
    )
    running_totals = RangeSlices.of(totals_by_size, ["tokens"]).window(
        totals_by_size, through=running_sum("sum")
    )
    return (
        running_totals.filter(F.col("through") <= tiny_budget)
        .agg(F.max("tokens"))
        .first()[0]
        or 0
    )


def _cap_weights(sources: DataFrame, raw_weight: Column, max_weight: Column) -> Column:
    """Return weights that sum to 1, capped at `max_weight` and otherwise proportional to `raw_weight`.

    Redistributing excess weight can push more sources to their cap, so iterate until no new source is capped.
    """
    prev_capped_count = 0
    norm = sources.agg(F.sum(raw_weight)).first()[0]
    while True:
        is_capped = raw_weight / norm > max_weight
        capped_count, capped_weight, uncapped_raw_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_weight)),
            F.sum(F.when(~is_capped, raw_weight)),
        ).first()
        if (
            capped_count <= prev_capped_count
            or uncapped_raw_weight is None
            or capped_weight >= 1
        ):
            return F.least(raw_weight / norm, max_weight)
        prev_capped_count = capped_count
        norm = uncapped_raw_weight / (1 - capped_weight)


def _bisect_exponent(sources: DataFrame, policy: MixingPolicy) -> Row:
    """Return the trial with the smallest exponent whose entropy does not exceed the target.

    Entropy decreases as the exponent increases.
    """

    def exceeds_target(trial: Row) -> bool:
        return trial.entropy > policy.target_entropy * math.log(trial.sources) + 1e-12

    low, high, num_steps = 0.0, 1.0, 1 << BISECTIONS_PER_PASS
    for _ in range(BISECTION_PASSES):
        trials = _evaluate_exponents(
            sources,
            [low + (high - low) * step / num_steps for step in range(num_steps + 1)],
        )
        best = next(
            (trial for trial in trials if not exceeds_target(trial)), trials[-1]
        )
        if best is trials[0] or exceeds_target(best):
            break
        low, high = best.exponent - (high - low) / num_steps, best.exponent
    return best


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """For each exponent, compute the weight entropy and the maximum epochs of any source per mixture token."""
    source_exponents = sources.select(
        "tokens", F.explode(F.lit(exponents)).alias("exponent")
    )
    raw_weight = F.pow("tokens", "exponent")
    trials = source_exponents.groupBy("exponent").agg(
        F.count("*").alias("sources"),
        F.sum("tokens").alias("tokens"),
        F.sum(raw_weight).alias("norm"),
        (
            F.log(F.sum(raw_weight))
            - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
        ).alias("entropy"),
        (F.max(raw_weight / F.col("tokens")) / F.sum(raw_weight)).alias(
            "epochs_per_token"
        ),
    )
    return sorted(trials.collect())


def _cuts(doc_tokens: DataFrame, budgets: DataFrame, policy: MixingPolicy) -> DataFrame:
    """Compute the sampling cutoff for each source.

    A cutoff consists of the final partial epoch, the block in which the budget runs out, and the sort
    key of the last document in that block that fits the budget.
    """
    last_epochs = budgets.selectExpr(
        "source", "weight", "budget div tokens AS last_epoch", "budget % tokens AS rest"
    )
    ranked = join_dimension(
        doc_tokens, last_epochs, ["source"], "inner", null_safe=True
    )
    ranked = ranked.withColumn("cut_rank", policy.block_rank(F.col("last_epoch")))
    blocks = materialize(
        ranked.groupBy(*last_epochs.columns, "cut_rank").agg(
            F.sum("tokens").alias("size")
        )
    )

    running_totals = RangeSlices.of(blocks, ["cut_rank"], by=["source"]).window(
        blocks, through=running_sum("size")
    )
    with_remaining_budget = running_totals.withColumn(
        "room", F.col("rest") - F.col("through") + F.col("size")
    )
    cutoff_blocks = materialize(
        with_remaining_budget.filter("room >= 0 AND room < size").drop(
            "rest", "size", "through"
        )
    )

    join_keys = ["source", "cut_rank"]
    cutoff_docs = join_dimension(
        ranked,
        cutoff_blocks.select(*join_keys, "room"),
        join_keys,
        "inner",
        null_safe=True,
    )
    tokens_by_sort_key = cutoff_docs.groupBy(
        "source", "room", policy.lot().alias("lot")
    ).agg(F.sum("tokens").alias("tokens"))
    # Window partitions stay small: each source has one block here, with at most 2^block_bits ids.
    within_budget = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("lot")
    ) <= F.col("room")
    cutoff_sort_keys = (
        tokens_by_sort_key.select(
            "source", F.when(within_budget, F.col("lot")).alias("lot")
        )
        .groupBy("source")
        .max("lot")
    )
    return join_on(
        cutoff_blocks.drop("room"),
        cutoff_sort_keys.toDF("source", "cut_lot"),
        ["source"],
        "inner",
        null_safe=True,
    )
