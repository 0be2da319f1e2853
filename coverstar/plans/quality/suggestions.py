"""Expectations inferred from historical batches, as a starting point for the manually maintained rule table."""

import math
from collections.abc import Iterator
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.numbers import is_finite, ratio
from coverstar.functions.text import clean_text
from coverstar.operators.batches import in_batch, get_latest_batch_ts
from coverstar.plans.quality.expectations import Expectation, apply_expectations
from coverstar.small import collect_small, create_small_df
from coverstar.sources.csv_lines import EXTRACT_COLUMNS, NUMBER_COLUMNS
from coverstar.sources.tables import SCHEMAS, read_table

# Suggested ranges span these quantiles, padded on both sides by a fraction of the range width.
RANGE_QUANTILES = (0.01, 0.99)
RANGE_MARGIN = 0.1
# A string column is categorical if the values with a share of at least MIN_CATEGORY_SHARE
# together cover CATEGORY_COVERAGE of its non-null rows.
MIN_CATEGORY_SHARE = 0.005
CATEGORY_COVERAGE = 0.95
# A batch's pass rate may fall below the median pass rate by this margin plus four standard errors.
PASS_RATE_MARGIN = 0.001


def learn_expectations(history: DataFrame, first_id: int = 1) -> list[Expectation]:
    """Infer rules that a batch similar to those in `history` would pass, using two scans.

    The history itself contains dirty data, so bounds and categories come from sketches that ignore rare
    values, and each rule's minimum pass rate is based on the median batch rather than the worst.
    """
    summary = history.agg(
        *(_column_summary(name).alias(name) for name in EXTRACT_COLUMNS)
    ).first()
    candidates = [
        rule
        for name in EXTRACT_COLUMNS
        for rule in _candidate_expectations(name, summary[name])
    ]
    candidates = [
        replace(rule, rule_id=rule_id)
        for rule_id, rule in enumerate(candidates, first_id)
    ]

    results = apply_expectations(history, candidates).filter(F.col("checked_rows") > 0)
    medians = results.groupBy("rule_id").agg(
        F.median(_pass_rate()), F.median("checked_rows")
    )
    thresholds = {
        rule_id: _pass_rate_lower_bound(pass_rate, row_count)
        for rule_id, pass_rate, row_count in collect_small(medians, "rules")
    }
    return [
        replace(rule, min_share=thresholds[rule.rule_id])
        for rule in candidates
        if rule.rule_id in thresholds
    ]


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules for the manually maintained rule table, inferred from all batches except the latest.

    Returns one row per rule with the rule table's columns and an unused ID. `hand_kept_rules` counts
    existing rules for the same column and kind, so 0 indicates a coverage gap. `newest_share` and
    `newest_verdict` are the pass rate and verdict on the held-out latest batch.
    """
    raw_rows = read_table(spark, data_dir, "raw_rows")
    rules = read_table(spark, data_dir, "quality_rules")
    is_latest_batch = in_batch(get_latest_batch_ts(raw_rows))
    [max_rule_id] = rules.agg(F.max("rule_id")).first()
    inferred_rules = learn_expectations(
        raw_rows.filter(~is_latest_batch), (max_rule_id or 0) + 1
    )

    holdout_results = apply_expectations(
        raw_rows.filter(is_latest_batch), inferred_rules
    ).select(
        "rule_id",
        _pass_rate().alias("newest_share"),
        F.col("verdict").alias("newest_verdict"),
    )
    existing_rule_counts = rules.groupBy("column_name", "kind").agg(
        F.count("*").alias("hand_kept_rules")
    )
    suggestions = create_small_df(
        spark, map(asdict, inferred_rules), SCHEMAS["quality_rules"]
    )
    return (
        suggestions.join(existing_rule_counts, ["column_name", "kind"], "left")
        .join(holdout_results, "rule_id", "left")
        .select(
            *suggestions.columns, "hand_kept_rules", "newest_share", "newest_verdict"
        )
        .fillna({"hand_kept_rules": 0})
    )


def _pass_rate() -> Column:
    return 1 - ratio("failed_rows", "checked_rows")


def _column_summary(name: str) -> Column:
    """Build a bounded-size aggregate: the quantile range of values or string lengths, plus frequent strings."""
    if name in NUMBER_COLUMNS:
        measure = F.when(is_finite(name), F.col(name))
        extra_aggs = []
    else:
        top_values = F.call_function(
            "approx_top_k", clean_text(name), F.lit(round(1 / MIN_CATEGORY_SHARE) + 1)
        )
        measure = F.length(name)
        extra_aggs = [top_values.alias("common"), F.count(name).alias("filled")]
    return F.struct(
        F.percentile_approx(measure.cast("double"), RANGE_QUANTILES, 1000).alias(
            "range"
        ),
        *extra_aggs
    )


def _candidate_expectations(name: str, summary: Row) -> Iterator[Expectation]:
    yield Expectation(0, name, "not_null")
    if summary.range is None:
        return
    low, high = summary.range
    margin = RANGE_MARGIN * (high - low)
    # If the lower quantile is non-negative, the margin reduces it by at most half.
    lower_bound = max(low - margin, low / 2) if low >= 0 else low - margin
    kind = "between" if name in NUMBER_COLUMNS else "length"
    yield Expectation(
        0, name, kind, float(math.floor(lower_bound)), float(math.ceil(high + margin))
    )
    if name not in NUMBER_COLUMNS:
        category_counts = {
            text: n
            for text, n in summary.common
            if text is not None and n >= MIN_CATEGORY_SHARE * summary.filled
        }
        if sum(category_counts.values()) >= CATEGORY_COVERAGE * summary.filled:
            yield Expectation(0, name, "in_set", allowed=sorted(category_counts))


def _pass_rate_lower_bound(pass_rate: float, row_count: float) -> float:
    # The 1 / row_count smoothing term keeps the standard error positive for a rule with no failures so far.
    standard_error = math.sqrt(
        (pass_rate * (1 - pass_rate) + 1 / row_count) / row_count
    )
    return max(
        0.0,
        math.floor(1000 * (pass_rate - PASS_RATE_MARGIN - 4 * standard_error)) / 1000,
    )
