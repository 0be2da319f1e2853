"""Data quality expectations for raw rows, stored in a table so analysts can change them without a release."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.functions.columns import case_when
from coverstar.functions.numbers import is_missing, ratio
from coverstar.functions.text import clean_text
from coverstar.operators.combine import union_by_name
from coverstar.small import collect_small, create_small_df
from coverstar.sources.csv_lines import EXTRACT_COLUMNS, NUMBER_COLUMNS
from coverstar.sources.tables import read_table

# Beyond this many rules, the number of aggregates makes Spark disable whole-stage code generation.
RULES_PER_SCAN = 40

_VERDICT_SCHEMA = "batch_ts timestamp_ntz, rule_id bigint, checked_rows bigint, failed_rows bigint, verdict string"


@dataclass(frozen=True)
class Expectation:
    """A data quality rule, corresponding to one row of the rule table.

    Supported kinds are `not_null` for any column, `between` for numeric columns, and `length` and `in_set`
    for string columns. A missing bound means unbounded, and a missing `min_share` requires every row to pass.
    """

    rule_id: int
    column_name: str
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed: Sequence[str | None] | None = None
    min_share: float | None = None

    def conditions(self) -> tuple[Column, Column] | None:
        """Return predicates for which rows are checked and which pass, or None if the rule is not applicable."""
        if self.column_name not in EXTRACT_COLUMNS:
            return None
        value = F.col(self.column_name)
        is_numeric = self.column_name in NUMBER_COLUMNS
        has_value = ~is_missing(value) if is_numeric else value.isNotNull()
        match self.kind, is_numeric:
            case "not_null", _:
                return F.lit(True), has_value
            case "between", True:
                return has_value, self._within_bounds(value)
            case "length", False:
                return has_value, self._within_bounds(F.length(value))
            case "in_set", False:
                return has_value, clean_text(value).isin(
                    [text for text in self.allowed or () if text is not None]
                )
        return None

    def outcome(self) -> Column:
        """Return a per-batch aggregate expression: a struct of rule_id, checked_rows, failed_rows and verdict."""
        conditions = self.conditions()
        if conditions is None:
            checked_count = failed_count = F.lit(None).cast("bigint")
            verdict = F.lit("skipped")
        else:
            is_checked, passes = conditions
            checked_count = F.count_if(is_checked)
            failed_count = F.count_if(is_checked & ~passes)
            min_share = self.min_share if _is_present(self.min_share) else 1.0
            verdict = case_when(
                [
                    (
                        ratio(checked_count - failed_count, checked_count) < min_share,
                        "fail",
                    )
                ],
                otherwise="pass",
            )
        return F.struct(
            F.lit(self.rule_id).cast("bigint").alias("rule_id"),
            checked_count.alias("checked_rows"),
            failed_count.alias("failed_rows"),
            verdict.alias("verdict"),
        )

    def _within_bounds(self, value: Column) -> Column:
        lower_bound = self.min_value if _is_present(self.min_value) else -math.inf
        upper_bound = self.max_value if _is_present(self.max_value) else math.inf
        return value.between(lower_bound, upper_bound)


def read_expectations(rules: DataFrame) -> list[Expectation]:
    """Collect the rule table as expectations. The table is manually maintained, so it is small."""
    return [
        Expectation(**row.asDict()) for row in collect_small(rules, "quality rules")
    ]


def apply_expectations(
    raw_rows: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one verdict per batch and expectation, evaluating the rules as aggregates in shared scans."""
    results = [
        raw_rows.groupBy("batch_ts")
        .agg(
            F.array(*(expectation.outcome() for expectation in chunk)).alias("outcomes")
        )
        .select("batch_ts", F.inline("outcomes"))
        for chunk in itertools.batched(expectations, RULES_PER_SCAN)
    ]
    return (
        union_by_name(results)
        if results
        else create_small_df(raw_rows.sparkSession, [], _VERDICT_SCHEMA)
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every batch against the expectations in the rule table at run time.

    Returns one row per batch and rule with the checked and failed row counts and a verdict. Invalid
    rules are skipped and do not fail the job.
    """
    expectations = read_expectations(read_table(spark, data_dir, "quality_rules"))
    return apply_expectations(read_table(spark, data_dir, "raw_rows"), expectations)


def _is_present(value: float | None) -> bool:
    return value is not None and not math.isnan(value)
