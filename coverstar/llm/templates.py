"""Detect templates: short lines that recur across otherwise different documents, such as menus and licence notices.

Templates are counted over the whole corpus and grow with it, so they are stored as a DataFrame of line
hashes with a single column, `line`.
"""

from collections.abc import Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.llm.batches import add_batch_columns, text_as_binary
from coverstar.llm.characters import factorize_pairs, duplicate_mask
from coverstar.llm.lines import LineStats
from coverstar.operators.joins import join_dimension
from coverstar.scratch import materialize

MAX_TEMPLATE_WORDS = 25
MIN_TEMPLATE_DOCUMENTS = 3

_LINES_SCHEMA = "text_chars bigint, lines array<struct<line: bigint, chars: bigint, is_short: boolean>>"


def find_templates(docs: DataFrame) -> DataFrame:
    """Find the template lines in the `text` column of `docs`. Only hashes and counts are shuffled.

    Exact duplicate texts count once. Documents that are mostly recurring lines are excluded as near duplicates.
    """
    lines = materialize(_explode_distinct_lines(docs).distinct())
    recurring_lines = join_dimension(
        lines, _find_frequent_lines(lines), ["line"], "left_semi"
    )
    recurring_chars = recurring_lines.groupBy("text_hash", "text_chars").agg(
        F.sum("chars").alias("chars")
    )
    near_duplicates = materialize(
        recurring_chars.filter("2 * chars >= text_chars").select("text_hash")
    )
    return _find_frequent_lines(
        join_dimension(
            lines.filter("is_short"), near_duplicates, ["text_hash"], "left_anti"
        )
    )


def find_templates_in_batches(
    templates: DataFrame, batches: Iterable[LineStats]
) -> np.ndarray:
    """Return the sorted hashes of the templates that occur in the given in-memory batches."""
    hashes = np.unique(
        np.concatenate([np.empty(0, np.uint64), *(lines.hashes for lines in batches)])
    )
    lookup_keys = templates.sparkSession.createDataFrame(
        pa.table({"line": hashes.view(np.int64)})
    )
    return to_sorted_hashes(
        templates.join(F.broadcast(lookup_keys), "line", "left_semi").toArrow()["line"]
    )


def with_templates(docs: DataFrame, templates: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with the hashes of the templates in each row's text, or null if there are none."""
    matches = join_dimension(
        materialize(_explode_distinct_lines(docs).filter("is_short")),
        templates,
        ["line"],
        "left_semi",
    )
    templates_by_text = materialize(
        matches.groupBy("text_hash").agg(F.collect_set("line").alias(output_col))
    )
    keyed_docs = docs.select(
        _text_hash(), F.spark_partition_id().alias("origin"), F.struct("*").alias("row")
    )
    return join_dimension(
        keyed_docs, templates_by_text, ["text_hash"], salt_by=["origin"]
    ).select("row.*", output_col)


def to_sorted_hashes(line_hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Spark's signed line hashes to the sorted, distinct uint64 array that `is_template` expects."""
    return np.unique(line_hashes.to_numpy().view(np.uint64))


def is_template(lines: LineStats, templates: np.ndarray) -> np.ndarray:
    """Return a mask of the lines whose hash is in the sorted `templates` array."""
    return np.searchsorted(templates, lines.hashes, "right") > np.searchsorted(
        templates, lines.hashes
    )


def _explode_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one row per distinct line per document. `chars` sums over the line's occurrences in that document."""
    with_lines = add_batch_columns(
        docs.select("text"), _extract_distinct_lines, _LINES_SCHEMA
    )
    return with_lines.select(_text_hash(), "text_chars", "lines").select(
        "text_hash", "text_chars", F.inline("lines")
    )


def _extract_distinct_lines(texts: pa.Array) -> dict[str, Any]:
    lines = LineStats(texts)
    line_ids = factorize_pairs(
        lines.text, np.unique(lines.hashes, return_inverse=True)[1]
    )
    is_first = ~duplicate_mask(line_ids)
    fields = {
        "line": lines.hashes[is_first].view(np.int64),
        "chars": np.bincount(line_ids, lines.word_chars).astype(np.int64),
        "is_short": lines.words[is_first] <= MAX_TEMPLATE_WORDS,
    }
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "text_chars": lines.per_text(lines.word_chars),
        "lines": pa.ListArray.from_arrays(
            np.append(0, lines.per_text(is_first).cumsum()), entries
        ),
    }


def _text_hash() -> Column:
    return F.xxhash64(text_as_binary()).alias("text_hash")


def _find_frequent_lines(lines: DataFrame) -> DataFrame:
    return materialize(
        lines.groupBy("line")
        .count()
        .filter(F.col("count") >= MIN_TEMPLATE_DOCUMENTS)
        .select("line")
    )
