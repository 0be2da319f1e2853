"""Filter documents by content share, using a conditional random field (CRF) to label each line.

    model = fit_line_labeller(docs, labels)
    filtered = evaluate_quality(docs, model).where("kept")

Annotations are document-level, so training lines are labelled heuristically. Boilerplate includes duplicate
lines, lines whose features indicate low-quality documents, and templates: short lines that recur across
otherwise different documents, such as menus and licence notices. Lines with no such signal are content.
Template detection needs no labels and runs on all documents; only the CRF weights are trained on a sample.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar.llm.batches import add_batch_columns
from coverstar.llm.characters import CharClass, factorize_pairs, duplicate_mask
from coverstar.llm.crf import LinearChainCRF, SequenceBatch
from coverstar.llm.lines import LineStats
from coverstar.llm.templates import (
    find_templates,
    is_template,
    to_sorted_hashes,
    find_templates_in_batches,
    with_templates,
)
from coverstar.llm.training import LabelledTexts, SampleLimit, compute_feature_evidence
from coverstar.operators.joins import fits_broadcast

# Minimum log-likelihood ratio, relative to chance, for a line's features to indicate a low-quality document.
MIN_EVIDENCE = 4.0

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    content_share double, boilerplate_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class LineLabeller:
    """A line-level CRF (label 1 is boilerplate) and the table of templates found in its corpus."""

    field: LinearChainCRF
    templates: DataFrame

    @classmethod
    def fit(cls, sample: LabelledTexts, templates: DataFrame) -> LineLabeller:
        batches = [(LineStats(texts), is_good) for texts, is_good in sample.batches()]
        sample_templates = find_templates_in_batches(
            templates, (lines for lines, _ in batches)
        )
        chains = [
            _extract_line_features(lines, sample_templates) for lines, _ in batches
        ]
        evidence = compute_feature_evidence(
            zip(
                map(_deduplicate_line_features, chains),
                (~is_good for _, is_good in batches),
            )
        )
        examples = []
        for batch_chains, (lines, is_good) in zip(chains, batches):
            line_evidence = (
                evidence[batch_chains.features].sum(axis=0) * ~is_good[lines.text]
            )
            is_boilerplate = (
                (line_evidence >= MIN_EVIDENCE)
                | lines.is_repeat
                | is_template(lines, sample_templates)
            )
            is_labelled = is_boilerplate | (line_evidence == 0)
            examples.append(
                (batch_chains.subset(is_labelled), is_boilerplate[is_labelled])
            )
        return cls(LinearChainCRF.fit(examples), templates)

    def measure(self, texts: pa.Array) -> dict[str, Any]:
        """Compute quality metrics and boilerplate spans for in-memory texts. For a DataFrame, use `evaluate_quality`."""
        lines = LineStats(texts)
        template_hashes = self.few_templates
        return _compute_quality_metrics(
            self.field,
            lines,
            (
                find_templates_in_batches(self.templates, [lines])
                if template_hashes is None
                else template_hashes
            ),
        )

    @cached_property
    def few_templates(self) -> np.ndarray | None:
        """The sorted hashes of all templates, or None if there are too many to broadcast."""
        return (
            to_sorted_hashes(self.templates.toArrow()["line"])
            if fits_broadcast(self.templates)
            else None
        )


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> LineLabeller:
    """Find templates across all `docs`, and train the CRF on those labelled in `labels` (doc_id, quality).

    `sample_limit` caps the training sample, which excludes null labels and null ids. With no labels, the model
    classifies every line as content. Its templates are stored in a scratch table and share that table's lifetime.
    """
    return LineLabeller.fit(
        LabelledTexts.draw(docs, labels, "quality", sample_limit), find_templates(docs)
    )


def evaluate_quality(
    docs: DataFrame,
    model: LineLabeller,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and filter flags based on each row's full text and the model's templates.

    - n_words, word_chars: number of words, delimited by ASCII whitespace, and their total code points.
    - n_symbols: number of characters from the set `#*$%&|<>`.
    - n_dup_lines: number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: number of words belonging to a trigram that occurs at least twice.
    - boilerplate_spans: [start, end) code point offsets of the lines labelled boilerplate by Viterbi decoding.
    - content_share: fraction of word_chars in non-boilerplate lines.
    - base_failed: true if there are too few words or too many repeated words.
    - kept: true if the base checks pass and content_share is at least `min_content_share`.

    Null, empty or blank text has zero counts and share, and is not kept. Duplicate rows get identical results.
    Rows are not shuffled unless there are too many templates to broadcast.
    """
    with_metrics = _add_quality_metrics(docs, model)
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("content_share") >= min_content_share),
        }
    )


def _add_quality_metrics(docs: DataFrame, model: LineLabeller) -> DataFrame:
    """Add metric columns, broadcasting the templates if they fit and otherwise joining each row to its matches."""
    sc = docs.sparkSession.sparkContext
    broadcast_crf = sc.broadcast(model.field)
    if model.few_templates is not None:
        broadcast_templates = sc.broadcast(model.few_templates)
        return add_batch_columns(
            docs,
            lambda texts: _compute_quality_metrics(
                broadcast_crf.value, LineStats(texts), broadcast_templates.value
            ),
            _METRICS_SCHEMA,
        )

    def compute_metrics(texts: pa.Array, row_templates: pa.Array) -> dict[str, Any]:
        return _compute_quality_metrics(
            broadcast_crf.value,
            LineStats(texts),
            to_sorted_hashes(row_templates.flatten()),
        )

    temp_col = f"_{uuid.uuid4().hex}"
    return add_batch_columns(
        with_templates(docs, model.templates, temp_col),
        compute_metrics,
        _METRICS_SCHEMA,
        temp_col,
    ).drop(temp_col)


def _compute_quality_metrics(
    crf: LinearChainCRF, lines: LineStats, templates: np.ndarray
) -> dict[str, Any]:
    is_boilerplate = crf.viterbi(_extract_line_features(lines, templates))
    word_chars = lines.per_text(lines.word_chars)
    spans = pa.StructArray.from_arrays(
        [lines.starts[is_boilerplate], lines.ends[is_boilerplate]], ["start", "end"]
    )
    return {
        "n_words": lines.per_text(lines.words),
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.is_repeat),
        "n_repeat_words": lines.per_text(lines.repeat_words),
        "content_share": lines.per_text(lines.word_chars * ~is_boilerplate)
        / np.maximum(word_chars, 1),
        "boilerplate_spans": pa.ListArray.from_arrays(
            np.append(0, lines.per_text(is_boilerplate).cumsum()), spans
        ),
    }


def _extract_line_features(lines: LineStats, templates: np.ndarray) -> SequenceBatch:
    """Extract structural features for each line. They use no vocabulary, so they are language-independent.

    Ratios are binned at several resolutions, so a value just past a bin boundary can still match known features.
    """
    char_counts = (
        lines.capitals,
        lines.digits,
        lines.stops,
        lines.symbols,
        lines.others,
    )
    ratios = [count / lines.word_chars for count in char_counts]
    ratios += [count / lines.words for count in (lines.repeat_words, lines.echoes)]
    features = [
        2 * np.log2(lines.words),
        3 * np.log2(lines.word_chars / lines.words),
        *(
            np.ceil(num_bins * np.sqrt(ratio))
            for ratio in ratios
            for num_bins in (2, 5, 8)
        ),
        lines.first_kind * len(CharClass) + lines.last_kind,
        lines.is_repeat,
        is_template(lines, templates),
    ]
    return SequenceBatch.of(features, lines.text)


def _deduplicate_line_features(chains: SequenceBatch) -> SequenceBatch:
    """Keep the first line with each feature signature in each document."""
    return chains.subset(
        ~duplicate_mask(factorize_pairs(chains.chain, chains.features.sum(axis=0)))
    )
