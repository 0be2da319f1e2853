"""Bounded, deterministic sampling of labelled texts, and token and line feature scores derived from the labels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar.llm.batches import split_by_bytes, text_as_binary
from coverstar.llm.crf import FEATURE_BITS, UNKNOWN_FEATURE, SequenceBatch
from coverstar.scratch import materialize, scratch_scope
from coverstar.small import create_small_df

# A feature is selected if it occurs in at least two positive documents and its lift over the negative class exceeds this.
MIN_LIFT = 10
MAX_VOTES = 3


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of documents and bytes of text to sample for each of the two classes."""

    documents: int = 10_000
    bytes: int = 8 << 20


@dataclass(frozen=True)
class LabelledTexts:
    """Full texts as UTF-8 bytes, in random order, with boolean labels (True for label 1)."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    @scratch_scope()
    def draw(
        cls, docs: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
    ) -> LabelledTexts:
        """Sample the documents whose `label_col` in `labels` (doc_id, label) is 0 or 1.

        Texts are sampled in hash order, so duplicates count once and the sample does not depend on
        ids or partitioning. Conflicting labels for a text resolve to 1. A text that exceeds the
        remaining byte limit is skipped. Only the sampled texts are shuffled.
        """
        doc_labels = (
            labels.filter(F.col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg((F.max(label_col) == 1).alias("label"))
        )
        texts = docs.select("doc_id", text_as_binary().alias("text")).withColumn(
            "lot", F.xxhash64("text")
        )
        sizes = texts.select("doc_id", "lot", F.length("text").alias("size"))
        candidates = materialize(
            sizes.join(doc_labels, "doc_id")
            .groupBy("lot", "size")
            .agg(F.max("label").alias("label"))
        )

        sampled_rows = [
            row
            for value in (False, True)
            for row in _take_bounded_sample(
                candidates.filter(F.col("label") == value), limit
            )
        ]
        sampled_hashes = F.broadcast(
            create_small_df(
                docs.sparkSession, sampled_rows, "lot bigint, label boolean"
            )
        )
        sample = (
            texts.join(sampled_hashes, "lot")
            .select("lot", "label", "text")
            .distinct()
            .toArrow()
            .sort_by("lot")
        )
        return cls(
            sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)
        )

    def batches(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        start = 0
        for texts in split_by_bytes(self.texts):
            yield texts, self.labels[start : start + len(texts)]
            start += len(texts)


def compute_feature_evidence(
    batches: Iterable[tuple[SequenceBatch, np.ndarray]],
) -> np.ndarray:
    """Return the log-likelihood ratio of each feature associated with the positive class, and 0 for all others.

    Each batch holds the distinct items of a set of documents and a boolean label per document. Each item
    adds a vote to its features, so a stem counts more if it appears in several inflections.
    """
    votes = np.zeros((2, 1 << FEATURE_BITS))
    doc_freqs = np.zeros((2, 1 << FEATURE_BITS))
    class_totals = np.zeros(2)
    for items, labels in batches:
        doc_features, occurrences = np.unique(
            items.chain.astype(np.int64) << FEATURE_BITS | items.features,
            return_counts=True,
        )
        indices = (
            labels[doc_features >> FEATURE_BITS].astype(int),
            doc_features % (1 << FEATURE_BITS),
        )
        np.add.at(votes, indices, np.minimum(occurrences, MAX_VOTES, dtype=float))
        np.add.at(doc_freqs, indices, 1.0)
        class_totals += np.bincount(labels, minlength=2)
    selected = (doc_freqs[1] > 1) & (
        votes[1] * class_totals[0] > MIN_LIFT * votes[0] * class_totals[1]
    )
    selected[UNKNOWN_FEATURE] = False
    observed = votes[:, selected]
    expected = class_totals[:, None] * observed.sum(axis=0) / max(class_totals.sum(), 1)
    evidence = np.zeros(len(selected))
    evidence[selected] = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return evidence


def _take_bounded_sample(candidates: DataFrame, limit: SampleLimit) -> Iterator[dict]:
    remaining_bytes = limit.bytes
    for row in candidates.orderBy("lot").take(limit.documents):
        if row.size <= remaining_bytes:
            remaining_bytes -= row.size
            yield {"lot": row.lot, "label": row.label}
