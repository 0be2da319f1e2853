"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF) over tokens.

    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs, model)

Annotators label documents, but the CRF trains on labelled tokens, so document labels are first propagated
to tokens: every token in a clean document is clean, and in a toxic document the tokens whose word or stem
is most strongly associated with toxic documents are labelled toxic. There is no built-in word list.

In a large corpus, thousands of harmless words have feature hash collisions with toxic ones. Each weight is
therefore reserved for a single word or stem, identified by 32 additional hash bits stored in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar.llm.batches import add_batch_columns, split_by_bytes
from coverstar.llm.characters import (
    CodePointBatch,
    CharClass,
    SpanHasher,
    factorize_pairs,
    runs,
    duplicate_mask,
)
from coverstar.llm.crf import (
    FEATURE_BITS,
    UNKNOWN_FEATURE,
    LinearChainCRF,
    SequenceBatch,
    hash_features,
    to_feature_indices,
)
from coverstar.llm.training import LabelledTexts, SampleLimit, compute_feature_evidence

TOXICITY_THRESHOLD = 0.7
# A token's features are its full word and stems of these lengths, which generalize to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# To be labelled toxic, a token needs this log-likelihood ratio against chance and this share of its document's maximum.
MIN_EVIDENCE = 7.0
MIN_SHARE_OF_BEST = 0.4
RIDGE_PENALTY = 0.1
# Pseudo-count of clean tokens that smooths the toxic mass per token, since short texts give little evidence.
PRIOR_TOKENS = 30
REPEAT_POWER = 32

_TOXICITY_SCHEMA = "toxicity double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class TokenBatch:
    """The alphanumeric tokens in a batch of texts, with offsets relative to their own text.

    `keys` has one row of 64-bit hashes for the full words, and one for each stem length.
    """

    keys: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        characters = CodePointBatch.of(texts)
        starts, ends = runs(characters.kinds() <= CharClass.DIGIT)
        hasher = SpanHasher(characters.lower_case())
        stems = [
            hasher(starts, np.minimum(starts + length, ends)) for length in STEM_LENGTHS
        ]
        doc_idx = characters.text_of(starts)
        offsets = characters.starts[doc_idx]
        return cls(
            hash_features([hasher(starts, ends), *stems]),
            doc_idx,
            starts - offsets,
            ends - offsets,
            len(texts),
        )

    def chains(self, vocabulary: np.ndarray) -> SequenceBatch:
        """Convert the tokens to feature index sequences, mapping out-of-vocabulary features to `UNKNOWN_FEATURE`."""
        feature_indices = to_feature_indices(self.keys)
        in_vocabulary = vocabulary.take(feature_indices) == self.keys.astype(np.uint32)
        return SequenceBatch(
            np.where(in_vocabulary, feature_indices, UNKNOWN_FEATURE),
            self.text.astype(np.int32),
        )

    def is_repeat(self) -> np.ndarray:
        """Return a mask of the tokens whose word occurs earlier in the same text."""
        return duplicate_mask(
            factorize_pairs(
                self.text, pa.array(self.keys[0]).dictionary_encode().indices.to_numpy()
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary, a CRF tagger, and logistic regression coefficients that map its marginals to a document score."""

    vocabulary: np.ndarray
    tagger: LinearChainCRF
    coefficients: np.ndarray

    @classmethod
    def fit(cls, sample: LabelledTexts) -> ToxicityModel:
        def iter_batches() -> Iterator[tuple[TokenBatch, np.ndarray]]:
            """Tokenize the sample again on each pass, since tokens take ten times the memory of their text."""
            return (
                (TokenBatch.of(texts), is_toxic) for texts, is_toxic in sample.batches()
            )

        vocabulary = _build_vocabulary(
            map(TokenBatch.of, split_by_bytes(sample.texts.filter(sample.labels)))
        )
        evidence = compute_feature_evidence(
            (tokens.chains(vocabulary).subset(~tokens.is_repeat()), is_toxic)
            for tokens, is_toxic in iter_batches()
        )
        examples = (
            _label_tokens(tokens.chains(vocabulary), is_toxic, evidence)
            for tokens, is_toxic in iter_batches()
        )
        tagger = LinearChainCRF.fit(examples)
        pooled = [
            _pool_marginals(tokens, tagger.marginals(tokens.chains(vocabulary)))
            for tokens, _ in iter_batches()
        ]
        return cls(
            vocabulary,
            tagger,
            _fit_logistic(np.vstack([np.empty((0, 4)), *pooled]), sample.labels),
        )

    def score(self, texts: pa.Array) -> dict[str, Any]:
        tokens = TokenBatch.of(texts)
        marginals = self.tagger.marginals(tokens.chains(self.vocabulary))
        scores = _sigmoid(_pool_marginals(tokens, marginals) @ self.coefficients)
        return {
            "toxicity": scores.round(9),
            "toxic_spans": _extract_toxic_spans(tokens, marginals),
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit a model on a sample, capped by `limit`, of the documents labelled in `labels` (doc_id, toxic).

    Null labels and null ids are ignored. With no labels, the model tags nothing and scores every text 0.5.
    """
    return ToxicityModel.fit(LabelledTexts.draw(docs, labels, "toxic", limit))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `toxicity` (0 to 1), `is_toxic` and `toxic_spans`, using only each row's full text and without a shuffle.

    A span is a run of tokens whose marginals exceed 0.5. It holds its start and exclusive end in code
    points, and its maximum marginal. A text without tokens, such as a null or empty one, gets no spans
    and the baseline score of a text with no evidence. Duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = add_batch_columns(
        docs, lambda texts: broadcast_model.value.score(texts), _TOXICITY_SCHEMA
    )
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)


def _build_vocabulary(toxic_batches: Iterable[TokenBatch]) -> np.ndarray:
    """Map each feature index to the low 32 bits of its most frequent key among those recurring in toxic documents."""
    key_buffer = bytearray()
    for tokens in toxic_batches:
        key_buffer += tokens.keys[:, ~tokens.is_repeat()].tobytes()
    # Sort in place: this is the largest array in training, and `np.unique` would copy it three times.
    keys = np.frombuffer(key_buffer, np.uint64)
    keys.sort()
    run_starts, run_ends = runs(keys[1:] == keys[:-1])
    recurring_keys = keys[run_starts][np.argsort(run_starts - run_ends, kind="stable")]
    feature_indices, top_key_indices = np.unique(
        to_feature_indices(recurring_keys), return_index=True
    )
    vocabulary = np.zeros(1 << FEATURE_BITS, np.uint32)
    vocabulary[feature_indices] = recurring_keys[top_key_indices].astype(np.uint32)
    return vocabulary


def _label_tokens(
    batch: SequenceBatch, is_toxic: np.ndarray, evidence: np.ndarray
) -> tuple[SequenceBatch, np.ndarray]:
    """Derive token labels from document labels, dropping tokens in toxic documents that have only weak evidence."""
    doc_idx = batch.chain
    token_evidence = evidence[batch.features].max(axis=0) * is_toxic[doc_idx]
    max_evidence = np.zeros(len(is_toxic))
    np.maximum.at(max_evidence, doc_idx, token_evidence)
    labels = token_evidence >= np.maximum(
        MIN_EVIDENCE, MIN_SHARE_OF_BEST * max_evidence[doc_idx]
    )
    is_labelled = labels | (token_evidence == 0)
    return batch.subset(is_labelled), labels[is_labelled]


def _pool_marginals(tokens: TokenBatch, marginals: np.ndarray) -> np.ndarray:
    """Return features per text: an intercept, the maximum marginal, and log toxic mass in total and per 100 tokens.

    Marginals are squared so that small probabilities do not accumulate over a long text. Marginals of repeated
    words are raised to a much higher power, so a repeat only counts when it is toxic with high confidence.
    """
    doc_idx = tokens.text
    max_marginal = np.zeros(tokens.text_count)
    np.maximum.at(max_marginal, doc_idx, marginals)
    mass = np.bincount(
        doc_idx,
        marginals ** np.where(tokens.is_repeat(), REPEAT_POWER, 2),
        tokens.text_count,
    )
    density = (
        100 * mass / (np.bincount(doc_idx, minlength=tokens.text_count) + PRIOR_TOKENS)
    )
    return np.column_stack(
        [np.ones_like(max_marginal), max_marginal, np.log1p(mass), np.log1p(density)]
    )


def _extract_toxic_spans(tokens: TokenBatch, marginals: np.ndarray) -> pa.Array:
    is_toxic = marginals > 0.5
    continues_span = (
        is_toxic & np.roll(is_toxic, 1) & (np.diff(tokens.text, prepend=-1) == 0)
    )
    first = np.flatnonzero(is_toxic & ~continues_span)
    last = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    fields = [
        tokens.starts[first],
        tokens.ends[last],
        np.maximum.reduceat(marginals, first).round(9),
    ]
    offsets = np.searchsorted(tokens.text[first], np.arange(tokens.text_count + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 30
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(n_iterations):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - RIDGE_PENALTY * coefficients
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
