"""Language identification using multinomial naive Bayes over hashed character n-grams.

    model = fit_language_model(docs)
    identified = identify_language(docs, model)

Text is lowercased and each run of non-letters is collapsed into one separator, so that digits, markup
and punctuation do not bias the prediction.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstar.errors import CoverstarError
from coverstar.llm.batches import add_batch_columns, split_by_bytes, text_as_binary
from coverstar.llm.characters import CodePointBatch, CharClass
from coverstar.workers import distribute_package

UNDETERMINED = "und"
# Maximum n-gram length in characters. All lengths from 1 up to this are used.
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 18
# Each language adds one count per bucket and 1 MiB to the model, so this caps the collect and broadcast sizes.
MAX_LANGUAGES = 256

_WINDOW_SIZE = 1 << 16
# The FNV offset basis and the 32-bit golden ratio constant.
_SEED = np.uint32(0x811C9DC5)
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The sorted languages, their log priors, and a matrix of log probabilities by language and n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, Any]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        ngrams = NGramCounts(texts)
        scores = np.tile(self.log_priors[:, None], len(texts))
        for rows, row_starts, buckets in ngrams.blocks():
            for language_scores, log_probabilities in zip(
                scores, self.log_probabilities
            ):
                language_scores[rows] += np.add.reduceat(
                    log_probabilities.take(buckets).sum(axis=0), row_starts, dtype=float
                )
        background_scores = -ngrams.sizes * np.log(1 << BUCKET_BITS)
        posterior = np.exp(
            scores.max(axis=0) - np.logaddexp.reduce([*scores, background_scores])
        )
        return {
            "lang_pred": np.where(
                ngrams.has_letter,
                np.array(self.languages)[scores.argmax(axis=0)],
                UNDETERMINED,
            ),
            "lang_score": np.where(ngrams.has_letter, posterior.round(9), 0.0),
        }


class NGramCounts:
    """Sparse matrix of n-gram counts per hash bucket for a batch of texts."""

    def __init__(self, texts: pa.Array):
        characters = CodePointBatch.of(texts)
        char_classes = characters.kinds()
        self.has_letter = np.logical_or.reduceat(
            char_classes <= CharClass.UPPER, characters.starts
        )
        in_word = char_classes <= CharClass.MARK
        keep_mask = in_word | np.roll(in_word, 1)
        ends = np.add.reduceat(keep_mask, characters.starts, dtype=np.int64).cumsum()
        # Separators are encoded as zeros. Zero-pad each text so that n-grams do not cross text boundaries.
        pad_positions = np.repeat(np.append(0, ends), MAX_NGRAM_ORDER - 1)
        self._codes = np.insert(
            (characters.lower_case() * in_word)[keep_mask], pad_positions, 0
        )
        self._bounds = np.append(0, ends) + (MAX_NGRAM_ORDER - 1) * np.arange(
            len(texts) + 1
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of n-grams in each text."""
        return MAX_NGRAM_ORDER * np.diff(self._bounds)

    def blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield bounded-size blocks of compressed sparse rows as (text slice, row offsets, buckets).

        `buckets` holds the hash bucket of each n-gram, indexed by order and end position.
        """
        for start in range(0, self._bounds[-1], _WINDOW_SIZE):
            end = min(start + _WINDOW_SIZE, self._bounds[-1])
            buckets = np.empty((MAX_NGRAM_ORDER, end - start), np.intp)
            hashes = _SEED
            for order, offset in enumerate(reversed(range(MAX_NGRAM_ORDER))):
                hashes = (
                    hashes ^ self._codes[start + offset : end + offset]
                ) * _MULTIPLIER
                buckets[order] = hashes >> 32 - BUCKET_BITS
            rows = slice(
                np.searchsorted(self._bounds, start, "right") - 1,
                np.searchsorted(self._bounds, end),
            )
            yield rows, np.maximum(self._bounds[rows] - start, 0), buckets


def fit_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit the model on all rows with a non-null `lang` and non-empty text. Duplicate rows are each counted.

    N-gram counts are pre-aggregated in each task, so only one count per task, language and bucket is shuffled.
    """
    distribute_package(docs.sparkSession)
    examples = docs.select("lang", text_as_binary().alias("text")).filter(
        "lang IS NOT NULL AND length(text) > 0"
    )
    doc_counts = dict(
        sorted(examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise CoverstarError(
            f"the column lang has more than {MAX_LANGUAGES} values, so it does not name languages"
        )

    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    bucket_totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.full((len(doc_counts), 1 << BUCKET_BITS), smoothing)
    language_indices = pc.index_in(
        bucket_totals["lang"], pa.array(list(doc_counts), pa.string())
    ).to_numpy()
    counts[language_indices, bucket_totals["bucket"].to_numpy()] += bucket_totals[
        "count"
    ].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    counts /= counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(doc_counts),
        np.log(priors / priors.sum()),
        np.log(counts, dtype=np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `lang_score` from each row's full text, without a shuffle.

    The posterior includes a background class with a uniform distribution over buckets. It is never
    predicted, but lowers the score of text that resembles no trained language, such as an unseen script.
    This requires roughly ten thousand words of training data per language.

    Text with no letters, including null or empty text, gets `und` and 0, as does all text if the model has
    no languages. Ties go to the language that sorts first. Duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_batch_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, lang_score double",
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in split_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for _, _, buckets in NGramCounts(texts).blocks():
                    np.add.at(counts[language], buckets.ravel(), 1)
    for language, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )
