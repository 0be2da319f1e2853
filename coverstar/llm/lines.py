"""Word and line statistics for a batch of texts."""

import numpy as np
import pyarrow as pa

from coverstar.llm.characters import (
    CodePointBatch,
    CharClass,
    SpanHasher,
    find_segment_indices,
    factorize_pairs,
    runs,
    duplicate_mask,
    factorize_spans,
)


class LineStats:
    """Statistics with one array entry per non-blank line. Words are delimited by ASCII whitespace.

    Duplicates are detected by comparing content rather than hashes, so all counts are exact.
    """

    def __init__(self, texts: pa.Array):
        characters = CodePointBatch.of(texts)
        codes = characters.codes
        char_classes = characters.kinds()
        word_starts, word_ends = runs(char_classes != CharClass.SPACE)
        starts, ends = runs(codes != ord("\n"))
        first_word, end_word = np.searchsorted(word_starts, [starts, ends])
        starts, ends, first_word, end_word = np.array(
            [starts, ends, first_word, end_word]
        )[:, first_word < end_word]

        def sum_per_line(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values, first_word, dtype=np.int64)

        def count_chars(char_class: CharClass) -> np.ndarray:
            return np.bincount(
                find_segment_indices(
                    starts, np.flatnonzero(char_classes == char_class)
                ),
                minlength=len(starts),
            )

        self.text_count = len(texts)
        self.text = characters.text_of(starts)
        self.starts, self.ends = np.array([starts, ends]) - characters.starts[self.text]
        self.hashes = SpanHasher(codes)(starts, ends)
        self.is_repeat = duplicate_mask(
            factorize_pairs(self.text, factorize_spans(codes, starts, ends))
        )
        self.first_kind = char_classes[word_starts[first_word]]
        self.last_kind = char_classes[word_ends[end_word - 1] - 1]
        self.capitals, self.digits, self.stops, self.symbols, self.others = map(
            count_chars,
            (
                CharClass.UPPER,
                CharClass.DIGIT,
                CharClass.STOP,
                CharClass.SYMBOL,
                CharClass.OTHER,
            ),
        )

        word_ids = factorize_pairs(
            characters.text_of(word_starts),
            factorize_spans(codes, word_starts, word_ends),
        )
        self.words = end_word - first_word
        self.word_chars = sum_per_line(word_ends - word_starts)
        self.repeat_words = sum_per_line(_in_repeated_trigram(word_ids))
        self.echoes = sum_per_line(np.diff(word_ids, prepend=-1) == 0)

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.bincount(self.text, line_values, self.text_count).astype(np.int64)


def _in_repeated_trigram(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring at least twice.

    Word ids are never shared between texts, so a trigram cannot match one in another text, and a
    trigram that spans two texts has no matches.
    """
    trigram_ids = factorize_pairs(
        factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    mask[repeat_starts[:, None] + np.arange(3)] = True
    return mask
