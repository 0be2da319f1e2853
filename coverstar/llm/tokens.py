"""Tokenize text inside Spark tasks using a tokenizer file from the `tokenizers` library.

Words repeat often, and a byte-level BPE never merges across word boundaries. Each batch is therefore split
into words, each distinct word is encoded once and cached, and the ids are reassembled with Arrow. This gives
the same ids as encoding the full text, at a fraction of the cost. Other tokenizers fall back to full texts.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coverstar.llm.batches import split_by_bytes
from coverstar.workers import distribute_package

DEFAULT_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 4 << 20
# A worker clears its cache when the words and their ids exceed this size (about a million words).
MAX_REMEMBERED_BYTES = 48 << 20

_EMPTY_WORD_TABLE = pa.schema(
    {"word": pa.large_binary(), "ids": pa.large_binary()}
).empty_table()
_PUNCTUATION = b".,;:!?"
# UTF-8 lead bytes of all non-ASCII whitespace characters, for two-byte and three-byte sequences.
_SPACE_LEAD_OF_TWO = 0xC2
_SPACE_LEADS_OF_THREE = (0xE1, 0xE2, 0xE3)


class Encoder:
    """Encodes UTF-8 texts without adding special tokens, truncating or padding.

    As in `tokenizers`, a special token that appears literally in a text is encoded as its special id.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._remembered = _EMPTY_WORD_TABLE
        self.max_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Return each text's token ids followed by `end_id`, as little-endian unsigned 32-bit integers."""
        raw_texts = texts.to_pylist()
        data = np.frombuffer(b"".join(raw_texts), np.uint8)
        text_ends = np.fromiter(map(len, raw_texts), np.int64).cumsum()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[0] = is_boundary[text_ends] = True
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        _, offsets, ids = encoded.buffers()
        token_ends = (
            np.frombuffer(offsets, np.int64, len(boundaries))[
                np.searchsorted(boundaries, text_ends)
            ]
            // 4
        )
        ids_with_eos = np.insert(
            np.frombuffer(ids, "<u4", token_ends[-1]), token_ends, end_id
        )
        return np.split(ids_with_eos, token_ends[:-1] + np.arange(1, len(token_ends)))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, encoding only the cache misses."""
        cache = (
            self._remembered
            if self._remembered.nbytes <= MAX_REMEMBERED_BYTES
            else _EMPTY_WORD_TABLE
        )
        word_indices = pc.index_in(cache["word"], words)
        is_new = np.ones(len(words), bool)
        is_new[hit_indices := word_indices.drop_null().to_numpy()] = False
        new_words = words.filter(is_new)
        new_ids = pa.array(self._encode_each(new_words.to_pylist()), pa.large_binary())
        self._remembered = pa.concat_tables(
            [cache, pa.table({"word": new_words, "ids": new_ids})]
        )
        ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_new))))

    def _encode_each(self, texts: list[bytes]) -> Iterator[bytes]:
        for batch in batched((text.decode(errors="replace") for text in texts), 512):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, "<u4").tobytes()


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the tokenizer file at `path`, or the default file in `$TOKENIZER_DIR`, to the executors."""
    distribute_package(spark)
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def encode_rows(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[dict]:
    """Yield the rows of the batches in order, replacing the binary `text` column with `ids`."""
    for batch in batches:
        encoded = (
            ids
            for texts in split_by_bytes(batch["text"], BATCH_BYTES)
            for ids in encoder.encode(texts, end_id)
        )
        for row, row_ids in zip(
            batch.drop_columns("text").to_pylist(), encoded, strict=True
        ):
            yield row | {"ids": row_ids}


def _encodes_words_independently(definition: dict) -> bool:
    """Check that the tokenizer uses the byte-level regex and needs no context across `_find_word_starts` boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    separators = set(f" \n{_PUNCTUATION.decode()}")
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or separators & set(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 text at which a match of the byte-level regex is guaranteed to end.

    These fall before a space or line feed that follows non-whitespace, and before punctuation
    that follows an ASCII letter.
    """
    is_separator = np.isin(np.arange(256), list(b" \n" + _PUNCTUATION))
    offsets = np.flatnonzero(is_separator[data[3:]]) + 3
    prev_bytes = data[offsets - 1]
    may_follow_space = (
        (prev_bytes <= ord(" "))
        | (data[offsets - 2] == _SPACE_LEAD_OF_TWO)
        | np.isin(data[offsets - 3], _SPACE_LEADS_OF_THREE)
    )
    follows_letter = (prev_bytes | 0x20) - ord("a") < 26
    return offsets[
        np.where(data[offsets] <= ord(" "), ~may_follow_space, follows_letter)
    ]
