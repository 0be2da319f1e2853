"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join over a binary trie.

The search reads each text once and never shuffles it. Fingerprints are deduplicated first, so a
million copies add only one value to the trie.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coverstar.llm.batches import add_batch_columns, text_as_binary
from coverstar.llm.trie_join import MAX_NODE_VALUES, build_hamming_edges
from coverstar.operators.graph import connected_components
from coverstar.operators.joins import join_dimension, with_size_stats
from coverstar.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def add_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `simhash`, a long with the bits that are set in over half the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Shingles are space-joined and weighted by
    frequency. A text with fewer than `shingle_words` words is one shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return add_batch_columns(
        docs, partial(_compute_simhashes, shingle_words=shingle_words), "simhash bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_node_values: int = MAX_NODE_VALUES,
) -> DataFrame:
    """Return each row's doc_id, simhash and component_id (the minimum doc_id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null, empty and blank
    texts share the fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows with a
    null doc_id are matched too, but never supply the component_id, which is null for a group of only such rows.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        add_simhash(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    return _add_group_min_key(
        fingerprints, "doc_id", max_distance, max_node_values
    ).select("doc_id", "simhash", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum doc_id in each group from `near_duplicate_groups`, with all its columns.

    Null doc_ids sort last, and ties on doc_id are broken by a hash of the text. If rows tie on both,
    an arbitrary one is kept.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_as_binary()).alias("text_hash"),
    )
    fingerprints = materialize(
        add_simhash(docs.select(row_key.alias("identity"), "text"), shingle_words).drop(
            "text"
        )
    )
    grouped = _add_group_min_key(
        fingerprints, "identity", max_distance, MAX_NODE_VALUES
    )
    # Use a string join key: a struct key would be cast for the join, shuffling the texts a second time.
    keys_to_keep = (
        grouped.filter("identity = least")
        .select(F.col("identity").cast("string"))
        .distinct()
    )
    keyed_docs = docs.select(
        row_key.cast("string").alias("identity"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(keys_to_keep, "identity")
        .select("row.*")
    )


def to_hex(simhash: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def _add_group_min_key(
    fingerprints: DataFrame, key: str, max_distance: int, max_node_values: int
) -> DataFrame:
    """Add `least`, the minimum `key` in each row's near-duplicate group."""
    deduped = materialize(
        fingerprints.groupBy("simhash").agg(
            F.min(key).alias("least"), F.count("*").alias("copies")
        )
    )
    edges = build_hamming_edges(
        deduped.select("simhash"), max_distance, max_node_values
    )
    components = connected_components(edges).toDF("simhash", "component")
    # Most documents have no near duplicate. Filtering them out keeps the lookup tables below small.
    matched = deduped.join(components, "simhash", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    matched = materialize(
        matched.select(
            "simhash", "least", F.coalesce("component", "simhash").alias("component")
        )
    )
    min_keys = with_size_stats(
        matched.groupBy("component").agg(F.min("least").alias("least"))
    )
    min_key_lookup = with_size_stats(
        join_dimension(matched.drop("least"), min_keys, ["component"]).drop("component")
    )
    return join_dimension(fingerprints, min_key_lookup, ["simhash"]).withColumn(
        "least", F.coalesce("least", key)
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    simhash_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(simhash_bits, texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        shingle_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        row_bits[:] = shingle_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return {"simhash": np.packbits(simhash_bits).view("<i8")}
