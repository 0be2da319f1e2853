import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coverstar.llm.queries import simhash_groups
from coverstar.llm.simhash import drop_near_duplicates, near_duplicate_groups, to_hex
from coverstar.llm.tables import read_corpus_table
from coverstar.llm.trie_join import build_hamming_edges, find_matching_pairs
from tests.helpers import make_df, collect_sorted_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
    write_corpus,
)


def by_hand(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(values, distance):
    values = np.array(values, np.uint64)
    return [
        tuple(pair)
        for pair in np.argwhere(
            np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
        )
    ]


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_clustered_hashes(seed):
    """Generate chains of hashes a few bit flips apart (including high bits), plus a cluster sharing a 56-bit prefix."""
    rng = random.Random(seed)
    values = {0, 2**63, 2**64 - 1, *range(2**40, 2**40 + 200, 3)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    rng.choice([range(64), range(56, 64)]), rng.randint(1, 4)
                )
            )
    return sorted(values)


@pytest.mark.parametrize("distance", range(5))
def test_trie_traversal_finds_each_close_pair_with_few_upper_half_mismatches_once(
    distance,
):
    values = generate_clustered_hashes(distance)
    matches = np.hstack(
        list(
            find_matching_pairs(
                np.array(values, np.uint64),
                [0, len(values), 0, len(values), 0],
                0,
                distance,
            )
        )
    )
    actual_pairs = set(map(tuple, matches.T))
    close_pairs = set(find_close_pairs(values, distance))
    assert (
        close_pairs
        & set(find_close_pairs([value >> 32 for value in values], distance // 2))
        <= actual_pairs
        <= close_pairs
    )
    assert len(actual_pairs) == len(matches.T)


@pytest.mark.parametrize(("distance", "max_node_values"), [(3, 1000), (2, 8)])
def test_hamming_edges_give_same_components_as_brute_force(
    spark, no_broadcast, distance, max_node_values
):
    values = [value for value in generate_clustered_hashes(0) if value >> 8 != 2**32]
    index_by_hash = {
        signed_hash: index
        for index, signed_hash in enumerate(
            np.array(values, np.uint64).view(np.int64).tolist()
        )
    }
    edges = build_hamming_edges(
        make_df(spark, zip(index_by_hash), "value bigint"), distance, max_node_values
    ).collect()
    index_pairs = [
        (index_by_hash[node], index_by_hash[neighbour]) for node, neighbour in edges
    ]
    assert label_connected_components(
        len(values), index_pairs
    ) == label_connected_components(len(values), find_close_pairs(values, distance))


def test_dense_cluster_emits_one_spanning_tree_per_trie_instead_of_all_pairs(spark):
    values = [
        (1 << a | 1 << b,) for a, b in combinations([*range(28), *range(32, 60)], 2)
    ]
    assert build_hamming_edges(
        make_df(spark, values, "value bigint"), 2
    ).count() <= 2 * (len(values) - 1)


def test_groups_match_brute_force_on_sample_documents_and_near_duplicates(
    spark, sample_dir, tmp_path
):
    texts = collect_values(
        read_corpus_table(spark, sample_dir, "documents"), "text", "doc_id"
    )
    texts += [
        text + " and more" * repeats
        for text in texts
        if len(text) > 5000
        for repeats in (1, 2, 3)
    ]
    simhashes = list(map(by_hand, texts))
    labels = label_connected_components(len(texts), find_close_pairs(simhashes, 2))
    assert any(
        (simhashes[index] ^ simhashes[label]).bit_count() > 2
        for index, label in enumerate(labels)
    )
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    assert collect_sorted_rows(simhash_groups(spark, data_dir)) == [
        (n, f"{simhashes[n]:016x}", labels[n]) for n in range(len(texts))
    ]


def test_groups_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(
            make_texts_df(spark, EDGE_CASE_ROWS), "simhash", "least", "component"
        )
    )
    expected = [
        (doc_id, f"{by_hand(text):016x}", doc_id if by_hand(text) else 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        groups_df.withColumn("simhash", to_hex(groups_df.simhash))
    ) == collect_sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_prose(random.Random(5), 5000)
    rows = [
        *EDGE_CASE_ROWS,
        (502, text),
        (500, f"{text} more"),
        (501, text.upper()),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_texts_df(spark, rows), "identity", "row", "simhash"
        )
    )
    expected = {row for row in EDGE_CASE_ROWS if by_hand(row[1])} | {
        (0, None),
        (500, f"{text} more"),
    }
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        (*row, "mine", "mine", "mine") for row in expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert simhash_groups(spark, write_corpus(tmp_path)).collect() == []
