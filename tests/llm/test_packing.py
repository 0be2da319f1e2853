import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from coverstar.llm import packing
from coverstar.llm.packing import SequencePacker, Piece, pack_documents
from coverstar.llm.queries import packed_pieces
from coverstar.llm.tables import read_corpus_table
from tests.helpers import collect_sorted_rows, setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_prose,
    make_texts_df,
    with_conflicting_columns,
)


def reference_packing(packer, lengths):
    """Pack short documents naively, scanning every sequence for each piece."""
    queue = [Piece(document, 0, length) for document, length in enumerate(lengths)]
    sequences = [[] for _ in range(math.ceil(sum(lengths) / packer.capacity))]

    def remaining_capacity(sequence):
        return packer.capacity - sum(piece.length for piece in sequence)

    def cost(sequence):
        return sum(packer.cost(piece.length) for piece in sequence)

    while queue:
        queue.sort(key=lambda piece: (-piece.length, piece.document))
        document, start, length = queue.pop(0)
        candidates = [
            sequence for sequence in sequences if remaining_capacity(sequence) >= length
        ]
        least_full = min(
            sequences,
            key=lambda sequence: (-remaining_capacity(sequence), cost(sequence)),
        )
        if candidates:
            min(candidates, key=cost).append(Piece(document, start, length))
        elif (available := remaining_capacity(least_full)) >= packer.min_cut:
            least_full.append(Piece(document, start, available))
            queue.append(Piece(document, start + available, length - available))
        else:
            sequences.append([Piece(document, start, length)])
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    packer = SequencePacker(capacity=50, attention_parity=16, min_cut=1 + seed)
    lengths = [rng.randint(1 + seed, 49) for _ in range(60)]
    assert packer.plan(lengths) == reference_packing(packer, lengths)


def test_one_long_document_has_higher_attention_cost_than_two_with_more_total_tokens():
    plan = SequencePacker(capacity=16, attention_parity=1).plan([10, 6, 6, 2])
    assert [[piece.length for piece in sequence] for sequence in plan] == [
        [10],
        [6, 6, 2],
    ]


def test_padding_stays_low_for_poorly_fitting_lengths():
    assert len(SequencePacker().plan([600] * 1000)) <= 600 * 1000 / (1024 - 16) + 1


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark):
    docs = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_ROWS), "group", "ids", "pieces"
    )
    sequences = pack_documents(
        docs, packer=SequencePacker(capacity=64), end_id=7, pad_id=9
    ).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(
                token_ids[offset : offset + piece.length], piece.start
            )
            actual.update(
                (piece.doc_id, piece.doc_tokens, *indexed_token)
                for indexed_token in indexed_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens
        assert token_ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (64 - offset)
        )
    encoded = [
        (doc_id, reference_token_ids(text, 7)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in encoded
        for indexed_token in enumerate(token_ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_multi_group_packing_is_independent_of_partitioning_and_batch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 20)
    rng = random.Random(0)
    docs = make_texts_df(spark, [(n, generate_prose(rng, 90)) for n in range(200)])
    baseline = collect_sorted_rows(pack_documents(docs).select("sequence_id", "ids"))
    with setting(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        assert (
            collect_sorted_rows(
                pack_documents(docs.repartition(5)).select("sequence_id", "ids")
            )
            == baseline
        )
    assert len(dict(baseline)) == len(baseline)
    assert len({sequence_id >> 32 for sequence_id, _ in baseline}) == 10


def test_sample_documents_are_fully_packed_with_little_padding(spark, sample_dir):
    token_ids_by_doc = {
        row.doc_id: reference_token_ids(row.text, 0)
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_texts_df(spark, [])).collect() == []
