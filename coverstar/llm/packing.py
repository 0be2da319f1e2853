"""Pack documents into training sequences with approximately equal compute cost.

With attention masked between documents, a piece of n tokens costs n in the dense layers and a
multiple of n^2 in attention. Full sequences can therefore vary widely in cost, and a training step waits
for the slowest. To balance them, pieces are assigned in descending length order to the lowest-cost sequence
with enough space: the longest-processing-time rule (Graham, 1969) with a token capacity constraint.

Documents are hash-partitioned into groups of a few thousand, which are packed independently. This requires
one shuffle, mixes the corpus, and makes the result independent of input order and partitioning.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverstar.llm.batches import text_as_binary
from coverstar.llm.tokens import encode_rows, encoder_for, broadcast_tokenizer
from coverstar.session import shuffle_partitions

# Upper bounds on the expected number of documents and bytes of text per group.
GROUP_DOCUMENTS = 4096
GROUP_BYTES = 2 << 20
# Groups that still exceed this token count, due to long texts or duplicate rows, are packed in multiple batches.
MAX_TOKENS_PER_BATCH = 1 << 22

SEQUENCE_SCHEMA = """sequence_id bigint, n_tokens bigint, cost double, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


class Piece(NamedTuple):
    """A span of `length` tokens beginning at `start` in the document at list index `document`."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class SequencePacker:
    """Sequence capacity and cost model used for packing.

    `attention_parity` is the length at which a piece's attention cost equals its dense-layer cost:
    about six times the model width. A piece that fits in no sequence is split to fill a gap of at least
    `min_cut` tokens, so a new sequence is created only when all others have less free space than that.
    """

    capacity: int = 1024
    attention_parity: float = 6 * 768
    min_cut: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.attention_parity, self.min_cut) <= 0:
            raise ValueError("capacity, attention_parity and min_cut must be positive")

    def cost(self, length: int) -> float:
        return length + length * length / self.attention_parity

    def padded_length(self, length: int) -> int:
        """Return the length after padding: unchanged for a power of two, otherwise the full capacity."""
        return length if length.bit_count() == 1 else self.capacity

    def plan(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Return the pieces of each sequence. Long documents fill whole sequences; remainders are packed together."""
        full_sequences, remainders = [], []
        for doc_index, length in enumerate(lengths):
            remainder = length % self.capacity
            full_sequences += (
                [Piece(doc_index, start, self.capacity)]
                for start in range(0, length - remainder, self.capacity)
            )
            if remainder:
                remainders.append(Piece(doc_index, length - remainder, remainder))
        return full_sequences + self._balance(remainders)

    def _balance(self, pieces: list[Piece]) -> list[list[Piece]]:
        """Assign pieces, longest first, to the lowest-cost sequence with enough free space.

        Lengths never increase, so a sequence stays in `space_heap` until a piece fits, then moves to `cost_heap`.
        """
        piece_heap = sorted(
            (-length, doc_index, start) for doc_index, start, length in pieces
        )
        sequences = [
            []
            for _ in range(
                math.ceil(sum(piece.length for piece in pieces) / self.capacity)
            )
        ]
        space_heap = [
            (-self.capacity, 0.0, seq_index) for seq_index in range(len(sequences))
        ]
        cost_heap = []
        while piece_heap:
            neg_length, doc_index, start = heapq.heappop(piece_heap)
            while space_heap and space_heap[0][0] <= neg_length:
                neg_space, cost, seq_index = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_index, neg_space))
            if cost_heap:
                cost, seq_index, neg_space = heapq.heappop(cost_heap)
            elif -space_heap[0][0] >= self.min_cut:
                neg_space, cost, seq_index = heapq.heappop(space_heap)
                heapq.heappush(
                    piece_heap, (neg_length - neg_space, doc_index, start - neg_space)
                )
            else:
                neg_space, cost, seq_index = -self.capacity, 0.0, len(sequences)
                sequences.append([])
            length = min(-neg_length, -neg_space)
            sequences[seq_index].append(Piece(doc_index, start, length))
            heapq.heappush(
                space_heap, (neg_space + length, cost + self.cost(length), seq_index)
            )
        return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packer: SequencePacker = SequencePacker(),
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each row's full text, append `end_id`, and return one row per packed sequence.

    `ids` holds little-endian unsigned 32-bit token ids, including padding; `n_tokens` excludes padding.
    `pieces` records their origin: `length` tokens from `start` in a document of `doc_tokens` tokens,
    placed at `offset`. Sequence ids are unique but not consecutive.

    Every token of every row belongs to exactly one piece, so duplicate rows are each packed and null
    doc_ids are preserved. Null or empty text produces only `end_id`. Pieces of equal length are assigned
    in ascending doc_id order. Other columns are ignored, and empty input produces no sequences.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = encode_rows(batches, encoder_for(tokenizer.value), end_id)
        for group_id, group_rows in groupby(rows, itemgetter("group")):
            next_id = group_id << 32
            for documents in _batch_rows(group_rows):
                plan = packer.plan([len(document["ids"]) for document in documents])
                sequences = [
                    _build_sequence(next_id + i, pieces, documents, packer, pad_id)
                    for i, pieces in enumerate(plan)
                ]
                next_id += len(plan)
                yield pa.RecordBatch.from_pylist(sequences, schema)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_as_binary().alias("text"))
    doc_count, total_bytes = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    num_groups = max(
        1,
        math.ceil(doc_count / GROUP_DOCUMENTS),
        math.ceil((total_bytes or 0) / GROUP_BYTES),
    )
    with_group = texts.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_groups)).cast("int")
    )
    partitioned = with_group.repartitionById(
        min(num_groups, shuffle_partitions(spark)), "group"
    )
    return partitioned.sortWithinPartitions("group", "doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, token_count = [], 0
    for row in rows:
        batch.append(row)
        token_count += len(row["ids"])
        if token_count >= MAX_TOKENS_PER_BATCH or len(batch) >= 2 * GROUP_DOCUMENTS:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch


def _build_sequence(
    sequence_id: int,
    pieces: list[Piece],
    documents: list[dict],
    packer: SequencePacker,
    pad_id: int,
) -> dict:
    ids = np.full(
        packer.padded_length(sum(piece.length for piece in pieces)), pad_id, "<u4"
    )
    piece_records, offset = [], 0
    for doc_index, start, length in pieces:
        doc_id, doc_token_ids = itemgetter("doc_id", "ids")(documents[doc_index])
        ids[offset : offset + length] = doc_token_ids[start : start + length]
        piece_records.append((doc_id, start, length, len(doc_token_ids), offset))
        offset += length
    cost = sum(packer.cost(piece.length) for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "cost": cost,
        "ids": ids.tobytes(),
        "pieces": piece_records,
    }
