"""Elias-Fano encoding of sorted integers, with random access (Elias, 1974; Fano, 1971).

Each value takes about 2 + log2(max_value / count) bits. Its low bits are stored verbatim and its high
bits in unary: the value at index i sets bit `high + i` of a bit vector. The high bits of value i are
therefore the position of the i-th set bit minus i. `select` finds that position using a rank directory
with one 32-bit count per 256-bit block.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 32

# Header fields: value count, high-bit block count, and number of low bits per value.
_HEADER = struct.Struct("<IIB")
# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of fewer than 2^32 unsigned 64-bit integers."""

    count: int
    low_width: int
    low_bits: np.ndarray
    high_blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must be in ascending order")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        unary = np.zeros(
            (positions.max(initial=0) // (8 * BLOCK_BYTES) + 1, 8 * BLOCK_BYTES), bool
        )
        unary.flat[positions] = True
        popcounts = unary.sum(axis=1)
        low_bits = np.packbits(bits[:, :low_width], bitorder="little")
        high_blocks = np.packbits(unary, axis=1, bitorder="little")
        return cls(
            count,
            low_width,
            low_bits,
            high_blocks,
            (popcounts.cumsum() - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialize the output of `to_bytes` as a zero-copy view, without decoding the values."""
        count, num_blocks, low_width = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        rank_directory, high_bits, low_bits = np.split(
            body, [4 * num_blocks, (4 + BLOCK_BYTES) * num_blocks]
        )
        return cls(
            count,
            low_width,
            low_bits,
            high_bits.reshape(num_blocks, BLOCK_BYTES),
            rank_directory.view("<u4"),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.high_blocks), self.low_width)
        return (
            header
            + self.ones_before.tobytes()
            + self.high_blocks.tobytes()
            + self.low_bits.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        values = (self.select(indices) - indices).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            byte_idx, shift = np.divmod(indices * self.low_width + bit, 8)
            values |= (self.low_bits[byte_idx] >> shift & 1).astype(np.uint64) << bit
        return values

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks.

        The rank directory locates the block, then cumulative popcounts locate the byte.
        """
        block_idx = np.searchsorted(self.ones_before, ranks, "right") - 1
        ranks, blocks, rows = (
            ranks - self.ones_before[block_idx],
            self.high_blocks[block_idx],
            np.arange(len(ranks)),
        )
        popcounts = np.bitwise_count(blocks).astype(np.int16)
        byte_ranks = popcounts.cumsum(axis=1, dtype=np.int16) - popcounts
        byte_idx = (byte_ranks <= ranks[:, None]).sum(axis=1) - 1
        return (
            8 * (block_idx * BLOCK_BYTES + byte_idx)
            + _SET_BIT_POSITIONS[
                blocks[rows, byte_idx], ranks - byte_ranks[rows, byte_idx]
            ]
        )
