"""Wavelet matrix over the token ids of a single shard.

There is one bit-plane per id bit, most significant first. Between planes, the sequence is stably
sorted by the bit just stored, so rank maps a position to the next plane and select maps it back.
The planes use the same space as the bit-packed ids, plus 1/16 overhead for the rank index.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_STORED_BLOCK_BYTES = _BLOCK_BITS // 8 + 4


class BitPlane:
    """A bit vector supporting rank and select queries.

    ``data`` contains 512-bit blocks followed by the number of set bits preceding each block.
    All values are little-endian, and the counts are unsigned 32-bit integers.
    """

    def __init__(self, data: bytes, length: int) -> None:
        n_blocks = len(data) // _STORED_BLOCK_BYTES
        self.data = data
        self._length = length
        self._blocks = np.frombuffer(data, "<u8", n_blocks * _BLOCK_WORDS).reshape(
            n_blocks, -1
        )
        self._ones_before = np.frombuffer(data, "<u4", offset=self._blocks.nbytes)
        self.n_zeros = length - int(self.rank(np.array([length]))[0])

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Build a bit-plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        packed = packed.ljust((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        popcounts = (
            np.bitwise_count(np.frombuffer(packed, "<u8"))
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1)
        )
        return cls(
            packed + (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self._length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        words = self._blocks[block_idx] << (64 - prefix_lengths).astype(np.uint64)
        return self._ones_before[block_idx] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._ones_before.astype(np.int64)
        block_ranks = (
            block_ranks
            if bit
            else _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        )
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        word_idx, ranks_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block_idx]
        )
        word_bytes = np.take_along_axis(words, word_idx[:, None], axis=1).view(np.uint8)
        bit_idx, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks_in_word
        )
        return block_idx * _BLOCK_BITS + word_idx * 64 + bit_idx


class WaveletMatrix:
    """An id sequence that supports access, count and locate queries without full decoding."""

    def __init__(self, planes: Sequence[bytes], length: int) -> None:
        self.length = length
        self.planes = [BitPlane(data, length) for data in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Build a matrix from non-negative integers, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits).data)
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = _descend(plane, bits, positions)
        return ids

    def count(self, token: int) -> int:
        """Count the occurrences of ``token``."""
        start, stop = self._run_of(token)
        return stop - start

    def locate(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._run_of(token))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Inverting each sort in bulk is much faster than ``access``."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, unsorted = plane.bits(), np.empty_like(ids)
            unsorted[np.flatnonzero(~bits)] = ids[: plane.n_zeros]
            unsorted[np.flatnonzero(bits)] = ids[plane.n_zeros :] | 1 << shift
            ids = unsorted
        return ids

    def _run_of(self, token: int) -> tuple[int, int]:
        """Return the contiguous ``[start, stop)`` range ``token`` occupies after the last plane."""
        if not 0 <= token < 2 ** len(self.planes):
            return 0, 0
        bounds = np.array([0, self.length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = _descend(plane, token >> shift & 1, bounds)
        return int(bounds[0]), int(bounds[1])


def _descend(
    plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
) -> np.ndarray:
    ranks = plane.rank(positions)
    return np.where(bits, plane.n_zeros + ranks, positions - ranks)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the column containing the rank and the rank within it."""
    is_before = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
