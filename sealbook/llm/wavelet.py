"""The wavelet matrix that holds one shard of token ids (Claude, Navarro and Ordóñez, 2015).

Plane 0 stores the most significant bit of every id. The ids are then stably partitioned by that
bit, zeros first, and the next plane stores their next bit. Rank (counting ones before a position)
maps a position down through the planes, and select (finding the n-th one or zero) maps it back up.
Accessing, counting or locating a token thus takes one step per plane, without decoding the shard.
"""

from __future__ import annotations

import numpy as np

from sealbook.llm.arrays import offsets

_WORD_BITS = 64
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = _WORD_BITS * _WORDS_PER_BLOCK


class BitPlane:
    """A bit vector with rank and select, indexed by cumulative popcounts of 512-bit blocks."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _WORDS_PER_BLOCK)
        self._ones_before = offsets(np.bitwise_count(self._blocks).sum(axis=1))
        self.zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        padded_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(padded_bytes, b"\0"), len(bits))

    def bits(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = (
            bit_offset[:, None] - np.arange(0, _BLOCK_BITS, _WORD_BITS)
        ).clip(0, _WORD_BITS)
        words = self._blocks[block] << (_WORD_BITS - prefix_bits).astype(np.uint64)
        return self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(
            self._blocks[unique_blocks].view(np.uint8), bitorder="little"
        )
        match_idx = (
            offsets(np.diff(block_ranks)[unique_blocks])[inverse]
            + ranks
            - block_ranks[block]
        )
        return (
            block * _BLOCK_BITS + np.flatnonzero(bits == bit)[match_idx] % _BLOCK_BITS
        )

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, for ids that have ``bit`` in this plane."""
        ones = self.rank(positions)
        return np.where(bit, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ids of ``len(planes)`` bits each."""

    def __init__(self, planes: list[BitPlane]) -> None:
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray, bit_width: int) -> WaveletMatrix:
        planes = []
        for shift in reversed(range(bit_width)):
            ids = ids.astype(_dtype_for_bits(shift + 1), copy=False)
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Return all ids in their original order."""
        ids = self.planes[-1].bits().astype(np.uint8)
        for shift, plane in enumerate(reversed(self.planes[:-1]), start=1):
            bits = plane.bits()
            low_bits = ids.astype(_dtype_for_bits(shift + 1), copy=False)
            ids = np.empty_like(low_bits)
            ids[np.flatnonzero(~bits)] = low_bits[: plane.zeros]
            ids[np.flatnonzero(bits)] = low_bits[plane.zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bit = plane.get(positions)
            ids = ids * 2 + bit
            positions = plane.descend(bit, positions)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        run_start, run_stop = self._run_of(
            token, start, self.length if stop is None else stop
        )
        return int(run_stop - run_start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._run_of(token, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run_of(self, token: int, start: int, stop: int) -> np.ndarray:
        """Return the token's run bounds after the last plane, where equal ids are contiguous."""
        bounds = np.array(
            [start, stop if 0 <= token < 1 << len(self.planes) else start]
        )
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(token >> shift & 1, bounds)
        return bounds


def _dtype_for_bits(bit_width: int) -> np.dtype:
    return np.min_scalar_type((1 << bit_width) - 1)
