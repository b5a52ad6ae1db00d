"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence of integers as bit-planes with rank and select."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from docktide.llm.arrays import lengths_to_offsets

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with the number of set bits before each block. Queries are vectorized."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitPlane":
        n_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls.from_bytes(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0")
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "BitPlane":
        blocks = np.frombuffer(packed, "<u8").reshape(-1, BLOCK_WORDS)
        return cls(blocks, lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)))

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        masks = LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self.ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        positions = BLOCK_BITS * (np.searchsorted(block_ranks, ranks, side="right") - 1)
        step = BLOCK_BITS
        while step := step // 2:
            n_ones = self.rank(positions + step)
            positions += step * (
                (n_ones if bit else positions + step - n_ones) <= ranks
            )
        return positions


@dataclass(frozen=True)
class WaveletMatrix:
    """One plane per bit, most significant first. Each plane's values are stably sorted by the previous plane's bit."""

    length: int
    planes: Sequence[BitPlane]

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(BitPlane.from_bits(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(len(values), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``, using one rank query per plane."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = self._descend(plane, positions, bits)
        return values

    def count(self, value: int) -> int:
        """Count the occurrences of ``value``, using two rank queries per plane."""
        start, end = self._run_of(value)
        return end - start

    def select(self, value: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``value``, using one select query per plane."""
        positions = self._run_of(value)[0] + occurrences
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.length)
            n_zeros = self._zeros(plane)
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[:n_zeros]
            restored[np.flatnonzero(bits)] = values[n_zeros:] | 1 << shift
            values = restored
        return values

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones_before[-1])

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        n_ones = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + n_ones, positions - n_ones)

    def _run_of(self, value: int) -> tuple[int, int]:
        """Return the start and end of the run of ``value`` after the last plane, where equal values are contiguous."""
        if not 0 <= value < 1 << len(self.planes):
            return 0, 0
        bounds = np.array([0, self.length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = self._descend(plane, bounds, value >> shift & 1)
        return int(bounds[0]), int(bounds[1])
