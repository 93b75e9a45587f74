"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): integers as searchable bit-planes."""

import numpy as np

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)


class BitPlane:
    """Bit vector supporting rank and select, with one cumulative count per 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed = packed
        self._length = length
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_STARTS))
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = length - int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack booleans into full blocks, padded so that rank is defined at ``len(bits)``."""
        packed = np.packbits(bits, bitorder="little")
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(np.pad(packed, (0, n_bytes - len(packed))), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack the bits into a boolean array."""
        return np.unpackbits(self.packed, count=self._length, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        shifts = 64 - np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64).astype(
            np.uint64
        )
        ones_in_block = np.bitwise_count(self._blocks[block] << shifts).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        block_starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, side="right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """An integer sequence stored as one plane per bit, most significant bit first.

    Between planes, the values are stably partitioned by the bit in the previous plane: zeros
    first, then ones.
    """

    def __init__(self, planes: list[BitPlane], length: int):
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = (values & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            reordered = np.empty_like(values)
            reordered[np.flatnonzero(~bits)] = values[: plane.zeros]
            reordered[np.flatnonzero(bits)] = values[plane.zeros :] | (1 << shift)
            values = reordered
        return values

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position, using one rank query per plane for each."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return values

    def count(self, value: int) -> int:
        """Count the occurrences of a value."""
        return len(self._range_below(value))

    def find(self, value: int) -> np.ndarray:
        """Return a value's positions in ascending order, using one select per plane for each."""
        leaf_range = self._range_below(value)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = (value >> shift) & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _range_below(self, value: int) -> range:
        """Return the contiguous range a value occupies after the last plane's permutation."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = (value >> shift) & 1
            bounds = plane.rank(bit, bounds) + bit * plane.zeros
        return range(*bounds.tolist())
