"""Elias-Fano encoding of non-decreasing integers, with vectorized queries directly on the encoded data.

Each value's low bits are stored verbatim and its high bits in unary, which takes about 2 + log2(max / count) bits
per value (Vigna, "Quasi-Succinct Indices", 2013).
"""

import numpy as np

from martwright.llm.words import sizes_to_offsets

_HEADER_WORDS = 3

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, sorted array of integers from 0 to 2**56 as bytes readable by `EliasFano`."""
    count = len(values)
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0)
    set_positions = (values >> low_bits) + np.arange(1, count + 1)
    highs = np.zeros(((set_positions[-1] + 2) // 64 + 1) * 64, bool)
    highs[set_positions] = True
    lows = np.unpackbits(
        values.astype("<i8").view(np.uint8).reshape(count, 8),
        1,
        low_bits,
        bitorder="little",
    )
    header = np.array([count, low_bits, len(highs) // 64], "<i8").view(np.uint8)
    packed = [np.packbits(bits, bitorder="little") for bits in (highs, lows)]
    return np.concatenate([header, *packed, np.zeros(8, np.uint8)])


class EliasFano:
    """A zero-copy view of encoded bytes. The only extra storage is a per-word rank index over the high bits."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._low_bits, high_words = (
            encoded[: 8 * _HEADER_WORDS].view("<i8").tolist()
        )
        highs, lows = np.split(encoded[8 * _HEADER_WORDS :], [8 * high_words])
        self._highs = highs.view("<u8")
        self._low_octets = np.ndarray(len(lows) - 7, "<i8", lows, strides=(1,))
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(high_words + 1) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, True) - positions - 1
        ) << self._low_bits | self._lows(positions)

    def decode(self) -> np.ndarray:
        positions = np.arange(self._count)
        set_positions = np.flatnonzero(
            np.unpackbits(self._highs.view(np.uint8), bitorder="little")
        )
        return (set_positions - positions - 1) << self._low_bits | self._lows(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value, and whether it is an exact match.

        Two select queries locate the bucket with the value's high bits, followed by a binary search on the low bits.
        """
        buckets = np.minimum(values >> self._low_bits, self._zeros_before[-1] - 2)
        lower = self._select(buckets, False) - buckets
        ends = self._select(buckets + 1, False) - buckets - 1
        target_lows = values & ((1 << self._low_bits) - 1)
        upper = ends.copy()
        active = np.flatnonzero(lower < upper)
        while len(active):
            low, high = lower[active], upper[active]
            middle = (low + high) >> 1
            is_below = self._lows(middle) < target_lows[active]
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            lower[active], upper[active] = low, high
            active = active[low < high]
        return lower, (lower < ends) & (self._lows(lower) == target_lows)

    def _lows(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (self._low_octets[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, is_set: bool) -> np.ndarray:
        """Return the position of the set bit (select1) or clear bit (select0) with each zero-based rank."""
        rank_index = self._ones_before if is_set else self._zeros_before
        word_index = np.searchsorted(rank_index, ranks, "right") - 1
        word = self._highs[word_index] if is_set else ~self._highs[word_index]
        remaining = (ranks - rank_index[word_index]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for dtype in (np.uint32, np.uint16, np.uint8):
            popcount = np.bitwise_count(word.astype(dtype))
            in_upper_half = (remaining >= popcount).view(np.uint8)
            shift = in_upper_half * np.uint8(8 * np.dtype(dtype).itemsize)
            word = (word >> shift).astype(dtype)
            remaining = remaining - popcount * in_upper_half
            offset = offset + shift
        return 64 * word_index + offset + _SET_BIT_POSITIONS[word, remaining]
