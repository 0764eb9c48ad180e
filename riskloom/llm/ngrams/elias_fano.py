"""Elias-Fano encoding of a monotone sequence, with vectorised search over the encoded data.

Each value's low bits are stored verbatim. Its high bits are stored in unary: every bucket of
equal high bits is a zero followed by a one per value. This takes about ``2 + log2(mean gap)``
bits per value.
"""

from functools import cached_property

import numpy as np

from riskloom.llm.common.arrays import sliding_8byte_view

_HEADER_BYTES = 24
_MAX_LOW_BITS = 56
# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
    highs = np.zeros(count + (max_value >> low_bits) + 2, bool)
    highs[(values >> low_bits) + np.arange(1, count + 1)] = True
    header = np.array([count, max_value, low_bits], "<i8").tobytes()
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (lows, highs))
    # The padding lets the last value's low bits be read as a full 64-bit word.
    return header + bytes(8).join(packed)


class EliasFano:
    """A view of an encoded sequence. The buffer is never copied or fully decoded."""

    def __init__(self, buffer: np.ndarray) -> None:
        self._count, self._last, self._low_bits = (
            buffer[:_HEADER_BYTES].view("<i8").tolist()
        )
        split = _HEADER_BYTES + -(-self._count * self._low_bits // 8) + 8
        self._lows = sliding_8byte_view(buffer[_HEADER_BYTES:split], "<i8")
        self._ones = _BitSelectIndex(buffer[split:], 1)
        self._zeros = _BitSelectIndex(buffer[split:], 0)

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._ones.select(indexes) - indexes - 1 << self._low_bits | self._low(
            indexes
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and an exact-match mask."""
        buckets, lows = np.divmod(np.minimum(targets, self._last), 1 << self._low_bits)
        starts = self._zeros.select(buckets) - buckets
        ends = self._zeros.select(buckets + 1) - buckets - 1
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            midpoints = starts[active] + ends[active] >> 1
            difference = self._low(midpoints) - lows[active]
            below = difference < 0
            is_match[active[difference == 0]] = True
            starts[active[below]] = midpoints[below] + 1
            ends[active[~below]] = midpoints[~below]
            active = active[starts[active] < ends[active]]
        out_of_range = targets > self._last
        return np.where(out_of_range, self._count, starts), is_match & ~out_of_range

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._low_bits
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )


class _BitSelectIndex:
    """A select index that locates the n-th 1 or 0 bit using cumulative per-byte popcounts."""

    def __init__(self, bits: np.ndarray, value: int) -> None:
        self._bits = bits
        self._flip = np.uint8(0 if value else 255)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_offsets = np.searchsorted(self._before, ranks, "right") - 1
        byte_values = (self._bits[byte_offsets] ^ self._flip).astype(np.int64)
        return (
            8 * byte_offsets
            + _SET_BITS[8 * byte_values + ranks - self._before[byte_offsets]]
        )

    @cached_property
    def _before(self) -> np.ndarray:
        counts = np.bitwise_count(self._bits ^ self._flip)
        return np.cumsum(counts, dtype=np.int64) - counts
