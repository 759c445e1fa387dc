"""Elias-Fano encoding of sorted integers, with vectorized access and search on the encoded data.

Each value's low bits are stored verbatim. Its high bits are stored in unary: value ``i`` sets bit
``high + i``. This takes about 2 + log2(largest / count) bits per value, plus one more for a rank
directory that holds the number of set bits before each word.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from meterbook.llm.arrays import lengths_to_offsets

# The low bits must fit in a single unaligned 8-byte read.
_MAX_LOW_BITS = 57
_BYTE_BITS_TABLE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Positions of the set bits in each byte value, indexed by 8 * byte + rank.
_SELECT_IN_BYTE_TABLE = np.argsort(1 - _BYTE_BITS_TABLE, axis=1, kind="stable").ravel()
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << np.uint64(7)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence, backed by views of a buffer that may be memory-mapped."""

    count: int
    largest: int
    width: int
    high: np.ndarray
    ones_before: np.ndarray
    low: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-decreasing sequence of fewer than 2**32 integers in [0, 2**63 - 1]."""
        values = np.asarray(values, np.int64)
        count = len(values)
        largest = int(values.max(initial=0))
        if (np.diff(values, prepend=0) < 0).any() or count >= 2**32:
            raise ValueError(
                "the numbers must not be negative, fall, or be 2**32 or more in all"
            )
        width = min(max((largest // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
        high = np.zeros(((largest >> width) + count + 65) // 64 * 64, bool)
        high[(values >> width) + np.arange(count)] = True
        high = np.packbits(high, bitorder="little").view("<u8")
        low = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        low = np.unpackbits(low, axis=1, count=width, bitorder="little")
        parts = (
            np.array([count, largest, width, len(high)], "<i8"),
            high,
            lengths_to_offsets(np.bitwise_count(high))[:-1].astype("<u4"),
            np.packbits(low, bitorder="little"),
        )
        encoded = b"".join(part.tobytes() for part in parts)
        return encoded + bytes(8 + -len(encoded) % 8)

    @classmethod
    def over(cls, buffer: memoryview | bytes) -> "EliasFano":
        """Create a zero-copy view of a buffer produced by ``encode``."""
        count, largest, width, num_words = np.frombuffer(buffer, "<i8", 4).tolist()
        high = np.frombuffer(buffer, "<u8", num_words, 32)
        ones_before = np.frombuffer(buffer, "<u4", num_words, 32 + 8 * num_words)
        low_offset = 32 + 12 * num_words
        low = np.ndarray(
            len(buffer) - low_offset - 7, "<i8", buffer, low_offset, strides=1
        )
        return cls(count, largest, width, high, ones_before, low)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        word = np.searchsorted(self.ones_before, indices.astype(np.uint32), "right") - 1
        bit = 64 * word + _select_in_word(
            self.high[word], indices - self.ones_before[word]
        )
        return (bit - indices) << self.width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Zeros in the unary bit vector delimit the bucket of values that share a target's high bits,
        so the binary search only compares low bits within that bucket.
        """
        buckets = np.minimum(targets, self.largest) >> self.width
        target_low = targets - (buckets << self.width)
        start, end = self._bucket(buckets)
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            middle = (left + right) >> 1
            diff = self._low(middle) - target_low[active]
            is_equal[active[diff == 0]] = True
            start[active] = left = np.where(diff < 0, middle + 1, left)
            end[active] = right = np.where(diff < 0, right, middle)
            active = active[left < right]
        return start, is_equal

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self.low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1

    def _bucket(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's index range, given by the run of ones before its terminating zero."""
        word, bit = self._zero(buckets)
        end = 64 * word + bit - buckets
        # The previous zero is almost always in the same word, as the highest zero below this bit.
        lower_zeros = ~self.high[word] & (
            np.uint64(1) << bit.astype(np.uint64)
        ) - np.uint64(1)
        start = (
            end
            - bit
            + np.frexp((lower_zeros & ~(lower_zeros >> np.uint64(1))).astype(float))[1]
        )
        cross_word = np.flatnonzero((lower_zeros == 0) & (word > 0))
        word, bit = self._zero(np.maximum(buckets[cross_word] - 1, 0))
        start[cross_word] = np.where(
            buckets[cross_word] > 0, 64 * word + bit + 1 - buckets[cross_word], 0
        )
        return start, end

    def _zero(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word = np.searchsorted(self._zeros_before, ranks, "right") - 1
        return word, _select_in_word(~self.high[word], ranks - self._zeros_before[word])

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.high)) - self.ones_before


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word (Vigna, 2008)."""
    ranks = ranks.astype(np.uint64)
    # Byte k of the product is the cumulative popcount of bytes 0 to k.
    prefix_sums = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    byte_index = np.bitwise_count(
        (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_sums & _BYTE_MSB_MASK
    )
    shift = byte_index.astype(np.uint64) << 3
    table_index = (words >> shift & 0xFF) << 3 | ranks - (
        prefix_sums << 8 >> shift & 0xFF
    )
    return shift.view(np.int64) + _SELECT_IN_BYTE_TABLE[table_index.view(np.int64)]
