"""Elias-Fano coding: a non-decreasing sequence in about 2 + log2(largest / count) bits a value, with random access."""

from __future__ import annotations

import numpy as np

#: One in so many set bits has its position stored, from where a lookup counts on.
SAMPLE = 512
HEADER = np.dtype([("count", "<i8"), ("least", "<i8"), ("low_bits", "<i8"), ("high_bytes", "<i8")])


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing 64-bit integers.

    The low bits of each value are stored as they are. The high parts are
    stored as steps in unary: value i sets bit ``high + i``.
    """
    values = np.asarray(values, np.int64)
    count, least = len(values), int(values[0]) if len(values) else 0
    rest = (values - least).view(np.uint64)
    low = max(0, (int(rest[-1]) // count).bit_length() - 1) if count else 0
    ones = (rest >> np.uint64(low)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) // 64 * 64 + 64 if count else 0, np.uint8)
    high[ones] = 1
    bits = (rest[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    header = np.array((count, least, low, len(high) // 8), HEADER)
    parts = (header, ones[::SAMPLE].astype("<i8"), np.packbits(high, bitorder="little"), np.packbits(bits.astype(np.uint8), bitorder="little"))
    return b"".join(p.tobytes() for p in parts)


class Sequence:
    """A coded sequence: single values by lookup, or all at once."""

    def __init__(self, data: bytes) -> None:
        self.count, self.least, self.low, size = (int(x) for x in np.frombuffer(data, HEADER, 1)[0])
        at = HEADER.itemsize
        self.samples = np.frombuffer(data, "<i8", -(-self.count // SAMPLE), at)
        at += self.samples.nbytes
        self.high = np.frombuffer(data, "<u8", size // 8, at)
        self.lows = np.frombuffer(data, np.uint8, offset=at + size)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """Value ``i``: find the i-th set bit from the nearest sample on, then add the low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        word, left = start // 64, i % SAMPLE
        bits = int(self.high[word]) >> (start % 64) << (start % 64)
        while (ones := bits.bit_count()) <= left:
            left -= ones
            word += 1
            bits = int(self.high[word])
        for _ in range(left):
            bits &= bits - 1
        one = word * 64 + (bits & -bits).bit_length() - 1
        first = i * self.low
        packed = int.from_bytes(self.lows[first // 8 : (first + self.low + 7) // 8].tobytes(), "little")
        return self.least + ((one - i) << self.low) + (packed >> first % 8 & (1 << self.low) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        bits = np.unpackbits(self.lows, count=self.count * self.low, bitorder="little").reshape(self.count, self.low)
        lows = (bits.astype(np.int64) << np.arange(self.low)).sum(axis=1)
        return self.least + ((ones - np.arange(self.count)) << self.low) + lows
