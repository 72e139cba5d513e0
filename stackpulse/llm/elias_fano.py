"""Elias-Fano coding of a non-decreasing integer sequence, with select.

Each value is split into ``low_bits`` low bits, stored as they are, and a high part,
stored in unary: the *i*-th value sets bit ``high + i`` of a bit vector. That takes about
``2 + log2(universe / n)`` bits a value. The *i*-th value is read back by finding the
*i*-th set bit; the place of every ``SAMPLE``-th one is kept, so a lookup scans a few words.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QQB7x")


@dataclass
class EliasFano:
    n: int
    low_bits: int
    low: np.ndarray  # packed bytes
    high: np.ndarray  # packed bytes, little bit order
    samples: np.ndarray  # byte in which each SAMPLE-th set bit stands, and set bits before it

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        byte = ones[::SAMPLE] // 8
        before = np.searchsorted(ones, byte * 8)
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), np.stack([byte, before], 1).astype("<u4"))

    def __getitem__(self, i: int) -> int:
        """The i-th value, by select on the high bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte, seen = map(int, self.samples[i // SAMPLE])
        while seen + (count := int(self.high[byte]).bit_count()) <= i:
            seen, byte = seen + count, byte + 1
        place = [b for b in range(8) if self.high[byte] >> b & 1][i - seen]
        at = i * self.low_bits
        part = self.low[at // 8 : (at + self.low_bits + 7) // 8].tobytes()
        low = int.from_bytes(part, "little") >> at % 8 & (1 << self.low_bits) - 1
        return (byte * 8 + place - i << self.low_bits) | low

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (ones - np.arange(self.n)).astype(np.int64) << self.low_bits
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return high + bits @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.n, len(self.high), self.low_bits) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, high, low_bits = _HEAD.unpack_from(data)
        low = (n * low_bits + 7) // 8
        at = _HEAD.size
        return cls(
            n,
            low_bits,
            np.frombuffer(data, np.uint8, low, at),
            np.frombuffer(data, np.uint8, high, at + low),
            np.frombuffer(data, "<u4", 2 * -(-n // SAMPLE), at + low + high).reshape(-1, 2),
        )
