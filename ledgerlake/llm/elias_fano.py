"""Elias-Fano coding of sorted integers: near-minimal space, with direct access to each value.

Of n values up to u, the lowest log2(u / n) bits of each are stored as they are. The rest is
written in unary as one bit array, in which value i sets the bit (high part + i). Together that
takes about 2 + log2(u / n) bits a value. Finding the i-th set bit gives value i back.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QQB")
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class EliasFano:
    """Sorted unsigned integers in compressed form. ``select`` reads one, ``values`` all."""

    def __init__(self, n: int, universe: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.universe, self.low_bits, self._low, self._high = n, universe, low_bits, low, high
        # Set bits before each byte of the unary part: the directory that select searches.
        self._before: np.ndarray | None = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if len(values) == 0:
            return cls(0, 0, 0, b"", b"")
        if values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("values must be sorted and not negative")
        n, universe = len(values), int(values[-1])
        low_bits = max(0, (universe // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((universe >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, universe, low_bits, pack(bits), pack(high))

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.n, self.universe, self.low_bits) + self._low + self._high

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, universe, low_bits = _HEADER.unpack_from(data)
        middle = _HEADER.size + (n * low_bits + 7) // 8
        return cls(n, universe, low_bits, data[_HEADER.size : middle], data[middle:])

    def select(self, i: int) -> int:
        """Value ``i``, without decoding the others."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        high = np.frombuffer(self._high, np.uint8)
        if self._before is None:
            self._before = np.concatenate([[0], np.cumsum(_ONES[high], dtype=np.int64)])
        byte = int(np.searchsorted(self._before, i, "right")) - 1
        bits = np.flatnonzero(np.unpackbits(high[byte : byte + 1], bitorder="little"))
        position = 8 * byte + int(bits[i - self._before[byte]])
        start = i * self.low_bits
        window = int.from_bytes(self._low[start // 8 : (start + self.low_bits + 7) // 8], "little")
        return (position - i) << self.low_bits | window >> start % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        if not self.n:
            return np.zeros(0, np.int64)
        unpack = lambda x: np.unpackbits(np.frombuffer(x, np.uint8), bitorder="little")
        high = np.flatnonzero(unpack(self._high))[: self.n] - np.arange(self.n)
        bits = unpack(self._low)[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return high << self.low_bits | bits.astype(np.int64) @ (1 << np.arange(self.low_bits))
