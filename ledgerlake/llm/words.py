"""Words of text columns as 64-bit hashes, computed with numpy on Arrow's UTF-8 buffers.

Tasks that compare, count or index words work on these hashes instead of Python strings.
A word is a maximal run of the bytes a ``WordRule`` keeps; since every byte of a non-ASCII
character is 0x80 or higher, byte rules that treat all of those alike are rules on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64

# Bytes hashed at a time; a block ends between words, so only a longer word exceeds it.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers that depend only on ``seed``."""
    return mix64(np.arange(1, n + 1, dtype=U64) * U64(0xD1342543DE82EF95) + U64(seed)) | U64(1)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the value each one is hashed as (0: not in a word)."""

    codes: tuple[int, ...]

    def table(self) -> np.ndarray:
        return np.array(self.codes, dtype=np.uint8)


def _lower(byte: int) -> int:
    return byte + 32 if 0x41 <= byte <= 0x5A else byte


# Runs without ASCII white space; the letters A-Z count as lower case. The NUL byte shares
# the code of 0x01.
SPACED_WORDS = WordRule(tuple(0 if b == 0x20 or 0x09 <= b <= 0x0D else max(1, _lower(b)) for b in range(256)))

# Runs of ASCII digits and letters and of every non-ASCII character, A-Z as lower case.
ALPHANUMERIC_WORDS = WordRule(
    tuple(_lower(b) if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256))
)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 offsets between them. A null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def text_ranges(texts: pa.Array, size: int = 1 << 23) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` bytes each; a longer text has one of its own."""
    offsets, start = utf8(texts)[1], 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


@dataclass
class Words:
    """Words of a batch of texts, in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    size = max(BLOCK_BYTES * 2, 1 << int(n).bit_length())
    if size not in _powers:
        up, down = np.full(size, _BASE, U64), np.full(size, pow(_BASE, -1, 1 << 64), U64)
        up[0] = down[0] = 1
        if size > BLOCK_BYTES * 2:
            return np.cumprod(up), np.cumprod(down)
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


def hash_words(texts: pa.Array, rule: WordRule) -> Words:
    """Split every text into words by ``rule`` and hash each word to 64 bits.

    Equal words always have equal hashes. Different words share one with a chance of about
    2**-55 a pair.
    """
    raw, offsets = utf8(texts)
    codes = rule.table()[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = codes != 0
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1

    values = constants(256, 7)
    hashes = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        low, high = starts[at], ends[to - 1]
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, U64)
        np.cumsum(values[codes[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return Words(mix64(hashes), starts, ends, np.searchsorted(starts, offsets))


def hash_word_list(words: list[str], rule: WordRule) -> np.ndarray:
    """Hashes of single words, as ``hash_words`` gives them inside a text."""
    found = hash_words(pa.array(words, pa.string()), rule)
    if len(found.hashes) != len(words):
        raise ValueError("each entry must be exactly one word")
    return found.hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets between texts.

    A text with fewer words, but not none, has its whole word sequence as its only shingle.
    """
    counts = np.diff(words.first)
    weights = constants(size, 11)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(n)])
    # The word that each shingle starts with.
    begin = np.arange(offsets[-1]) + np.repeat(words.first[:-1] - offsets[:-1], n)
    padded = np.concatenate([words.hashes, np.zeros(size, U64)])
    total = np.zeros(len(begin), U64)
    for k in range(size):
        total += padded[begin + k] * weights[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        total[offsets[i]] = (own * weights[: len(own)]).sum(dtype=U64) + U64(size - len(own))
    return mix64(total), offsets
