"""Secrets in texts: known credential patterns, and candidate strings that look random.

A candidate is a run of characters that keys and tokens are written in. A window slides over
it one character at a time; the character counts inside the window are updated by the one that
enters and the one that leaves, which keeps the window's Shannon entropy current without
recounting. Every character class has its own threshold, because sixteen hex digits can't
reach the entropy of sixty-four base-64 characters. Windows above the threshold are joined
into one span, unless an allow-list entry explains the string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.spans import SPANS_TYPE
from ledgerlake.llm.words import utf8

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
MIN_ACCESS_KEY = 20
# Runs of under 24 digits never count, so the pattern only stops at long ones.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

KINDS = ("assign", "access", "hex")
ENTROPY = "entropy"


@dataclass(frozen=True)
class CharacterClass:
    """Strings that ``pattern`` matches whole are random from ``bits`` of entropy a character on."""

    pattern: str
    bits: float


@dataclass(frozen=True)
class EntropyRule:
    """Settings of the entropy scan. The first class that fits a candidate counts.

    With a window of 20 characters the entropy is at most 4.32 bits. Random hex digits reach
    about 3.4, random capitals and digits 3.9 and random base-64 characters 4.1.
    """

    window: int = 20
    classes: tuple[CharacterClass, ...] = (
        CharacterClass(r"[0-9]+", 99.0),
        CharacterClass(r"[0-9a-f]+|[0-9A-F]+", 3.0),
        CharacterClass(r"[0-9a-z]+|[0-9A-Z]+", 3.5),
        CharacterClass(r"[0-9A-Za-z+/_=-]+", 3.7),
    )
    # Strings that are public by nature: UUIDs, paths and identifiers made of plain words,
    # alphabets written out, and documentation placeholders.
    allowed: tuple[str, ...] = (
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
        r"[/_=+-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([/_=+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[/_=+-]*",
        r"(?i).*(abcdefghij|0123456789|qwertyuiop|example|placeholder|changeme).*",
    )


_CANDIDATE_BYTES = np.array([chr(b).isalnum() and b < 128 or chr(b) in "+/_=-" for b in range(256)])
_DIGIT_BYTES = np.array([0x30 <= b <= 0x39 for b in range(256)])


def random_parts(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Joined windows of ``text`` whose entropy is at least ``bits``, as (start, end)."""
    term = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, entering in enumerate(text):
        c = counts.get(entering, 0)
        if i >= window:
            leaving = text[i - window]
            left = counts[leaving]
            total += term[left - 1] - term[left]
            counts[leaving] = left - 1
            c = counts.get(entering, 0)
        total += term[c + 1] - term[c]
        counts[entering] = c + 1
        if i >= window - 1 and log2(window) - total / window >= bits - 1e-9:
            start = i + 1 - window
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def known_patterns(text: str) -> list[tuple[int, int, str]]:
    """Spans of the credential patterns, leftmost first and without overlap within a kind."""
    found = [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    return found + [(*m.span(), "hex") for m in LONG_HEX.finditer(text)]


def _candidates(texts: pa.Array, shortest: int) -> dict[int, list[tuple[int, int]]]:
    """By text: byte offsets of the candidate runs that are long enough and hold a digit."""
    raw, offsets = utf8(texts)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _CANDIDATE_BYTES[raw]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    long = ends - starts >= shortest
    found: dict[int, list[tuple[int, int]]] = {}
    for start, end in zip(starts[long].tolist(), ends[long].tolist()):
        first = int(np.searchsorted(offsets, start, "right")) - 1
        while start < end:  # a run may go on over the edge between two texts
            stop = min(end, int(offsets[first + 1]))
            if stop - start >= shortest and _DIGIT_BYTES[raw[start:stop]].any():
                found.setdefault(first, []).append((start - int(offsets[first]), stop - int(offsets[first])))
            start, first = stop, first + 1
    return found


def _scan(batches: Iterator[pa.RecordBatch], rule: EntropyRule) -> Iterator[pa.RecordBatch]:
    classes = [(re.compile(c.pattern), c.bits) for c in rule.classes]
    allowed = [re.compile(p) for p in rule.allowed]
    order = {k: i for i, k in enumerate((*KINDS, ENTROPY))}
    for batch in batches:
        texts = batch.column(1)
        candidates = _candidates(texts, rule.window)
        rows = []
        for i, text in enumerate(texts.to_pylist()):
            text = text or ""
            found = known_patterns(text)
            if i in candidates:
                data = text.encode()
                for low, high in candidates[i]:
                    string = data[low:high].decode()
                    if any(p.fullmatch(string) for p in allowed):
                        continue
                    bits = next(b for p, b in classes if p.fullmatch(string))
                    shift = low if text.isascii() else len(data[:low].decode())
                    for start, end in random_parts(string, rule.window, bits):
                        start, end = start + shift, end + shift
                        if not any(s <= start and end <= e for s, e, _ in found):
                            found.append((start, end, ENTROPY))
            found.sort(key=lambda s: (s[0], order[s[2]]))
            rows.append([{"kind": k, "start": s, "end": e} for s, e, k in found])
        spans = pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, rule: EntropyRule = EntropyRule()) -> DataFrame:
    """Spans of likely secrets in every text: (doc_id, spans), one row per input row.

    ``spans`` is sorted by start and then kind: ``assign``, ``access`` and ``hex`` for the known
    patterns, ``entropy`` for random-looking strings outside of them. A null or empty text has
    no spans. Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(
        lambda batches: _scan(batches, rule), f"doc_id {ids}, spans {SPANS_TYPE}"
    )
