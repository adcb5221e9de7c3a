"""Byte-level BPE encoding by forced boundaries, and decoding.

Merging only ever builds tokens of the vocabulary. So where two neighbouring bytes occur side by side
inside no token, every encoding has a boundary between them. A text is cut at such places, the fragments
are encoded on their own, each distinct one once, and their ids are put in a row. In ordinary prose
almost every space that follows a word is such a place.

The tokenizer also splits texts by a pattern before it merges. Two rules keep the cuts clear of it: none
follows white space, since the pattern looks at what comes after a run of it, and none precedes an
apostrophe, which can open a contraction.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Bytes of text encoded at a time; a longer text makes a group of its own.
GROUP_BYTES = 1 << 21
# Distinct fragments whose ids a worker process remembers.
REMEMBERED_FRAGMENTS = 400_000

# White space outside ASCII, as UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible
    in Latin-1, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = at = len(self)
        return at


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, in a row."""
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], lengths)]


class PairEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer, given as the text of its JSON file.

    Strings of special tokens in a text become those tokens, as the tokenizers library has it by default.
    """

    def __init__(self, tokenizer: str):
        settings = json.loads(tokenizer)
        steps = settings["pre_tokenizer"] or {}
        if settings["model"]["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normaliser or added space can be cut into fragments")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
            raise ValueError("special tokens that depend on the text around them are not supported")
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self._special = {content.encode(): i for content, i in special.items()}
        found = "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))
        self._find_special = re.compile(f"({found})".encode()) if special else None

        letters = _byte_letters()
        tokens = [b""] * (max(chain(settings["model"]["vocab"].values(), special.values())) + 1)
        for token, i in settings["model"]["vocab"].items():
            if token not in special:
                tokens[i] = bytes(letters[c] for c in token)
        self._joined = np.zeros((256, 256), bool)
        for pair in set(chain.from_iterable(map(pairwise, tokens))):
            self._joined[pair] = True
        for content, i in special.items():
            tokens[i] = content.encode()
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._known = _Numbers(), 0
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def cuts(self, text: bytes) -> np.ndarray:
        """Offsets at which every encoding of ``text`` has a boundary and its two sides can be encoded alone."""
        raw = np.frombuffer(text, np.uint8)
        before, after = raw[:-1], raw[1:]
        spaces = (before == 0x20) | ((before >= 0x09) & (before <= 0x0D))
        inside_character = (after & 0xC0) == 0x80
        at = np.flatnonzero(~(self._joined[before, after] | spaces | inside_character | (after == 0x27))) + 1
        wide = np.flatnonzero(raw[at - 1] >= 0x80)
        if len(wide):
            code = lambda b: int.from_bytes(b, "big")
            last = [np.where(at[wide] > k, raw[np.maximum(at[wide] - 1 - k, 0)], 0).astype(np.int64) for k in range(3)]
            two, three = last[1] << 8 | last[0], last[2] << 16 | last[1] << 8 | last[0]
            space = np.isin(two, [code(s) for s in _WIDE_SPACES if len(s) == 2])
            space |= np.isin(three, [code(s) for s in _WIDE_SPACES if len(s) == 3])
            at = np.delete(at, wide[space])
        return at

    def _learn(self) -> None:
        """Encode the fragments that were numbered since the last call."""
        new = [f.decode() for f in islice(self._numbers, self._known, None)]
        if new:
            found = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(ids) for ids in found])])
            self._known = len(self._numbers)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of every text, given as UTF-8, without added tokens."""
        if len(self._numbers) > REMEMBERED_FRAGMENTS:
            self._forget()
        number = self._numbers.__getitem__
        places, counts = [], []
        for text in texts:
            # Special tokens stand alone; with them, every second part is one.
            parts = self._find_special.split(text) if self._find_special else [text]
            before = len(places)
            for part in parts:
                if part in self._special:
                    places.append(number(part))
                elif part:
                    edges = [0, *self.cuts(part).tolist(), len(part)]
                    places.extend([number(part[a:b]) for a, b in pairwise(edges)])
            counts.append(len(places) - before)
        self._learn()
        at = np.array(places, np.int64)
        lengths = self._ends[at + 1] - self._ends[at]
        ids = _gather(self._ids, self._ends[at], lengths)
        edges = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])]
        return [ids[a:b] for a, b in pairwise(edges.tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included. Bytes that aren't UTF-8 become U+FFFD."""
        return _gather(self._bytes, self._starts[ids], self._sizes[ids]).tobytes().decode("utf-8", "replace")


_encoders: dict[str, PairEncoder] = {}


def _encoder(tokenizer: str) -> PairEncoder:
    """The worker process's encoder, kept from task to task with the fragments it knows."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = PairEncoder(tokenizer)
    return _encoders[tokenizer]


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about GROUP_BYTES bytes each."""
    start = total = 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= GROUP_BYTES or i == len(sizes):
            yield start, i
            start, total = i, 0


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text: (doc_id, ids), one row per input row, repeated and null ids included.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts have none. Other columns
    are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for low, high in _groups([len(t) for t in texts]):
                ids = [x.astype("<u4").tobytes() for x in encoder.encode(texts[low:high])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.encode(F.col("text").cast("string"), "utf-8")).mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of token ids: (doc_id, ids, text) from (doc_id, ids). Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            ids = [x or b"" for x in batch.column(1).to_pylist()]
            for low, high in _groups([len(x) for x in ids]):
                texts = [encoder.decode(np.frombuffer(x, "<u4")) for x in ids[low:high]]
                own = [c.slice(low, high - low) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")
