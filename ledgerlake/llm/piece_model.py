"""SentencePiece models on the tokenizers library: encoding, decoding and a parity check.

A ``.model`` file is a protocol buffer. Its pieces, scores, types and normaliser settings are read
here and rebuilt as a tokenizers pipeline: character map and white space rules as the normaliser,
the space marker as the pre-tokenizer, then the unigram scores or the merges of a BPE model, with
bytes for characters that no piece covers.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from ledgerlake.llm.token_store import WordwiseEncoder, text_groups

MARK = "▁"
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a ``.model`` file says about encoding, with the format's own defaults."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                normaliser = dict(_fields(value))
                model.charsmap = normaliser.get(2, b"")
                model.add_dummy_prefix = bool(normaliser.get(3, 1))
                model.remove_extra_whitespaces = bool(normaliser.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be rebuilt")
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make another piece, best score first."""
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        found = []
        for piece, score, kind in self.pieces:
            if kind in (UNKNOWN, CONTROL, BYTE, USER_DEFINED):
                continue
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in ids and right in ids:
                    found.append((-score, ids[left], ids[right], (left, right)))
        return [pair for *_, pair in sorted(found)]

    def words_stand_alone(self) -> bool:
        """Whether no piece goes on over a space, so that words can be encoded one by one."""
        return not any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _, _ in self.pieces)

    def tokenizer(self, whole_texts: bool = True) -> Tokenizer:
        """The model as a tokenizers pipeline. Without ``whole_texts`` it leaves out the rules for the
        ends of a text, to encode words from the middle of one."""
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == BPE:
            vocabulary = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
            core = models.BPE(
                vocabulary, self.merges(), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback
            )
        else:
            core = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        built = Tokenizer(core)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_whitespaces and whole_texts:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex(r"\A | \z"), "")]
        if self.add_dummy_prefix and whole_texts:
            steps.append(normalizers.Replace(Regex(r"\A(?=[\s\S])"), " "))
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.words_stand_alone():
            built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        ends = [decoders.Strip(" ", 1, 0)] if self.add_dummy_prefix else []
        built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *ends])
        return built


class PieceEncoder(WordwiseEncoder):
    """Encodes and decodes with the rebuilt model, and holds every result against sentencepiece.

    The ids are those of the rebuilt model. Each distinct word is compared once, and ``differing`` counts those
    on which sentencepiece disagrees (BPE models can break ties between merges in another order).
    """

    def __init__(self, data: bytes):
        model = PieceModel.parse(data)
        super().__init__(model.tokenizer(), model.tokenizer(whole_texts=False), MARK)
        self._alone = model.words_stand_alone() and model.add_dummy_prefix
        self._reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.differing = 0

    def _is_unusual(self, text: str) -> bool:
        return MARK in text or super()._is_unusual(text)

    def _compare(self, texts: list[str], found: list[np.ndarray]) -> None:
        expected = self._reference.encode(texts, num_threads=1)
        self.differing += sum(a.tolist() != b for a, b in zip(found, expected))

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        found = super()._whole(texts)
        self._compare(texts, found)
        return found

    def _new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, starts = super()._new_words(words)
        self._compare(words, np.split(ids, starts[1:]))
        return ids, starts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return super().encode(texts) if self._alone else self._whole(texts)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self._tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes, threads: int) -> PieceEncoder:
    """The worker process's encoder, kept from task to task with the words it knows."""
    if model not in _encoders:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Piece ids of every text: (doc_id, ids, lossless, differing), one row per input row, repeated ones too.

    ``model`` is the content of a ``.model`` file. ``lossless`` says whether decoding the ids gives
    the text back exactly. The sum of ``differing`` is the number of words and texts on which the sentencepiece
    library disagrees with the rebuilt model; a group's first row carries its share. Null and empty texts have no ids; only an empty one is lossless. Strings
    of control pieces count as ordinary text. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, threads)
        for batch in batches:
            given = batch.column(1).to_pylist()
            for low, high in text_groups([t or "" for t in given]):
                before = encoder.differing
                ids = encoder.encode([t or "" for t in given[low:high]])
                differing = np.zeros(high - low, np.int64)
                differing[0] = encoder.differing - before
                same = [a == b for a, b in zip(given[low:high], encoder.decode(ids))]
                edges = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), lists, pa.array(same), pa.array(differing)],
                    ["doc_id", "ids", "lossless", "differing"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, lossless boolean, differing bigint"
    )


def decode_pieces(encoded: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Texts of piece ids: (doc_id, text) from (doc_id, ids). Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, threads)
        for batch in batches:
            ids = [np.array(x or [], np.int64) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoder.decode(ids), pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")
