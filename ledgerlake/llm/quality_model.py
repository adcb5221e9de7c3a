"""Quality of texts: logistic regression on hashed word n-grams, trained with FTRL updates.

Tokens are runs of letters and digits and runs of other characters, so that marks attached to words
are features of their own. A token that repeats the word before it, and a word in capitals, also
count as such whatever the word is. Runs of one and two tokens are hashed into a fixed number of
slots, and a text's score is the dot product of its sparse slot counts with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import ftrl
from ledgerlake.llm.words import U64, WordRule, constants, hash_words, mix64, utf8

SLOT_BITS = 18
# Labelled texts that the weights are fitted on, for each label.
TEXTS_PER_LABEL = 3000

_WORDS = WordRule(tuple(b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)))
_MARKS = WordRule(tuple(0 if b >= 0x80 or chr(b).isalnum() or b == 0x20 or 9 <= b <= 13 else max(1, b) for b in range(256)))
_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the slots for label 1 against 0, and the score of a text without tokens."""

    weights: np.ndarray
    bias: float


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features of all texts, and the offsets between texts."""
    words, marks = hash_words(texts, _WORDS), hash_words(texts, _MARKS)
    raw, offsets = utf8(texts)
    capitals = np.concatenate([[0], np.cumsum(_CAPITAL[raw])])
    loud = (capitals[words.ends] - capitals[words.starts] > 1).astype(U64)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][np.diff(words.first) > 0]] = False
    shape = mix64(loud + U64(2) * same.astype(U64) + U64(10))
    starts = np.concatenate([words.starts, marks.starts])
    order = np.argsort(starts, kind="stable")
    tokens = np.concatenate([words.hashes, marks.hashes])[order]
    first = np.searchsorted(starts[order], offsets)
    pairs = np.zeros(len(tokens), U64)
    a, b = constants(2, 23)
    pairs[1:] = mix64(tokens[:-1] * a + tokens[1:] * b)
    pairs[first[:-1][np.diff(first) > 0]] = U64(1)
    # Every text's tokens, pairs and word shapes, brought together by its number.
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    shape_owner = np.repeat(np.arange(len(first) - 1), np.diff(words.first))
    every = np.concatenate([tokens, pairs, shape])
    text = np.concatenate([owner, owner, shape_owner])
    slots = (every >> U64(64 - SLOT_BITS)).astype(np.int64)
    return slots, text


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL,
    settings: ftrl.Settings = ftrl.Settings(alpha=10.0, l1=1e-3, l2=1e-5),
) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) and their ``labels`` (doc_id, label), label being 0 or 1.

    The ids of about ``per_label`` texts of each label are chosen by their hash, and only those texts are
    gathered. Rows with another label or without a text row are left out. Without labelled rows every text scores
    one half.
    """
    labelled = labels.select("doc_id", "label").filter("label in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return QualityModel(np.zeros(1 << SLOT_BITS, np.float32), 0.0)
    chance = F.create_map(*(F.lit(x) for label, c in counts.items() for x in (label, min(1.0, per_label / c))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # A few thousand ids, whatever the number of labels.
    chosen = labelled.filter(draw < chance[F.col("label")])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, text = _slots(batch.column(0))
            key, n = np.unique(text * (1 << SLOT_BITS) + slots, return_counts=True)
            edges = np.searchsorted(key >> SLOT_BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = lambda v: pa.ListArray.from_arrays(pa.array(edges), pa.array(v.astype(np.int32)))
            columns = [batch.column(1), lists(key & (1 << SLOT_BITS) - 1), lists(n)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "slots", "n"])

    rows = sample.select(F.col("text").cast("string"), F.col("label").cast("int")).mapInArrow(
        read, "label int, slots array<int>, n array<int>"
    ).toArrow()
    features = [(s.values.to_numpy(), n.values.to_numpy()) for column in [zip(rows.column("slots"), rows.column("n"))] for s, n in column]
    features = [(at, n / n.sum() if len(n) else n.astype(float)) for at, n in features]
    labels = rows.column("label").to_numpy()
    weights = ftrl.train(features, labels, 2, 1 << SLOT_BITS, settings)
    # The sample holds the labels in other shares than the corpus; this puts the odds right again.
    shares = [counts.get(k, 0) / max(1, (labels == k).sum()) for k in (0, 1)]
    bias = float(np.log(shares[1] / shares[0])) if min(shares) > 0 else 0.0
    return QualityModel((weights[:, 1] - weights[:, 0]).astype(np.float32), bias)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``docs``: (doc_id, probability) of label 1. Texts without tokens get the
    odds of the labels alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = []
            for start in range(0, batch.num_rows, 500):
                part = batch.column(1).slice(start, 500)
                slots, text = _slots(part)
                total = np.bincount(text, model.weights[slots], len(part)) / np.maximum(np.bincount(text, minlength=len(part)), 1)
                chances.append(1 / (1 + np.exp(-total - model.bias)))
            values = np.concatenate(chances) if chances else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "probability"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(read, f"doc_id {ids}, probability double")
