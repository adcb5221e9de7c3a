"""Language of texts: multinomial logistic regression on TF-IDF weighted character n-grams.

N-grams of one to three characters, A-Z in lower case, are hashed into a fixed number of
slots. Document frequencies are counted over all training texts. The weights are fitted on a
bounded sample of them with FTRL and elastic-net penalties, which leave most weights at zero, and
a temperature fitted on a held-back part of the sample turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import ftrl
from ledgerlake.llm.words import utf8

SLOT_BITS = 15
ORDERS = (1, 2, 3)
# Labelled texts that the weights are fitted on, for each language.
TEXTS_PER_LANGUAGE = 1000
UNDETERMINED = "und"
# Texts are turned into n-grams in groups of about this many bytes.
GROUP_BYTES = 1 << 20

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in the order of the weight columns; ``weights`` include the IDF factors."""

    languages: tuple[str, ...]
    weights: np.ndarray
    temperature: float


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + GROUP_BYTES, "right")) - 1)
        yield start, end
        start = end


def _characters(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character of UTF-8 text, made of its bytes, and how many characters start before each byte."""
    first = raw & 0xC0 != 0x80
    at = np.flatnonzero(first)
    codes, whole = _LOWER[raw[at]], np.ones(len(at), bool)
    padded = np.concatenate([raw, np.zeros(3, np.uint8)])
    for k in (1, 2, 3):
        byte = padded[at + k]
        whole &= byte & 0xC0 == 0x80
        if not whole.any():
            break
        codes = np.where(whole, codes << np.uint32(8) | byte, codes)
    return codes, np.concatenate([[0], np.cumsum(first)])


def _slots(codes: np.ndarray, order: int) -> np.ndarray:
    """Slot of the n-gram that starts at every character; the last ``order - 1`` have none."""
    key = codes[: len(codes) - order + 1] + np.uint32(order)
    for k in range(1, order):
        key = key * np.uint32(0x01000193) + codes[k : len(codes) - order + 1 + k]
    key = (key ^ key >> np.uint32(16)) * np.uint32(0x9E3779B1)
    return (key ^ key >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - SLOT_BITS)


def text_slots(text: np.ndarray) -> np.ndarray:
    """Slots of all n-grams of one text, given as UTF-8."""
    codes = _characters(text)[0]
    return np.concatenate([_slots(codes, order) for order in ORDERS if len(codes) >= order] or [np.zeros(0, np.uint32)])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and the number of texts. ``texts`` has one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            raw, offsets = utf8(batch.column(0))
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                seen = np.zeros(1 << SLOT_BITS, bool)
                seen[text_slots(raw[a:b])] = True
                total += seen
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) + 1)), pa.array(np.append(total, n))], ["slot", "n"])

    counted = texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    total = np.zeros((1 << SLOT_BITS) + 1, np.int64)
    total[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return total[:-1], int(total[-1])


def _counted(texts: DataFrame) -> pa.Table:
    """Slots and their counts of every text of ``texts`` (text, lang): (lang, slots, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = utf8(batch.column(0))
            counted = [np.unique(text_slots(raw[a:b]), return_counts=True) for a, b in zip(offsets[:-1], offsets[1:])]
            lists = (pa.array([c[i].astype(np.int32) for c in counted], pa.list_(pa.int32())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(1), *lists], ["lang", "slots", "n"])

    return texts.mapInArrow(count, "lang string, slots array<int>, n array<int>").toArrow()


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, settings: ftrl.Settings = ftrl.Settings(alpha=20.0, l1=1e-4, l2=1e-5)) -> LanguageModel:
    """Fit a model on ``labelled`` (key, text, lang). Rows with a null text or language are left out.

    Document frequencies cover all rows. About ``per_language`` texts of each language are chosen by a hash of
    ``key``, and their n-gram counts go to the driver; a fifth of them only sets the temperature. Without any
    labelled row the model knows no language.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return LanguageModel((), np.zeros((1 << SLOT_BITS, 0)), 1.0)
    frequency, n = document_frequencies(labelled.select("text"))
    idf = np.log((1 + n) / (1 + frequency)) + 1
    chance = F.create_map(*(F.lit(x) for lang, c in counts.items() for x in (lang, min(1.0, per_language / c))))
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    sample = _counted(labelled.filter(draw < chance[F.col("lang")]).orderBy(F.xxhash64("key")).select("text", "lang"))
    languages = tuple(counts)
    labels = np.array([languages.index(lang) for lang in sample.column("lang").to_pylist()], int)
    lists = ((at.values.to_numpy(), n.values.to_numpy()) for at, n in zip(sample.column("slots"), sample.column("n")))
    rows = [(at, n / max(1, n.sum()) * idf[at]) for at, n in lists]
    held = np.arange(len(rows)) % 5 == 0
    weights = ftrl.train([r for r, h in zip(rows, held) if not h], labels[~held], len(languages), len(idf), settings)
    scores = np.array([values @ weights[at] for (at, values), h in zip(rows, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), ftrl.temperature(scores, labels[held]))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: (doc_id, lang, probability).

    ``lang`` is ``und`` with probability 0 for null texts and those without a letter, and for all
    texts if the model knows no language. Ties go to the language that sorts first.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            raw, offsets = utf8(batch.column(1))
            sizes = np.zeros(len(offsets) - 1, np.int64)
            total = np.zeros((len(sizes), len(model.languages)))
            for low, high in _groups(offsets):
                part, before = _characters(raw[offsets[low] : offsets[high]])
                edges = before[offsets[low : high + 1] - offsets[low]]
                sizes[low:high] = np.diff(edges)
                for order in ORDERS:
                    if len(part) < order:
                        continue
                    slots = _slots(part, order)
                    # Sums from each text's first n-gram to its last, without those that run over its end.
                    ends = np.maximum(edges[1:] - order + 1, edges[:-1])
                    for k in range(len(model.languages)):
                        sums = np.concatenate([[0.0], np.cumsum(model.weights[slots, k], dtype=np.float64)])
                        total[low:high, k] += sums[np.minimum(ends, len(slots))] - sums[np.minimum(edges[:-1], len(slots))]
            grams = sum(np.maximum(sizes - order + 1, 0) for order in ORDERS)
            known = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                chances = ftrl.softmax(total / np.maximum(grams, 1)[:, None] / model.temperature)
                best, top = chances.argmax(axis=1), chances.max(axis=1)
            else:
                best, top = np.zeros(len(sizes), int), np.zeros(len(sizes))
            best, top = np.where(known, best, len(model.languages)), np.where(known, top, 0.0)
            columns = [batch.column(0), pa.array(names[best], pa.string()), pa.array(top)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "probability"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {ids}, lang string, probability double"
    )
