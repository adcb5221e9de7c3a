"""Benchmark passages inside training documents, found with a positional inverted index.

Words are ASCII letters and digits and all non-ASCII characters, compared in lower case. A window
is ``size`` consecutive words of a benchmark item; a shorter item is one window.

1. Corpus frequencies of the benchmark's words are counted over all documents. A window with a
   word that no document has can't occur and is dropped.
2. The two rarest words of each window are its anchors. The index holds the postings
   (word, document, position) of the anchors of all windows.
3. Each anchor's postings are joined to the items that it stands in, which lines up positions in
   the document with positions in the item. Documents where both anchors of a window lie close
   enough are candidates.
4. The words of candidate documents are compared with the windows. Exact occurrences are phrase
   matches. Where all words of a window lie, in any order, within ``slack`` words more than the
   window has, it is a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import hash_filter
from ledgerlake.llm.words import ALPHANUMERIC_WORDS, Words, hash_words
from ledgerlake.session import shared_dir

WINDOW_WORDS = 10
SLACK = 3

_TERMS = pa.list_(pa.int64())


def _term_lists(words: Words, keep: np.ndarray | None = None) -> pa.Array:
    """Each text's words as a list; null for texts that ``keep`` leaves out."""
    signed = words.hashes.view(np.int64)
    if keep is None:
        return pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(signed))
    rows = [signed[a:b] if k else None for a, b, k in zip(words.first[:-1], words.first[1:], keep)]
    return pa.array(rows, _TERMS)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = _term_lists(hash_words(batch.column(1), ALPHANUMERIC_WORDS))
        yield pa.RecordBatch.from_arrays([batch.column(0), terms], ["item_id", "terms"])


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Distinct word sequences of the items: (passage, terms, item_ids). Items without words have none."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        _item_terms, "item_id string, terms array<bigint>"
    )
    return (
        items.filter(F.size("terms") > 0)
        .groupBy("terms")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .select(F.xxhash64("terms").alias("passage"), "terms", "item_ids")
    )


def corpus_frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each word of ``terms`` (term) stands in all texts together: (term, frequency)."""
    wanted = hash_filter.build(terms, F.col("term"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_words(batch.column(0), ALPHANUMERIC_WORDS).hashes
            found, n = np.unique(hashes[hash_filter.passes(wanted, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["term", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "term bigint, n bigint")
    return counted.groupBy("term").agg(F.sum("n").alias("frequency")).join(terms, "term", "left_semi")


def choose_anchors(passages: DataFrame, frequencies: DataFrame, size: int) -> DataFrame:
    """Windows that can occur: (passage, start, length, first, second).

    ``first`` and ``second`` are the item positions of the window's rarest and second rarest word;
    they are equal in a window of one word.
    """
    positions = passages.select("passage", F.posexplode("terms").alias("position", "term"))
    rated = (
        positions.join(frequencies, "term", "left")
        .groupBy("passage")
        .agg(F.sort_array(F.collect_list(F.struct("position", F.coalesce("frequency", F.lit(0)).alias("n")))).alias("rated"))
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for passage, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = [c["n"] for c in counts]
                length = min(size, len(n))
                for start in range(len(n) - length + 1):
                    rarest = sorted(range(start, start + length), key=lambda p: (n[p], p))
                    if n[rarest[0]]:
                        rows.append((passage, start, length, rarest[0], rarest[min(1, length - 1)]))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), *[pa.int32()] * 4]
            names = ["passage", "start", "length", "first", "second"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return rated.mapInArrow(choose, "passage bigint, start int, length int, first int, second int")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positional inverted index of all texts for the words ``terms`` (term): (term, doc_id, position)."""
    wanted = hash_filter.build(terms, F.col("term"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1), ALPHANUMERIC_WORDS)
            at = np.flatnonzero(hash_filter.passes(wanted, words.hashes))
            text = np.searchsorted(words.first, at, "right") - 1
            columns = [
                pa.array(words.hashes[at].view(np.int64)),
                batch.column(0).take(pa.array(text)),
                pa.array((at - words.first[text]).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["term", "doc_id", "position"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    postings = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        post, f"term bigint, doc_id {ids}, position int"
    )
    return postings.join(terms, "term", "left_semi")


def _candidates(index: DataFrame, passages: DataFrame, windows: DataFrame, slack: int) -> DataFrame:
    """Documents with both anchors of a window in reach: (doc_id, passage, places).

    ``places`` are (position in the item, position in the document) of the anchors.
    """
    anchors = (
        windows.select("passage", F.explode(F.array("first", "second")).alias("anchor"))
        .distinct()
        .join(passages, "passage")
        .select("passage", "anchor", F.get("terms", F.col("anchor")).alias("term"))
    )
    pairs = windows.groupBy("passage").agg(F.collect_set(F.struct("first", "second", "length")).alias("pairs"))
    near = lambda p, q, w: (
        (q["anchor"] == w["second"]) & (F.abs(p["position"] - q["position"]) < w["length"] + slack)
    )
    return (
        index.join(anchors, "term")
        .groupBy("doc_id", "passage")
        .agg(F.collect_set(F.struct("anchor", "position")).alias("places"))
        .join(pairs, "passage")
        .filter(
            F.exists(
                "pairs",
                lambda w: F.exists(
                    "places",
                    lambda p: (p["anchor"] == w["first"]) & F.exists("places", lambda q: near(p, q, w)),
                ),
            )
        )
        .select("doc_id", "passage", "places")
    )


def _document_words(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(doc_id, n_words, terms) of every row; ``terms`` is null where no candidate can be."""
    wanted = hash_filter.build(candidates, F.xxhash64("doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column(1), ALPHANUMERIC_WORDS)
            keep = hash_filter.passes(wanted, batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64))
            columns = [batch.column(0), pa.array(np.diff(words.first)), _term_lists(words, keep)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "terms"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string"), F.xxhash64("doc_id")).mapInArrow(
        read, f"doc_id {ids}, n_words bigint, terms array<bigint>"
    )


def _match(terms: np.ndarray, passage: np.ndarray, places: list[dict], size: int, slack: int) -> tuple[set, bool]:
    """Document positions of exact occurrences of the item's windows; whether one is only near."""
    length = min(size, len(passage))
    hit: set[int] = set()
    for shift in {p["position"] - p["anchor"] for p in places}:
        low, high = max(0, -shift), min(len(passage), len(terms) - shift)
        if high - low < length:
            continue
        same = np.concatenate([[0], np.cumsum(passage[low:high] == terms[low + shift : high + shift])])
        for start in np.flatnonzero(same[length:] - same[:-length] == length).tolist():
            hit.update(range(low + shift + start, low + shift + start + length))
    if hit:
        return hit, False
    for place in places:
        low = max(0, place["position"] - length - slack + 1)
        # A window can only be near if each of its words stands somewhere around the anchor.
        around = np.isin(passage, terms[low : place["position"] + length + slack])
        present = np.concatenate([[0], np.cumsum(around)])
        for start in range(max(0, place["anchor"] - length + 1), min(place["anchor"], len(passage) - length) + 1):
            if present[start + length] - present[start] < length:
                continue
            window = np.unique(passage[start : start + length])
            for begin in range(low, place["position"] + 1):
                if np.isin(window, terms[begin : begin + length + slack]).all():
                    return hit, True
    return hit, False


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, slack: int = SLACK
) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_words, n_hit, item_ids, near_item_ids).

    ``n_hit`` counts the words inside exact occurrences of windows, ``item_ids`` are the items
    with such windows, and ``near_item_ids`` those with proximity matches only, all as sorted
    strings. Null and empty texts have no words, and an empty benchmark or one without words
    matches nothing. Rows with a null id are matched with nothing. Rows that share an id each get
    their own result. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    passages = benchmark_passages(benchmark)
    terms = passages.select(F.explode("terms").alias("term")).distinct()
    windows = choose_anchors(passages, corpus_frequencies(docs, terms), size).checkpoint()
    anchors = (
        windows.join(passages, "passage")
        .select(F.explode(F.array(F.get("terms", "first"), F.get("terms", "second"))).alias("term"))
        .distinct()
    )
    candidates = _candidates(build_index(docs, anchors), passages, windows, slack).checkpoint()
    by_document = (
        candidates.join(passages, "passage")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("places", "terms", "item_ids")).alias("candidates"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, exact, near = [], [], []
            for terms, found in zip(batch.column(2), batch.column(3).to_pylist()):
                hit, items, close = set(), set(), set()
                if found and terms.is_valid:
                    terms = terms.values.to_numpy()
                    for x in found:
                        own, is_near = _match(terms, np.array(x["terms"]), x["places"], size, slack)
                        hit |= own
                        items.update(x["item_ids"] if own else ())
                        close.update(x["item_ids"] if is_near else ())
                hits.append(len(hit))
                exact.append(sorted(items))
                near.append(sorted(close - items))
            strings = pa.list_(pa.string())
            columns = [batch.column(0), batch.column(1), pa.array(hits, pa.int64()), pa.array(exact, strings), pa.array(near, strings)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids", "near_item_ids"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return (
        _document_words(docs, candidates)
        .join(by_document, "doc_id", "left")
        .select("doc_id", "n_words", "terms", "candidates")
        .mapInArrow(
            compare,
            f"doc_id {ids}, n_words bigint, n_hit bigint, item_ids array<string>, near_item_ids array<string>",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose id has no exact occurrence of a benchmark window, unchanged.

    Rows with a null id are kept.
    """
    hit = find_benchmark_passages(docs, benchmark, size).filter("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*(docs[c] for c in docs.columns))
