"""Texts as one long array of token ids in document order, with compressed document boundaries.

The store is a Parquet table of blocks. A block holds the ids of consecutive documents as raw
little-endian integers, two bytes each where the vocabulary allows it, and the offsets between
the documents as an Elias-Fano sequence. ``shard`` and ``block`` give the order of the blocks.
Blocks are written by Spark's own writer, so a lost executor leaves no partial files behind and
any storage that Spark can write to will do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, chain, compress, islice
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from ledgerlake.llm.elias_fano import EliasFano

# Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 21
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 20
# Word encodings that a worker process remembers. Beyond that it goes on with those it used most.
REMEMBERED_WORDS = 800_000

# After a space, byte-level pre-tokenizers start a new piece unless more white space follows.
_UNUSUAL_SPACE = re.compile(r" \s")

# Words of Latin letters with single marks or line breaks between or after them. The usual pattern of byte-level
# tokenizers splits them exactly there.
_LATIN = "".join(chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)) if c not in (0xD7, 0xF7))
_PLAIN_WORD = re.compile(rf"[{_LATIN}]+(?:(?:[.,]\n?|\n)[{_LATIN}]+)*[.,]?")


class _Positions(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        return at


def _plain_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Encodes plain words that are written in the vocabulary's letters and split by spaces, which takes half the time.

    None where ``tokenizer`` may split such words in another way.
    """
    steps = tokenizer.pre_tokenizer
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if not isinstance(steps, ByteLevel) or not steps.use_regex or tokenizer.normalizer or any(set(t) <= {*_LATIN, *".,\n "} for t in added):
        return None
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = WhitespaceSplit()
    return plain


def _plain_letters() -> dict[int, str]:
    """What ``str.translate`` needs to write plain words for ``_plain_tokenizer``."""
    written = lambda c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
    split = {".": " .", ",": " ,", "\n": f" {written('\n')} ", " ": f" {written(' ')}"}
    return str.maketrans({c: written(c) for c in _LATIN} | split)


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word only once.

    Such a tokenizer splits a text before every space that a word follows, and encodes the parts
    on their own. Texts with other white space next to a space are encoded whole. Strings of
    special tokens become those tokens, as is the library's default.
    """

    def __init__(self, tokenizer: Tokenizer, words: Tokenizer | None = None, mark: str = "Ġ"):
        """``words`` encodes words that follow a space, where that needs other settings than whole
        texts; ``mark`` stands for the space in its tokens."""
        self._tokenizer, self._word_tokenizer = tokenizer, words or tokenizer
        self._plain, self._letters = _plain_tokenizer(self._word_tokenizer), _plain_letters()
        size = tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._opens = np.zeros(size, bool)
        self._opens[[i for t, i in tokenizer.get_vocab().items() if t.startswith(mark)]] = True
        self._words, self._ids = _Positions(), np.zeros(0, self.dtype)
        self._ends, self._known = np.zeros(1, np.int64), 0
        self._uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the words used most, at most half as many as may be remembered, and none that was used once."""
        kept = np.argsort(-self._uses, kind="stable")[: REMEMBERED_WORDS // 2]
        kept = np.sort(kept[self._uses[kept] > 1])
        words, lengths = list(self._words), np.diff(self._ends)
        self._ids = self._ids[np.isin(np.repeat(np.arange(len(words)), lengths), kept)]
        self._ends = np.concatenate([[0], np.cumsum(lengths[kept])])
        self._words = _Positions(zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        # Earlier uses count half, so words that no longer occur are forgotten in time.
        self._uses, self._known = self._uses[kept] // 2, len(kept)

    def _is_unusual(self, text: str) -> bool:
        return text[:1].isspace() or text[-1:].isspace() or _UNUSUAL_SPACE.search(text) is not None

    def _run(self, tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return self._run(self._tokenizer, texts)

    def _new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each after a space, in a row, and where each word's start."""
        plain = [self._plain is not None and _PLAIN_WORD.fullmatch(w) is not None for w in words]
        if not any(plain):
            return self._encode_words(words, self._word_tokenizer)
        ids, starts = self._encode_words(list(compress(words, plain)), self._plain)
        others, other_starts = self._encode_words(list(compress(words, map(not_, plain))), self._word_tokenizer)
        # Back to the order of the words.
        order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(~np.array(plain))]))
        starts = np.concatenate([starts, len(ids) + other_starts])
        ids = np.concatenate([ids, others])
        lengths = np.diff(np.append(starts, len(ids)))[order]
        edges = np.concatenate([[0], np.cumsum(lengths)])
        return ids[np.arange(len(ids)) + np.repeat(starts[order] - edges[:-1], lengths)], edges[:-1]

    def _encode_words(self, words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return self._ids[:0], np.zeros(0, np.int64)
        lines = [" " + " ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
        if tokenizer is self._plain:
            ids = np.concatenate(self._run(tokenizer, [line.translate(self._letters) for line in lines]))
            return ids, np.flatnonzero(self._opens[ids])
        ids = np.concatenate(self._run(tokenizer, lines))
        starts = np.flatnonzero(self._opens[ids])
        if len(starts) != len(words):
            parts = self._run(tokenizer, [" " + word for word in words])
            ids, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
        return ids, starts

    def _learn(self) -> None:
        """Encode the words that were numbered since the last call, many to a string."""
        new = list(islice(self._words, self._known, None))
        if not new:
            return
        ids, starts = self._new_words(new)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.append(starts[1:], len(ids))])
        self._ids = np.concatenate([self._ids, ids])
        self._known = len(self._words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text, as the tokenizer gives them without added tokens."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        plain = [not self._is_unusual(t) for t in texts]
        others = iter(self._whole([t for t, p in zip(texts, plain) if not p]))
        parts = [t.split(" ") for t, p in zip(texts, plain) if p]
        heads = iter(self._whole([p[0] for p in parts]))
        counts = [len(p) - 1 for p in parts]
        at = np.fromiter(map(self._words.__getitem__, chain.from_iterable(p[1:] for p in parts)), np.int64, sum(counts))
        self._learn()
        uses = np.bincount(at, minlength=len(self._words))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        lengths = self._ends[at + 1] - self._ends[at] if len(at) else np.zeros(0, np.int64)
        out = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.arange(out[-1]) + np.repeat(self._ends[at] - out[:-1], lengths)] if len(at) else self._ids[:0]
        edges = out[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        tails = iter(zip(edges[:-1].tolist(), edges[1:].tolist()))
        result = []
        for p in plain:
            if p:
                low, high = next(tails)
                result.append(np.concatenate([next(heads), ids[low:high]]))
            else:
                result.append(next(others))
        return result


_encoders: dict[str, WordwiseEncoder] = {}


def _encoder(tokenizer: str) -> WordwiseEncoder:
    """The worker process's encoder, kept from task to task with the words it knows."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = WordwiseEncoder(Tokenizer.from_str(tokenizer))
    return _encoders[tokenizer]


def text_groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about GROUP_CHARS characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARS or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to it, and write the store to ``path`` by ascending doc_id.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Null and empty texts consist of
    ``end_id`` alone. Null ids come first; rows that share an id are all written, in no fixed
    order among themselves. Other columns are ignored.
    """
    block_type = pa.schema(
        [("shard", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
         ("width", pa.int32()), ("ids", pa.binary()), ("boundaries", pa.binary())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        shard, block, before, size = 0, 0, 0, 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(p) for p in parts])).to_bytes()
            row = [shard, block, before, doc_ids, encoder.dtype.itemsize, np.concatenate(parts).tobytes(), ends]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, block_type.types)], schema=block_type)

        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            own = batch.column(0).to_pylist()
            for low, high in text_groups(texts):
                shard = batch.column(2)[0].as_py()
                for doc_id, ids in zip(own[low:high], encoder.encode(texts[low:high])):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, end))
                    size += len(parts[-1])
                    if size >= BLOCK_IDS:
                        yield close()
                        block, before, size, doc_ids, parts = block + 1, before + size, 0, [], []
        if parts:
            yield close()

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", "text", F.spark_partition_id())
        .mapInArrow(
            encode,
            "shard int, block int, ids_before bigint, doc_ids array<bigint>, width int, ids binary, boundaries binary",
        )
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _shard_starts(blocks: DataFrame) -> dict[int, int]:
    """Number of ids before each shard, one for each task that wrote the store."""
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum(F.octet_length("ids") / F.col("width")).cast("long").alias("n"))
        .orderBy("shard")
        .collect()
    )
    return dict(zip((r["shard"] for r in shards), accumulate((r["n"] for r in shards), initial=0)))


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The given documents of a store, as ``read_store`` returns them.

    Only blocks that hold one of them are read, and only their own boundaries are decoded.
    """
    blocks = spark.read.parquet(path)
    starts = _shard_starts(blocks)
    wanted = pa.array(doc_ids, pa.int64())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, own, width, ids, boundaries = (c[row] for c in batch.columns)
                ends, size, data = EliasFano.from_bytes(boundaries.as_py()), width.as_py(), ids.as_py()
                at = np.flatnonzero(pc.is_in(own.values, wanted).to_numpy(zero_copy_only=False))
                edges = [(ends.select(i - 1) if i else 0, ends.select(i)) for i in at.tolist()]
                found = [np.frombuffer(data[a * size : b * size], f"<u{size}").astype("<u4").tobytes() for a, b in edges]
                start = [starts[shard.as_py()] + before.as_py() + a for a, _ in edges]
                columns = [own.values.take(pa.array(at)), pa.array(start, pa.int64()), pa.array(found, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    held = F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<bigint>"))
    return blocks.filter(held).select("shard", "ids_before", "doc_ids", "width", "ids", "boundaries").mapInArrow(
        find, "doc_id bigint, start bigint, ids binary"
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: (doc_id, start, ids).

    ``start`` counts the ids of all documents before it, and ``ids`` are its own as little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    starts = _shard_starts(blocks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, doc_ids, width, ids, boundaries = (c[row] for c in batch.columns)
                ends = EliasFano.from_bytes(boundaries.as_py()).values()
                edges = np.concatenate([[0], ends])
                wide = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                own = pa.Array.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(wide)]
                )
                start = edges[:-1] + starts[shard.as_py()] + before.as_py()
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start), own], ["doc_id", "start", "ids"])

    return blocks.select("shard", "ids_before", "doc_ids", "width", "ids", "boundaries").mapInArrow(
        decode, "doc_id bigint, start bigint, ids binary"
    )
