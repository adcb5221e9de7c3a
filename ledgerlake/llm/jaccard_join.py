"""Exact Jaccard similarity join of documents on word n-grams, and the groups its links form.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of their
summed sizes. The universe of hashed n-grams is cut into more segments than that, so by the
pigeonhole principle similar sets agree in some segments, and need only be compared if they do.

* Size bands. Similar sets lie in the same or in neighbouring bands, and each band has its own
  number of segments.
* Allocation. A segment is indexed either by its subset, which finds sets without a difference in
  it, or by the subset and all subsets with one n-gram less (its one-deletion neighbourhood), which
  finds sets with up to one difference in it. The second kind halves the number of segments but
  takes more entries. Each band uses the mix with the lowest estimated cost.
* Common subsets. A subset of common n-grams alone (a licence line, say) would bring together
  many sets that have nothing else in common. Such entries are left out, and spare segments make
  up for them. A set with more of them than there are spares keeps them in an index of its own
  kind, where it meets all other sets like it. So no link is lost.

Sets that share an entry are candidates. Candidates are gathered into clusters, and every pair
within a cluster is compared exactly. Equal sets are compared once, as one class.

In a large corpus, texts with a passage in common chain many unrelated sets into one cluster. Such a
cluster is first split by parity sketches, which are far smaller than the sets: two sketches differ in no
more bits than their sets do in n-grams, so similar sets stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import hash_filter
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.words import SPACED_WORDS, constants, hash_words, mix64, shingles, text_ranges
from ledgerlake.session import new_work_dir

U64 = np.uint64

# Ratio between the ends of a size band.
BAND = 1.3
# Estimated cost of a subset with fewer than two n-grams, in index entries.
WEAK_SUBSET_COST = 10.0
# Counters of the n-gram frequency sketch, and how far above the mean load a common one lies.
SKETCH_BITS = 22
COMMON = 32
# Sets compared in one task at a time, and rows of their matrix.
CELL_SETS = 2000
STRIP = 256
# Sketches compared in one task at a time, and the most bits of one.
CELL_SKETCHES = 8000
SKETCH_WIDTH = 1 << 13
# Bytes of text hashed at a time, and index entries emitted.
GROUP_BYTES = 1 << 22
ENTRIES = 1 << 17
# Bits kept of an index entry. A chance match only adds a candidate, and zeros take less room in a shuffle.
ENTRY_BITS = U64(2**64 - 2**16)


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` on runs of ``words`` words."""

    words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class Layout:
    """Segments of one size band: the first ``deletion`` ones are indexed with one-deletion
    neighbourhoods, the others by their subset. ``spare`` differences more than can occur are covered."""

    segments: int
    deletion: int
    spare: int


def _band(size: int) -> int:
    band = 0
    while _band_start(band + 1) <= size:
        band += 1
    return band


@lru_cache(maxsize=None)
def _band_start(band: int) -> int:
    return 1 if band == 0 else max(_band_start(band - 1) + 1, int(_band_start(band - 1) * BAND))


@lru_cache(maxsize=None)
def layout(band: int, percent: int) -> Layout | None:
    """The cheapest layout for pairs whose smaller set is in ``band``; None where only equal sets are similar."""
    low, high = _band_start(band), _band_start(band + 1) - 1
    # A set of size a and a similar one of size b <= a / t differ in at most a * (1 - t) / t n-grams.
    differences = high * (100 - percent) // percent
    if differences == 0:
        return None
    best: tuple[float, Layout] | None = None
    spare = 2 + differences // 12
    need = differences + 1 + spare
    for deletion in sorted({0, need // 4, need // 2}):
        segments = deletion + max(0, need - 2 * deletion)
        each = low / segments
        weak = exp(-each) * (1 + each)
        cost = segments + deletion * each + (segments - deletion) * weak * WEAK_SUBSET_COST
        if best is None or cost < best[0]:
            best = cost, Layout(segments, deletion, spare)
    return best[1]


def signatures(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set of sorted distinct hashes. ``common`` marks its common n-grams."""
    size, entries = len(grams), []
    own = _band(size)
    band = own
    # The set takes part as the larger one in the bands of all smaller sets similar to it.
    while band >= 0 and (band == own or (_band_start(band + 1) - 1) * 100 >= size * percent):
        plan = layout(band, percent)
        if plan:
            entries.append(_band_entries(grams, common, plan, band))
        band -= 1
    return np.concatenate(entries) if entries else np.zeros(0, U64)


def _band_entries(grams: np.ndarray, common: np.ndarray, plan: Layout, band: int) -> np.ndarray:
    # Hashes are uniform, so equal ranges of them are a random partition of the universe.
    segment = ((grams >> U64(32)) * U64(plan.segments) >> U64(32)).astype(np.int64)
    edges = np.searchsorted(segment, np.arange(plan.segments + 1))
    value = mix64(grams ^ U64(0x5851F42D4C957F2D))
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(value, dtype=U64)])
    rare = np.concatenate([[0], np.cumsum(~common)])
    subset, n_rare = sums[edges[1:]] - sums[edges[:-1]], np.diff(rare[edges])
    key = constants(plan.segments, 1000 + band)
    entries, weak = mix64(subset ^ key), n_rare == 0
    lost = int(weak[plan.deletion :].sum())
    if plan.deletion:
        last = edges[plan.deletion]
        of = segment[:last]
        shorter, weaker = mix64(subset[of] - value[:last] ^ key[of]), n_rare[of] - ~common[:last] == 0
        lost += 2 * len(np.union1d(np.flatnonzero(weak[: plan.deletion]), of[weaker]))
        entries, weak = np.concatenate([entries, shorter]), np.concatenate([weak, weaker])
    if lost <= plan.spare:
        return entries[~weak]
    return np.concatenate([entries[~weak], mix64(entries[weak])])


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The set of each text as sorted distinct hashes."""
    for low, high in text_ranges(texts, GROUP_BYTES):
        grams, offsets = shingles(hash_words(texts.slice(low, high - low), SPACED_WORDS), words)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield np.unique(grams[a:b])


def _set_hash(grams: np.ndarray) -> int:
    """Identity of a set. Two of a thousand million sets share one with a chance of about 3 %;
    it takes the place of comparing equal sets only."""
    total = mix64(grams ^ U64(0xA0761D6478BD642F)).sum(dtype=U64) + U64(len(grams))
    return int(mix64(np.array([total], U64)).view(np.int64)[0])


def parity_sketch(grams: np.ndarray) -> bytes:
    """Whether an odd number of the set's hashes falls on each of about as many bits as it has n-grams."""
    width = min(SKETCH_WIDTH, max(64, 1 << (len(grams) - 1).bit_length()))
    odd = np.bincount((grams & U64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Matrix of which sets can be similar by their sizes and sketches; true for all pairs that are."""
    possible = np.zeros((len(sizes), len(sizes)), bool)
    words = np.array([len(s) // 8 for s in sketches])
    folded, members = np.zeros((0, 0), U64), np.zeros(0, np.int64)
    for width in np.unique(words)[::-1].tolist():
        # The halves of a sketch add up to the sketch of half the width.
        while len(members) and folded.shape[1] > width:
            half = folded.shape[1] // 2
            folded = folded[:, :half] ^ folded[:, half:]
        own = np.flatnonzero(words == width)
        added = np.frombuffer(b"".join(sketches[i] for i in own), U64).reshape(len(own), width)
        folded = np.concatenate([folded, added]) if len(members) else added
        members = np.concatenate([members, own])
        order = np.argsort(sizes[members], kind="stable")
        folded, members = folded[order], members[order]
        ordered = sizes[members]
        own = np.flatnonzero(words[members] == width)
        for start in range(0, len(own), 64):
            rows = own[start : start + 64]
            low = np.searchsorted(ordered * 100, ordered[rows[0]] * percent)
            high = np.searchsorted(ordered * percent, ordered[rows[-1]] * 100, "right")
            different = np.zeros((len(rows), high - low), np.int64)
            for word in range(width):
                different += np.bitwise_count(folded[rows, word][:, None] ^ folded[low:high, word])
            both = ordered[rows][:, None] + ordered[low:high]
            near = different * (100 + percent) <= both * (100 - percent)
            possible[members[rows][:, None], members[low:high]] = near
            possible[members[low:high][:, None], members[rows]] = near.T
    np.fill_diagonal(possible, False)
    return possible


def _common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """Sketch of n-gram frequencies over all documents: which of its slots are common."""
    slots, part = 1 << SKETCH_BITS, 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(slots, np.uint32)
        for batch in batches:
            for grams in _sets(batch.column(0), words):
                n[(grams >> U64(64 - SKETCH_BITS)).astype(np.int64)] += 1
        width = np.uint8 if n.max() < 256 else np.uint32
        rows = [n[i : i + part].astype(width).tobytes() for i in range(0, slots, part)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows)], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(part, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                counts = counts.as_buffer()
                total += np.frombuffer(counts, np.uint8 if len(counts) == part else np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["part", "counts"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "part int, counts binary")
    rows = counted.groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    total = np.zeros(slots, np.int64)
    for row in rows:
        total[row["part"] * part : (row["part"] + 1) * part] = np.frombuffer(row["counts"], np.int64)
    load = total.mean()
    return np.packbits(total > load + 6 * load**0.5 + COMMON)


def _index(docs: DataFrame, similarity: Similarity, path: str) -> DataFrame:
    """Store (doc_id, size, set, sketch) for every row, ``set`` being the identity of its set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (len(grams), _set_hash(grams), parity_sketch(grams)) if len(grams) else (0, None, None)
                for grams in _sets(batch.column(1), similarity.words)
            ]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "size", "set", "sketch"])

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id bigint, size bigint, set bigint, sketch binary"
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _entries(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Index entries of all sets: (entry, set), those of a set once for each task at least."""
    common = _common_grams(docs, similarity.words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        names: list[int] = []
        entries: list[np.ndarray] = []

        def emit() -> pa.RecordBatch:
            owners = np.repeat(np.array(names, np.int64), [len(e) for e in entries])
            batch = pa.RecordBatch.from_arrays([pa.array((np.concatenate(entries) & ENTRY_BITS).view(np.int64)), pa.array(owners)], ["entry", "set"])
            names.clear()
            entries.clear()
            return batch

        waiting = 0
        for batch in batches:
            for grams in _sets(batch.column(0), similarity.words):
                name = _set_hash(grams) if len(grams) else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                slots = (grams >> U64(64 - SKETCH_BITS)).astype(np.int64)
                is_common = (common[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
                names.append(name)
                entries.append(signatures(grams, is_common, similarity.percent))
                waiting += len(entries[-1])
                if waiting >= ENTRIES:
                    yield emit()
                    waiting = 0
        if entries:
            yield emit()

    return docs.select(F.col("text").cast("string")).mapInArrow(read, "entry bigint, set bigint")


def _clusters(entries: DataFrame) -> DataFrame:
    """Sets connected by shared index entries: (node, component)."""
    before = F.lag("set").over(Window.partitionBy("entry").orderBy("set"))
    chained = entries.select("set", before.alias("before")).filter("before is not null and before != set")
    return connected_components(chained.select(F.col("before").alias("a"), F.col("set").alias("b")))


def _in_cells(members: DataFrame) -> DataFrame:
    """``members`` once for each cell that they take part in, with their ``block`` and the cell's ``row`` and ``column``.

    A cluster is cut into ``blocks``, and each pair of blocks is a cell.
    """
    every = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    return (
        members.withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(every))
        .withColumns({"row": F.least("block", "with"), "column": F.greatest("block", "with")})
        .drop("with", "blocks")
    )


def _smallest_partners(similar: np.ndarray) -> np.ndarray:
    """For every set, the smallest one that the matrix connects it to."""
    strips = [slice(i, i + STRIP) for i in range(0, len(similar), STRIP)]
    partner = np.arange(len(similar))
    while True:
        nearest = [np.where(similar[strip], partner[None, :], len(similar)).min(axis=1) for strip in strips]
        least = np.minimum(partner, np.concatenate(nearest))
        least = least[least]
        if (least == partner).all():
            return partner
        partner = least


def _split(clusters: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """``clusters`` (set, cluster), with those of more than CELL_SETS sets split into sets that may be similar."""
    sized = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("sets")), "cluster")
    large = sized.filter(F.col("sets") > CELL_SETS).select("set", "cluster", F.ceil(F.col("sets") / CELL_SKETCHES).alias("blocks"))
    sketches = index.select("set", "size", "sketch").join(large, "set").dropDuplicates(["set"])

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("set")
        names = table.column("set").to_numpy()
        partner = _smallest_partners(may_be_similar(table.column("size").to_numpy(), table.column("sketch").to_pylist(), percent))
        found = partner != np.arange(len(names))
        yield pa.RecordBatch.from_arrays([pa.array(names[found]), pa.array(names[partner[found]])], ["a", "b"])

    pairs = _in_cells(sketches).groupBy("cluster", "row", "column").applyInArrow(compare, "a bigint, b bigint")
    parts = connected_components(pairs).toDF("set", "cluster")
    return sized.filter(F.col("sets") <= CELL_SETS).select("set", "cluster").union(parts)


def _compare(grams: list[np.ndarray], other: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of which sets are similar; only pairs on either side of ``other`` or all if it is uniform."""
    sizes = np.array([len(g) for g in grams], np.int64)
    owner = np.repeat(np.arange(len(grams)), sizes)
    _, column, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    both = np.zeros((len(grams), len(grams)), np.float32)
    width = max(64, (1 << 23) // len(grams))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        member = np.zeros((len(grams), min(width, int(column[-1]) + 1 - start)), np.float32)
        member[owner[low:high], column[low:high] - start] = 1
        both += member @ member.T
    similar = np.zeros(both.shape, bool)
    for start in range(0, len(grams), STRIP):
        strip = both[start : start + STRIP].astype(np.int64)
        similar[start : start + STRIP] = 100 * strip >= percent * (sizes[start : start + STRIP, None] + sizes[None, :] - strip)
    np.fill_diagonal(similar, False)
    if other.any() and not other.all():
        similar &= other[:, None] != other[None, :]
    return similar


def _verify(docs: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare all sets of a cluster: (set, partner, links).

    ``members`` has (set, doc_id, copies, cluster, blocks). A cluster of more than CELL_SETS sets
    is cut into blocks, and each pair of blocks is a cell. ``partner`` is the smallest set that the
    set is connected to in a cell, ``links`` the number of documents with sets similar to its own.
    """
    wanted = hash_filter.build(members, F.xxhash64("doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = hash_filter.passes(wanted, batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64))
            batch = batch.filter(pa.array(keep))
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                grams = [g.view(np.int64) for g in _sets(part.column(1), similarity.words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(grams, pa.list_(pa.int64()))], ["doc_id", "grams"])

    sets = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("doc_id").cast("long")))
    placed = sets.mapInArrow(read, "doc_id bigint, grams array<bigint>").join(_in_cells(members), "doc_id")

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        names, copies, block = (table.column(c).to_numpy() for c in ("set", "copies", "block"))
        names, first = np.unique(names, return_index=True)
        if len(names) < 2:
            return
        column = table.column("grams").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        grams = [column[i].values.to_numpy() for i in first.tolist()]
        similar = _compare(grams, block[first] == key[1].as_py(), similarity.percent)
        strips = [slice(i, i + STRIP) for i in range(0, len(names), STRIP)]
        links = np.concatenate([similar[strip] @ copies[first] for strip in strips])
        partner = _smallest_partners(similar)  # names are sorted, so the smallest index is the smallest set
        found = links > 0
        columns = [pa.array(names[found]), pa.array(names[partner[found]]), pa.array(links[found].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["set", "partner", "links"])

    return placed.groupBy("cluster", "row", "column").applyInArrow(compare, "set bigint, partner bigint, links bigint")


def link_documents(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_shingles, component_id, n_links).

    ``component_id`` is the smallest doc_id that links lead to, and ``n_links`` the number of other
    rows with a similar set. A text with fewer words than an n-gram has them all as its only one.
    Texts without words, null texts included, are linked with nothing. Rows that share an id are
    separate documents, which makes them links of each other if their texts are alike. A row with
    a null id has its own row as result, and a null component unless it is linked to another id.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "jaccard-join")
    index = _index(docs, similarity, f"{path}/index")
    classes = index.filter("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    chained = _clusters(_entries(docs, similarity)).withColumnsRenamed({"node": "set", "component": "cluster"})
    clusters = _split(chained, index, similarity.percent)
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / CELL_SETS).alias("blocks"))
    clusters.join(sizes, "cluster").join(classes, "set").write.parquet(f"{path}/members")
    _verify(docs, spark.read.parquet(f"{path}/members"), similarity).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    groups = connected_components(links.select(F.col("set").alias("a"), F.col("partner").alias("b")))
    grouped = (
        classes.join(groups.withColumnRenamed("node", "set"), "set", "left")
        .join(links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(
        "set", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        index.select("doc_id", "size", "set")
        .join(named, "set", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def keep_one_of_each_group(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the smallest doc_id.

    Of rows that share this id, all are kept. Rows with a null id are kept.
    """
    dropped = link_documents(docs, similarity).filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*(docs[c] for c in docs.columns))
