"""Repair of damaged conversations: find faulty turns, and edit roles into a legal order at the least cost.

A turn is faulty if it has no text (blank), repeats an earlier turn of its conversation (duplicate), or ends
without a full stop, question or exclamation mark (truncated); the first of these counts. Blank and duplicate
turns are deleted. ``turn_tables`` finds the cheapest edits that leave a legal order of roles.

The edits of a conversation are one string, so its turns are gathered as two characters each. Their texts
stay apart: they are sorted over all tasks, and pass through the one that applies the edits turn by turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import turn_tables
from ledgerlake.llm.ordering import in_order
from ledgerlake.session import new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns gathered at a time, as a power of two.
_CHUNK_BITS = 12
# Turns emitted at a time.
_ROWS = 1000
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_PLAN = ", ".join(f"{c} bigint" for c in _COUNTS) + ", edits string"

# Two characters describe a turn: its role's initial (``o`` for others), and its fault or ``.``.
_SYMBOL = {r + f: "x" if f in "bd" else r.upper() if f == "t" else r for r in "suao" for f in "bdt."}


def plan_edits(codes: str) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate and truncated turns, illegal neighbours, cost and edits of one conversation."""
    roles, faults = codes[::2], codes[1::2]
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
    cost, edits = turn_tables.cheapest_edits("".join(map(_SYMBOL.__getitem__, map("".join, zip(roles, faults)))))
    return *(faults.count(f) for f in "bdt"), illegal, cost, edits


def _codes(turns: DataFrame) -> DataFrame:
    """Two characters for every turn: (conv_id, at, code)."""
    content = F.rtrim("text", F.lit(WHITE_SPACE))
    same = ["conv_id", "role", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    first = turns.groupBy(*same).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (
        F.when(F.coalesce(content, F.lit("")) == "", "b")
        .when(F.col("first").isNull(), "d")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "t")
        .otherwise(".")
    )
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return turns.join(first, "at", "left").select("conv_id", "at", F.concat(role, fault).alias("code"))


def _joined(order: str, value: str) -> Column:
    """Aggregate: the strings ``value`` in a row, in the order of ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def _plans(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Counts and edits of every conversation, also of those without turns."""
    chunks = _codes(turns).groupBy("conv_id", F.shiftright("at", _CHUNK_BITS).alias("chunk")).agg(_joined("at", "code").alias("codes"))
    none = conversations.distinct().select("conv_id", F.lit(-1).cast("long").alias("chunk"), F.lit("").alias("codes"))
    whole = chunks.unionByName(none).groupBy("conv_id").agg(_joined("chunk", "codes").alias("codes"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*map(plan_edits, batch.column(1).to_pylist()))
            types = [pa.int64()] * len(_COUNTS) + [pa.string()]
            columns = [pa.array(values, kind) for values, kind in zip(found, types)] if len(batch) else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *_COUNTS, "edits"])

    return whole.mapInArrow(plan, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_PLAN}")


class _Editor:
    """Applies the edits of one conversation as its turns come by."""

    def __init__(self, edits: str):
        self._edits, self._at, self._last = edits, 0, ""

    def _due(self) -> str:
        role = "assistant" if self._last == "u" else "user"
        self._last = role[0]
        return role

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """Empty turns due at this place: (edit, role, text)."""
        while self._edits[self._at : self._at + 1] == turn_tables.INSERT:
            self._at += 1
            yield turn_tables.INSERT, self._due(), ""

    def replaced(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """What stands in the place of the next turn: (edit, role, text)."""
        yield from self.inserted()
        edit = self._edits[self._at]
        self._at += 1
        if edit == turn_tables.KEEP:
            self._last = role[0]
            yield edit, role, text
        elif edit == turn_tables.REROLE:
            yield edit, self._due(), text


def _followed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's plan followed by its turns in order, each conversation within one partition."""
    conv = turns.schema["conv_id"].dataType
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    by_text = (F.asc_nulls_first("role"), F.asc_nulls_first(F.left("text", F.lit(100))), F.asc(F.xxhash64("text")))
    path = new_work_dir(turns.sparkSession, "turns")
    ordered = in_order(rows, path, F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), *by_text)
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast(conv))
    plans = _plans(ordered, ids).withColumn("at", F.lit(-1).cast("long"))
    both = plans.unionByName(ordered, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", *_COUNTS, "edits", "turn", "role", "text")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Repaired conversations, a row for each turn they have now: (conv_id, place, edit, role, text).

    ``turns`` has (conv_id, turn, role, text). Turns are taken by ``turn``, nulls first, and by role and text where
    that is equal. A null text is blank, a null role like any unknown one, and a null ``conv_id`` a conversation of
    its own. ``edit`` is K for kept turns, R for those with a new role and I for inserted ones. ``place`` counts a
    conversation's turns from 0. Other columns are ignored.
    """
    conv = turns.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, owner, place, out = _Editor(""), None, 0, []
        names = ["conv_id", "place", "edit", "role", "text"]

        def add(found: Iterator[tuple[str, str, str]]) -> None:
            nonlocal place
            for item in found:
                out.append((owner, place, *item))
                place += 1

        def batch_of(kind: pa.DataType) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            ids, edits, roles, texts = (batch.column(i).to_pylist() for i in (0, 6, 8, 9))
            for own, plan, role, text in zip(ids, edits, roles, texts):
                if plan is not None:
                    add(editor.inserted())
                    editor, owner, place = _Editor(plan), own, 0
                else:
                    add(editor.replaced(role or "", text or ""))
                if len(out) >= _ROWS:
                    yield batch_of(kind)
        add(editor.inserted())
        if out:
            yield batch_of(kind)

    return _followed(turns, None).mapInArrow(edit, f"conv_id {conv}, place bigint, edit string, role string, text string")


def summarise_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what its repair takes, one row for each.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate and
    truncated turns; illegal, the neighbours whose roles don't follow each other; cost and edits, a letter
    each (K, R, I, and D for deleted turns); sha256 of the repaired ``role:text`` lines. ``turns`` is as in
    ``repair_turns``. ``conversations`` can list more of them by ``conv_id``, for those that have no turns.
    """
    conv = turns.schema["conv_id"].dataType.simpleString()

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, done, lines, digest, gaps, last = _Editor(""), None, 0, sha256(), 0, None

        def add(found: Iterator[tuple[str, str, str]]) -> None:
            nonlocal lines
            for _, role, text in found:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1

        def close() -> pa.RecordBatch:
            add(editor.inserted())
            columns = [pa.array([gaps], pa.int64()), pa.array([digest.hexdigest()])]
            return pa.RecordBatch.from_arrays([*done.columns[:7], *columns], [*done.schema.names[:7], "gaps", "sha256"])

        for batch in batches:
            edits, numbers, roles, texts = (batch.column(i).to_pylist() for i in range(6, 10))
            for i, plan in enumerate(edits):
                if plan is not None:
                    if done is not None:
                        yield close()
                    editor, done, lines, digest, gaps, last = _Editor(plan), batch.slice(i, 1), 0, sha256(), 0, None
                    continue
                add(editor.replaced(roles[i] or "", texts[i] or ""))
                if numbers[i] is not None:
                    gaps += 0 if last is None else max(0, numbers[i] - last - 1)
                    last = numbers[i]
        if done is not None:
            yield close()

    return _followed(turns, conversations).mapInArrow(follow, f"conv_id {conv}, {_PLAN}, gaps bigint, sha256 string")
