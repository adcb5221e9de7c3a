"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are leaves. Within a group, every ``FANOUT`` consecutive nodes become one parent, whose digest is the
SHA-256 of theirs, until one node is left. The groups' last nodes are joined up to the root in the same way.
A row's proof is the digests of its siblings on every level. With them, anyone who holds a copy of the row
and the root can tell whether the copy is unchanged, without reading any other row.

A tree is a table of nodes with their place on the level. On every level, the first node of each run joins its
siblings by their computed places and emits the parent. Going back down, each run hands the proof that its
nodes share to them. No task sees more of a group than its share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.ordering import PARTITION_BITS, in_order
from ledgerlake.session import new_work_dir

FANOUT = 3


def digest_of(*columns: Column) -> Column:
    """SHA-256 of a row's values: each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all sibling digests, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _siblings(slot: int) -> Column:
    """Digests before and after one slot of a run, whose nodes are ``n0``, ``n1``, ..."""
    side = lambda slots: F.concat(F.lit(""), *(F.coalesce(f"n{k}", F.lit("")) for k in slots))
    return F.array(F.struct(side(range(slot)).alias("before"), side(range(slot + 1, FANOUT)).alias("after")))


def _placed(rows: DataFrame, group: str, path: str) -> DataFrame:
    """Rows of ``in_order``, sorted by ``group`` first, with the columns ``tree``, ``place`` and ``size``.

    ``tree`` numbers the groups in their order, ``place`` the rows of each from 0, and ``size`` is how many
    there are. A group is described by one row for each partition that holds some of it.
    """
    rows = rows.withColumn("part", F.shiftright("at", PARTITION_BITS))
    counts = rows.groupBy("part", group).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts.select(
        F.col("part").alias("in_part"),
        F.col(group).alias("in_group"),
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    ).write.parquet(f"{path}-parts")
    parts = rows.sparkSession.read.parquet(f"{path}-parts")
    placed = rows.join(parts, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("in_group")))
    placed.withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", group, *parts.columns[:2], "shift").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of one level's ``nodes`` (tree, place, size, node): their digests ``n0``, ``n1``, ..., and the parent.

    The first node of every run joins its siblings, whose places follow from its own, and emits the parent.
    """
    slots = []
    for slot in range(FANOUT):
        own = nodes.filter(F.col("place") % FANOUT == slot)
        extra = ["size"] if slot == 0 else []
        slots.append(own.select("tree", (F.col("place") - slot).alias("first"), F.col("node").alias(f"n{slot}"), *extra))
    names = [f"n{slot}" for slot in range(FANOUT)]
    return reduce(lambda a, b: a.join(b, ["tree", "first"], "left"), slots).select(
        "tree",
        F.floor(F.col("first") / FANOUT).alias("place"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        *names,
        F.sha2(F.concat_ws("", *names), 256).alias("node"),
    )


def _build(leaves: DataFrame, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and each tree's top: (tree, height, top)."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    top = lambda height: nodes.filter("size = 1").select("tree", F.lit(height).alias("height"), F.col("node").alias("top"))
    tops = top(0)
    while largest > 1:
        _runs(nodes.filter("size > 1")).write.parquet(f"{path}-{len(levels)}")
        nodes = leaves.sparkSession.read.parquet(f"{path}-{len(levels)}")
        levels.append(nodes)
        tops = tops.union(top(len(levels)))
        largest = -(-largest // FANOUT)
    return levels, tops


def _prove(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with their tree's ``top`` and ``siblings`` up to the root.

    ``tops`` has the siblings of the trees' tops. Going down, each run adds those inside it.
    """
    start = lambda height: tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "top", "siblings")
    above = start(len(levels))
    for height in reversed(range(len(levels))):
        runs = levels[height].drop("size", "node").join(above, ["tree", "place"])
        if height:
            inside = F.array(
                *(
                    F.struct((F.col("place") * FANOUT + slot).alias("place"), "top", F.concat(_siblings(slot), "siblings").alias("siblings"))
                    for slot in range(FANOUT)
                )
            )
            above = runs.select("tree", F.inline(inside)).union(start(height))
    names = [f"n{slot}" for slot in range(FANOUT)]
    alone = start(0).select("tree", "place", *(F.lit(None).cast("string").alias(n) for n in names), "top", "siblings")
    runs = runs.select(alone.columns).union(alone) if levels else alone
    slot = F.col("at") % FANOUT
    own = reduce(lambda found, k: found.when(slot == k, _siblings(k)), range(1, FANOUT), F.when(slot == 0, _siblings(0)))
    leaves = leaves.withColumnRenamed("place", "at").withColumn("place", F.floor(F.col("at") / FANOUT))
    # A lone leaf is its tree's top: no run holds it.
    siblings = F.when(F.col("n0").isNull(), F.col("siblings")).otherwise(F.concat(own, "siblings"))
    return leaves.join(runs, ["tree", "place"]).withColumn("siblings", siblings).drop("tree", "place", "at", "size", *names)


def add_proofs(rows: DataFrame, leaf: str, key: str, group: str | None = None) -> DataFrame:
    """The manifest of ``rows``, one row for each: (row, subroot, root, siblings).

    ``leaf`` names the column with each row's digest (see ``digest_of``). Leaves ascend by ``key``, nulls first,
    and by digest where keys are equal, so repeated rows are leaves of their own. Each value of ``group`` has a
    tree, null as well, whose last node is ``subroot``; the trees are joined in the order of their values.
    ``row`` holds the given columns, whatever their names. Without rows there is no root and the result is empty.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "merkle")
    named = rows.select(
        F.struct("*").alias("row"),
        F.col(leaf).alias("node"),
        F.col(key).alias("key"),
        (F.col(group) if group else F.lit(0)).alias("group"),
    )
    ordered = in_order(named, f"{path}/ordered", F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("node"))
    leaves = _placed(ordered.drop("key"), "group", f"{path}/leaves")
    levels, tops = _build(leaves.select("tree", "place", "size", "node"), f"{path}/level")

    joined = in_order(tops.select(F.struct("*").alias("tree_top"), F.col("top").alias("node"), F.lit(0).alias("all")), f"{path}/tops", F.col("tree_top.tree"))
    joined = _placed(joined, "all", f"{path}/upper")
    upper, roots = _build(joined.select("tree", "place", "size", "node"), f"{path}/upper-level")
    root = roots.first()
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = _prove(joined, upper, roots.withColumn("siblings", none)).select("tree_top.*", "siblings")
    return _prove(leaves, levels, tops).select(
        "row", F.col("top").alias("subroot"), F.lit(root and root["top"]).cast("string").alias("root"), "siblings"
    )
