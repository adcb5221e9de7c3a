"""Merkle manifests against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(5)
    leaves = docs.withColumn("leaf", merkle.digest_of(F.col("doc_id"), F.col("text")))
    return merkle.add_proofs(leaves, "leaf", "doc_id", "source")


@pytest.mark.parametrize("sizes", [[1], [3], [4], [1, 1], [30, 1, 10, 2]])
def test_root_and_every_proof(spark, sizes):
    rows = [(100 * s + i, f"source {s}" if s else None, f"é{i}\n", "clash") for s, n in enumerate(sizes) for i in range(n)]
    found = manifest(spark, rows).withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("siblings"))).collect()
    leaves = [[sha(f"{len(str(r[0]))}:{r[0]}", f"4:{r[2]}" if int(r[0]) % 100 < 10 else f"5:{r[2]}") for r in rows if r[0] // 100 == s] for s in range(len(sizes))]
    subroots = [top(x) for x in leaves]
    assert len(found) == len(rows)
    for r in found:
        assert (r["root"], r["folded"], r["subroot"]) == (top(subroots), top(subroots), subroots[r["row"]["doc_id"] // 100])
        assert r["row"]["leaf"] in leaves[r["row"]["doc_id"] // 100] and r["row"]["root"] == "clash"


def test_a_changed_row_doesnt_fold_to_the_root(spark):
    found = manifest(spark, [(i, "a", "x", "") for i in range(7)])
    changed = merkle.folded(merkle.digest_of(F.col("row.doc_id"), F.lit("y")), F.col("siblings"))
    assert found.filter(changed == F.col("root")).count() == 0


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, None, None, "")] * 3 + [(1, "a", "x", "")] * 2 + [(1, "a", "y", "")]
    found = manifest(spark, rows)
    assert found.filter(merkle.folded(F.col("row.leaf"), F.col("siblings")) == F.col("root")).count() == 6
    assert found.filter("subroot is null or root is null").count() == 0
    assert manifest(spark, []).count() == 0
