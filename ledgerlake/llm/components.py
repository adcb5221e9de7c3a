"""Connected components of a graph given by its edges, for any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), component being its smallest node.

    ``edges`` has the columns ``a`` and ``b``; direction, loops and repeated edges don't matter.
    Each round links the larger neighbours of every node to its smallest one, and then the smaller
    ones (large-star and small-star steps), until nothing changes. The number of rounds grows
    with the logarithm of the longest path. Rounds are stored below the shared folder, so a lost
    executor costs no earlier round.
    """
    spark = edges.sparkSession
    path = new_work_dir(spark, "components")

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs`` are (a, b) with a > b; so is the result."""
        if larger:
            around = pairs.union(pairs.select("b", "a")).toDF("node", "other")
        else:
            around = pairs.toDF("node", "other")
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        linked = around.join(least, "node")
        moved = linked.filter(F.col("other") > F.col("node") if larger else F.lit(True)).select("other", "least")
        if not larger:
            moved = moved.union(least.select("node", "least"))
        return moved.filter(F.col("other") != F.col("least")).toDF("a", "b").distinct()

    edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a != b"
    ).distinct().write.parquet(f"{path}/edges")
    current, before, n = spark.read.parquet(f"{path}/edges"), None, 0
    while True:
        current = star(star(current, larger=True), larger=False)
        current.write.parquet(f"{path}/{n}")
        current = spark.read.parquet(f"{path}/{n}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, n = state, n + 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
