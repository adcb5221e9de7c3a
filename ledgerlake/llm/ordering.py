"""Places of rows in a global order, without a task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one partition differ in the bits below this one of their position.
PARTITION_BITS = 33


def in_order(rows: DataFrame, path: str, *keys: Column) -> DataFrame:
    """``rows`` sorted by ``keys`` and stored at ``path``, with their position as the column ``at``.

    Positions ascend over the whole table, with gaps between partitions. Ranges of keys are dealt out to
    the tasks by their size, and equal rows are spread over them too.
    """
    spread = rows.withColumn("_spread", F.monotonically_increasing_id())
    ordered = spread.repartitionByRange(*keys, "_spread").sortWithinPartitions(*keys, "_spread")
    ordered.drop("_spread").withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
