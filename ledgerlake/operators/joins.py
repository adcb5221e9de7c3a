"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.settings import BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one job over ``df``, counted per partition and summed),
    so the broadcast side has a proven size bound. Larger inputs are returned unchanged
    and joined by shuffle, where adaptive execution splits skewed keys.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
