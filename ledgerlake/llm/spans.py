"""Character spans found in texts: arrays of (kind, start, end), end exclusive, in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their given order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the written spans of the given kinds."""
    return F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)
