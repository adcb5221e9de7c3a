"""Column expressions that several operators build on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that running totals are taken over at a time.
CHUNK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def totals_before(values: Column, add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """For every element of an array of integers from 0 on, the sum of the elements before it, or what ``add`` makes of them."""

    def short(part: Column, start: Column) -> Column:
        grow = lambda done, v: F.concat(done, F.array(add(F.element_at(done, -1), v)))
        return F.slice(F.aggregate(part, F.array(start), grow), F.lit(1), F.size(part))

    def long(whole: Column) -> Column:
        parts = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / CHUNK).cast("int")), lambda i: F.slice(whole, i * CHUNK + 1, CHUNK)
        )
        sums = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), add))
        return let(short(sums, F.lit(0)), lambda starts: F.flatten(F.transform(parts, lambda p, i: short(p, F.get(starts, i)))))

    return let(values, lambda v: F.when(F.size(v) <= CHUNK, short(v, F.lit(0))).otherwise(long(v)))
