"""Exact sums of money held in double columns.

An amount that a decimal of ``MONEY_SCALE`` places holds exactly is summed as a decimal,
so the result does not depend on the order in which partitions are combined. Any other
amount (Infinity, very large values, smaller fractions) is summed as a double beside it,
so nothing is rounded away and infinities propagate as in plain floating-point arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.settings import MONEY_SCALE

MONEY_TYPE = f"decimal(38,{MONEY_SCALE})"

# Below this bound a sum of 10^12 amounts still fits the decimal.
_LARGEST_EXACT = 1e20


def exact_part(amount: Column) -> Column:
    """``amount`` as a decimal if that holds its value exactly, else null."""
    as_decimal = amount.try_cast(MONEY_TYPE)
    return F.when((F.abs(amount) < _LARGEST_EXACT) & (as_decimal.cast("double") == amount), as_decimal)


def exact_sum(amount: Column) -> Column:
    """Aggregate: decimal sum of the amounts a decimal holds exactly; 0 when there are none."""
    return F.coalesce(F.sum(exact_part(amount)), F.lit(0)).cast(MONEY_TYPE)


def rest_sum(amount: Column) -> Column:
    """Aggregate: double sum of the amounts left out of ``exact_sum``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(exact_part(amount).isNull(), amount)), F.lit(0.0))


def money_sum(amount: Column, where: Column | None = None) -> Column:
    """Aggregate: sum of ``amount`` (over rows where ``where`` holds; 0 when none)."""
    value = amount if where is None else F.when(where, amount)
    return exact_sum(value).cast("double") + rest_sum(value)
