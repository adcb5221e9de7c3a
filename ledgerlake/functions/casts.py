"""Strict text-to-value casts: a value that does not have the exact form becomes null.

They never raise, whatever the text, so one bad field cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
SPECIAL_AMOUNTS = ("NaN", "Infinity")
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def strict_int(text: Column) -> Column:
    """Optional minus and digits within the 32-bit range, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (optional minus, digits, optional fraction)."""
    return text.rlike(DECIMAL_PATTERN)


def strict_amount(text: Column) -> Column:
    """A decimal number, NaN or Infinity as a double; anything else null."""
    return F.when(is_decimal_text(text) | text.isin(*SPECIAL_AMOUNTS), text.try_cast("double"))


def strict_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with 0-6 fraction digits, read in the session time zone.

    The pattern fixes the layout; the cast then rejects impossible dates and times.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))
