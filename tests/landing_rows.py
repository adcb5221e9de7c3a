"""Small landing copies that tests make up."""

from __future__ import annotations

import datetime as dt

from ledgerlake.schemas import LANDING_LINES_SCHEMA
from ledgerlake.sources.landing import HEADER_NAMES


def file_of(hour: int, feed: int = 1, day: int = 20) -> str:
    return f"landing/feed_{feed:04d}/transactions_2024_02_{day:02d}_{hour:02d}.csv"


def record(tid, event="10:00:00", received=None, amount="5", customer=7, region="EAST", kind="DEBIT", day=20, name="Ann", branch=1001):
    """One CSV line. Times are on 2024-02-``day`` unless they name a day themselves."""
    full = lambda t: t if "-" in t else f"2024-02-{day:02d} {t}"
    blank = lambda v: "" if v is None else v
    return f"{tid},{blank(customer)},{name},ACC{tid},{branch},{region},{amount},{kind},{full(event)},{full(received or event)}"


def copy(file_name: str, delivered: str, *records: str) -> list[tuple]:
    """Landing lines of one delivered copy; ``delivered`` is a time on 2024-02-20 unless it names a day."""
    at = dt.datetime.fromisoformat(delivered if "-" in delivered else f"2024-02-20 {delivered}")
    return [(file_name, at, i, line) for i, line in enumerate([HEADER_NAMES, *records], 1)]


def landing(spark, *copies):
    return spark.createDataFrame([row for c in copies for row in c], LANDING_LINES_SCHEMA)
