"""Parts of a landing object name ``.../FEED/transactions_YYYY_MM_DD_HH.csv``."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PATTERN = r"transactions_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv$"
FEED_PATTERN = r"([^/]+)/[^/]+$"


def feed_of(file_name: Column) -> Column:
    """The folder that holds the file (the feed, e.g. ``feed_0003``)."""
    return F.regexp_extract(file_name, FEED_PATTERN, 1)


def name_part(file_name: Column, index: int) -> Column:
    """Year (1), month (2), day (3) or hour (4) of the file name, as an int."""
    return F.regexp_extract(file_name, HOUR_PATTERN, index).try_cast("int")


def file_hour(file_name: Column) -> Column:
    """The hour named by the file, as a timestamp."""
    stamp = F.regexp_replace(F.regexp_extract(file_name, HOUR_PATTERN, 0), HOUR_PATTERN, "$1-$2-$3 $4")
    return F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH")).cast("timestamp")


def with_name_parts(df, file_name: str = "file_name"):
    """Add ``feed``, ``year``, ``month``, ``day`` and ``hour`` parsed from the file name."""
    name = F.col(file_name)
    return df.withColumns(
        {
            "feed": feed_of(name),
            "year": name_part(name, 1),
            "month": name_part(name, 2),
            "day": name_part(name, 3),
            "hour": name_part(name, 4),
        }
    )


def expected_file_name(feed: Column, hour: Column) -> Column:
    """``landing/FEED/transactions_YYYY_MM_DD_HH.csv`` for a feed and an hour."""
    return F.concat(
        F.lit("landing/"), feed, F.lit("/transactions_"), F.date_format(hour, "yyyy_MM_dd_HH"), F.lit(".csv")
    )


_NAME = re.compile(r"([^/]+)/transactions_(\d{4})_(\d{2})_(\d{2})_(\d{2})\.csv$")


def name_parts(file_name: str) -> tuple[str, dt.datetime]:
    """Feed folder and hour named by one landing file name."""
    match = _NAME.search(file_name)
    if match is None:
        raise ValueError(f"not a landing file name: {file_name}")
    feed, year, month, day, hour = match.groups()
    return feed, dt.datetime(int(year), int(month), int(day), int(hour))
