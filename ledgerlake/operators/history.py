"""Dated region history of customers and branches, to tell lasting changes from noise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake import settings


def region_history(rows: DataFrame, key: str, min_days: int) -> DataFrame:
    """One row per ``key`` and period in a region; null keys are left out.

    Regions are compared without outer blanks and in upper case. The region of a day (by ``event_time``) is the most
    frequent one, of equals the first in text order; UNKNOWN doesn't count, and days without another are skipped.
    Stretches of fewer than ``min_days`` such days in one region are noise: all are dropped at once, and neighbours
    in the same region then make one period. Without any period, the latest day's region lasts throughout, or UNKNOWN.

    A period runs to the start of the next one, and the first starts with the key's first event. Rows are counted per
    day before the windows, which see one row per day of a key however many events it has.
    """
    region = F.upper(F.trim("region")).alias("region")
    counted = rows.where(F.col(key).isNotNull()).groupBy(key, F.to_date("event_time").alias("day"), region).agg(
        F.count("*").alias("n"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    most = F.min(F.when(F.col("region") != settings.UNKNOWN, F.struct((-F.col("n")).alias("n"), "region")))
    days = counted.groupBy(key, "day").agg(
        most["region"].alias("region"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("n").alias("transactions"),
    )
    time = Window.partitionBy(key).orderBy("day")
    earlier = time.rowsBetween(Window.unboundedPreceding, -1)

    def starts(value: str):
        """1 where ``value`` is there and differs from the last one before."""
        before = F.last(value, ignorenulls=True).over(earlier)
        return (F.col(value).isNotNull() & ~F.col(value).eqNullSafe(before)).cast("int")

    stretches = days.withColumn("start", starts("region")).withColumn("stretch", F.sum("start").over(time))
    length = F.count("region").over(Window.partitionBy(key, "stretch"))
    lasting = stretches.withColumn("lasting", F.when(length >= min_days, F.col("region")))
    # Days before the first period belong to it.
    periods = lasting.withColumn("start", starts("lasting")).withColumn("period", F.greatest(F.sum("start").over(time), F.lit(1)))
    latest = F.max_by("region", F.when(F.col("region").isNotNull(), F.col("day")))
    dated = periods.groupBy(key, "period").agg(
        F.coalesce(F.max(F.when(F.col("start") == 1, F.col("lasting"))), latest, F.lit(settings.UNKNOWN)).alias("region"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("transactions").alias("transactions"),
        F.min("day").alias("valid_from"),
    )
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("period"))
    return dated.withColumn("valid_to", until).withColumn("is_current", F.col("valid_to").isNull()).drop("period")
