"""Which lookback the hourly fact needs: what each setting would miss for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.money import money_sum
from ledgerlake.operators.cleaning import CLEANED_ROWS_SQL
from ledgerlake.operators.reports import finite_sum

LONGEST_HOURS = 48
# Share of late records that a sufficient lookback must catch.
ENOUGH = 0.99


def lookback_coverage(silver: DataFrame, copies: DataFrame, longest: int = LONGEST_HOURS) -> DataFrame:
    """One row per lookback of 1 to ``longest`` hours: the Silver rows it misses, and its share of late ones caught.

    ``copies`` has each file's latest ``delivered_at``. The run at the next whole hour sees the file first, and recomputes
    the event hours that its lookback reaches. Rows are first counted by how many hours of lookback they need, so the
    settings are compared over a few rows, whatever the size of Silver.
    """
    hours = silver.groupBy("file_name", F.date_trunc("hour", "event_time").alias("event_hour")).agg(
        F.count("*").alias("transactions"),
        finite_sum(F.col("amount")).alias("amount"),
        F.count_if(F.col("record_status") == settings.LATE).alias("late"),
    )
    hour = lambda time: F.unix_micros(time) / 3_600_000_000
    needed = F.ceil(hour(F.col("delivered_at"))) - F.floor(hour(F.col("event_hour")))
    by_need = (
        hours.join(copies.select("file_name", "delivered_at"), "file_name")
        .groupBy(F.least(needed, F.lit(longest + 1)).cast("int").alias("needed"))
        .agg(F.sum("transactions").alias("transactions"), money_sum(F.col("amount")).alias("amount"), F.sum("late").alias("late"))
    )
    missed = (
        by_need.where("needed > 1")
        .withColumn("lookback_hours", F.explode(F.sequence(F.lit(1), F.col("needed") - 1)))
        .groupBy("lookback_hours")
        .agg(F.sum("transactions").alias("transactions"), money_sum(F.col("amount")).alias("amount"), F.sum("late").alias("late"))
    )
    late = by_need.agg(F.sum("late")).scalar()
    lookbacks = silver.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("lookback_hours"))
    return lookbacks.join(missed, "lookback_hours", "left").select(
        "lookback_hours",
        F.coalesce("transactions", F.lit(0)).alias("missed_transactions"),
        F.coalesce("amount", F.lit(0.0)).alias("missed_amount"),
        F.try_divide(late - F.coalesce("late", F.lit(0)), late).alias("late_caught_share"),
    ).withColumn("sufficient", F.col("late_caught_share") >= ENOUGH)


# Reference SQL (DuckDB, over landing_lines): every lookback of 1 to 48 hours against all Silver rows.
LOOKBACK_COVERAGE_SQL = f"""
WITH copies AS (SELECT file_name, max(delivered_at) AS delivered_at FROM landing_lines GROUP BY 1),
seen AS (
  SELECT date_trunc('hour', event_time) AS event_hour, record_status = 'LATE' AS late,
         CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount,
         date_trunc('hour', delivered_at + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS run_hour
  FROM ({CLEANED_ROWS_SQL}) JOIN copies USING (file_name) WHERE route = 'silver'
), counts AS (
  SELECT l::INTEGER AS lookback_hours, count(run_hour) FILTER (WHERE event_hour < run_hour - to_hours(l)) AS missed_transactions,
         coalesce(sum(amount) FILTER (WHERE event_hour < run_hour - to_hours(l)), 0) AS missed_amount,
         count(*) FILTER (WHERE late AND event_hour >= run_hour - to_hours(l)) / nullif(count(*) FILTER (WHERE late), 0) AS late_caught_share
  FROM range(1, 49) t(l) LEFT JOIN seen ON true GROUP BY 1
)
SELECT *, late_caught_share >= 0.99 AS sufficient FROM counts
"""
