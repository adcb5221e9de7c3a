"""Finance's and the executives' reports over Silver: completeness at the deadline, pace of a day, KPI trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake import settings
from ledgerlake.functions.money import money_sum
from ledgerlake.operators import cleaning, marts
from ledgerlake.operators.cleaning import CLEANED_ROWS_SQL
from ledgerlake.sources import landing


def finite_sum(amount: Column) -> Column:
    """Aggregate: sum of the finite amounts; 0 when there are none."""
    return money_sum(amount, F.abs(amount) != float("inf"))


def _zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).alias(name)


def hourly_report_at_deadline(lines: DataFrame, sla_hours: int = settings.SLA_HOURS) -> DataFrame:
    """What the hourly figures were at their deadline, against what all deliveries since then say.

    An hour's deadline is ``sla_hours`` after its end. Each delivered copy of a file is valid from its delivery to that
    of the next one. So every copy is cleaned once, and counted as reported in the hours whose deadline lies in
    its time, and as final if nothing replaced it. A copy that comes later never changes the reported figures.
    """
    per_copy = ["file_name", "delivered_at"]
    order = Window.partitionBy("file_name").orderBy("delivered_at")
    copies = lines.select(*per_copy).distinct().withColumn("replaced_at", F.lead("delivered_at").over(order))
    records = landing.parse_records(landing.data_lines(lines)).select(
        *per_copy, "line_no", "transaction_id", "amount", "event_time", "received_time"
    )
    kept = cleaning.dedup_latest(records, (*per_copy, "transaction_id"), eligible=~cleaning.missing_required())
    silver = kept.transform(cleaning.arrival_latency).transform(cleaning.classify_lateness).transform(marts.filter_reportable)
    # A few rows per copy are left before the times are joined.
    hours = silver.groupBy(*per_copy, F.date_trunc("hour", "event_time").alias("transaction_hour")).agg(
        F.count("*").alias("transactions"), finite_sum(F.col("amount")).alias("amount")
    )
    deadline = F.col("transaction_hour") + F.make_interval(hours=F.lit(1 + sla_hours))
    replaced = F.col("replaced_at")
    views = {
        "reported": (F.col("delivered_at") <= deadline) & (replaced.isNull() | (replaced > deadline)),
        "final": replaced.isNull(),
    }
    counts = [F.coalesce(F.sum(F.when(view, F.col("transactions"))), F.lit(0)).alias(f"{name}_transactions") for name, view in views.items()]
    sums = [money_sum(F.col("amount"), view).alias(f"{name}_amount") for name, view in views.items()]
    return (
        hours.join(copies, per_copy)
        .groupBy("transaction_hour")
        .agg(*counts, *sums)
        .where("reported_transactions > 0 or final_transactions > 0")
        .withColumn("completeness", F.try_divide("reported_transactions", "final_transactions"))
    )


def intraday_revenue_pace(silver: DataFrame) -> DataFrame:
    """Every hour of the span: its figures, the day's so far, and those usual at that hour.

    Usual is the mean of the seven calendar days before, of those that have a row for the hour of day. The windows
    run over one row per hour, which the aggregate before them leaves.
    """
    hour = F.date_trunc("hour", "event_time").alias("transaction_hour")
    busy = silver.groupBy(hour).agg(F.count("*").alias("transactions"), finite_sum(F.col("amount")).alias("revenue"))
    span = busy.agg(F.min("transaction_hour").alias("first"), F.max("transaction_hour").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("transaction_hour"))
    rows = hours.join(busy, "transaction_hour", "left").select("transaction_hour", _zero("transactions"), _zero("revenue"))
    day = F.to_date("transaction_hour")
    so_far = Window.partitionBy(day).orderBy("transaction_hour")
    week = Window.partitionBy(F.hour("transaction_hour")).orderBy(F.unix_date(day)).rangeBetween(-7, -1)
    totals = rows.withColumns({f"day_{c}": F.sum(c).over(so_far) for c in ("transactions", "revenue")})
    return totals.withColumns({f"usual_day_{c}": F.avg(f"day_{c}").over(week) for c in ("transactions", "revenue")})


def executive_kpi_trend(silver: DataFrame) -> DataFrame:
    """Daily KPIs of every region on an unbroken calendar, with earlier days, a seven-day mean and the region's share.

    Regions are merged whatever their case and outer blanks. The windows run over one row per day and region.
    """
    region = F.upper(F.trim("region")).alias("region")
    busy = silver.groupBy(F.to_date("event_time").alias("kpi_date"), region).agg(
        F.count("*").alias("transactions"), finite_sum(F.col("amount")).alias("revenue")
    )
    first, last = (busy.agg(f("kpi_date")).scalar() for f in (F.min, F.max))
    grid = busy.select("region").distinct().select("region", F.explode(F.sequence(first, last)).alias("kpi_date"))
    rows = grid.join(busy, ["kpi_date", "region"], "left").select("kpi_date", "region", _zero("transactions"), _zero("revenue"))
    past = Window.partitionBy("region").orderBy("kpi_date")
    all_regions = F.sum("revenue").over(Window.partitionBy("kpi_date"))
    return rows.select(
        "*",
        F.lag("revenue").over(past).alias("revenue_day_before"),
        F.lag("revenue", 7).over(past).alias("revenue_week_before"),
        F.avg("revenue").over(past.rowsBetween(-6, 0)).alias("revenue_7d_avg"),
        F.try_divide("revenue", all_regions).alias("revenue_share"),
    )


_SILVER = f"WITH silver AS (SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE route = 'silver')"

# Reference SQL (DuckDB, over landing_lines): the pace of every day.
REVENUE_PACE_SQL = _SILVER + """, busy AS (
  SELECT date_trunc('hour', event_time) AS h, count(*) AS n, coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0) AS revenue
  FROM silver GROUP BY 1
), hours AS (
  SELECT unnest(generate_series((SELECT min(h) FROM busy), (SELECT max(h) FROM busy), INTERVAL 1 HOUR)) AS h
), days AS (
  SELECT h, coalesce(n, 0) AS transactions, coalesce(revenue, 0) AS revenue,
         sum(coalesce(n, 0)) OVER (PARTITION BY h::DATE ORDER BY h) AS day_transactions,
         sum(coalesce(revenue, 0)) OVER (PARTITION BY h::DATE ORDER BY h) AS day_revenue
  FROM hours LEFT JOIN busy USING (h)
)
SELECT d.h AS transaction_hour, d.transactions, d.revenue, d.day_transactions, d.day_revenue,
       (SELECT avg(p.day_transactions) FROM days p WHERE hour(p.h) = hour(d.h) AND p.h < d.h AND p.h >= d.h - INTERVAL 7 DAY) AS usual_day_transactions,
       (SELECT avg(p.day_revenue) FROM days p WHERE hour(p.h) = hour(d.h) AND p.h < d.h AND p.h >= d.h - INTERVAL 7 DAY) AS usual_day_revenue
FROM days d
"""

# Reference SQL (DuckDB, over landing_lines): the executives' KPI trend.
KPI_TREND_SQL = _SILVER + """, busy AS (
  SELECT event_time::DATE AS d, upper(trim(region)) AS region, count(*) AS n,
         coalesce(sum(amount) FILTER (WHERE isfinite(amount)), 0) AS revenue
  FROM silver GROUP BY 1, 2
), grid AS (
  SELECT d::DATE AS d, region, coalesce(n, 0) AS transactions, coalesce(revenue, 0) AS revenue
  FROM (SELECT unnest(generate_series((SELECT min(d) FROM busy), (SELECT max(d) FROM busy), INTERVAL 1 DAY))::DATE AS d) a
  CROSS JOIN (SELECT DISTINCT region FROM busy) b LEFT JOIN busy USING (d, region)
)
SELECT g.d AS kpi_date, g.region, g.transactions, g.revenue,
       (SELECT p.revenue FROM grid p WHERE p.region = g.region AND p.d = g.d - 1) AS revenue_day_before,
       (SELECT p.revenue FROM grid p WHERE p.region = g.region AND p.d = g.d - 7) AS revenue_week_before,
       (SELECT avg(p.revenue) FROM grid p WHERE p.region = g.region AND p.d BETWEEN g.d - 6 AND g.d) AS revenue_7d_avg,
       g.revenue / nullif((SELECT sum(p.revenue) FROM grid p WHERE p.d = g.d), 0) AS revenue_share
FROM grid g
"""
