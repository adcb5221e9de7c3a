"""Gold marts: the three facts, staging distincts, dimensions and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake import settings
from ledgerlake.functions.money import money_sum
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.cleaning import CLEANED_ROWS_SQL
from ledgerlake.schemas import RAW_COLUMNS
from ledgerlake.sources import storage

STAGED_COLUMNS = ("file_name",) + RAW_COLUMNS + ("latency_seconds", "record_status")


def filter_reportable(cleaned: DataFrame) -> DataFrame:
    """Rows that count in Gold: NORMAL and LATE (the Silver route)."""
    return cleaned.where(F.col("record_status").isin(settings.NORMAL, settings.LATE))


def stage_transactions(silver: DataFrame) -> DataFrame:
    """The staging view of Silver: its contract columns (those present), nothing renamed."""
    return silver.select(*[c for c in STAGED_COLUMNS if c in silver.columns])


def _hour(col: str = "event_time") -> Column:
    return F.date_trunc("hour", F.col(col))


def _day(col: str = "event_time") -> Column:
    return F.date_trunc("day", F.col(col))


def hourly_measures() -> list[Column]:
    """Aggregates of the hourly fact, for any grouping."""
    amount = F.col("amount")
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(amount).alias("total_amount"),
        money_sum(amount, F.col("transaction_type") == settings.DEBIT).alias("total_debits"),
        money_sum(amount, F.col("transaction_type") == settings.CREDIT).alias("total_credits"),
        F.count_if(F.col("record_status") == settings.LATE).alias("late_records"),
    ]


def fact_hourly(silver: DataFrame) -> DataFrame:
    """Per event hour: count, amount, average, DEBIT and CREDIT sums, LATE rows."""
    agg = silver.groupBy(_hour().alias("transaction_hour")).agg(*hourly_measures())
    return agg.select(
        "transaction_hour",
        "total_transactions",
        "total_amount",
        (F.col("total_amount") / F.col("total_transactions")).alias("avg_amount"),
        "total_debits",
        "total_credits",
        "late_records",
    )


def daily_measures(normal_s: int = settings.NORMAL_MAX_SECONDS) -> list[Column]:
    """Aggregates of the daily customer fact, for any grouping."""
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(F.col("amount")).alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(F.col("latency_seconds") > normal_s).alias("late_count"),
    ]


def finish_daily(agg: DataFrame) -> DataFrame:
    return agg.select(
        "transaction_date",
        "customer_id",
        "total_transactions",
        "total_amount",
        (F.col("total_amount") / F.col("total_transactions")).alias("avg_amount"),
        "max_amount",
        "late_count",
    )


def fact_customer_daily(silver: DataFrame, normal_s: int = settings.NORMAL_MAX_SECONDS) -> DataFrame:
    """Per event day and customer (null customers form a group): count, sum, average, max, late."""
    agg = silver.groupBy(_day().alias("transaction_date"), "customer_id").agg(*daily_measures(normal_s))
    return finish_daily(agg)


def fact_region_kpi_daily(silver: DataFrame) -> DataFrame:
    """Per event day and region as written: count, revenue (all types), average, debits, credits."""
    amount = F.col("amount")
    agg = silver.groupBy(_day().alias("kpi_date"), "region").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(amount).alias("total_revenue"),
        money_sum(amount, F.col("transaction_type") == settings.DEBIT).alias("total_debits"),
        money_sum(amount, F.col("transaction_type") == settings.CREDIT).alias("total_credits"),
    )
    return agg.select(
        "kpi_date",
        "region",
        "total_transactions",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_transactions")).alias("avg_transaction_value"),
        "total_debits",
        "total_credits",
    )


def distinct_customers(silver: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, region); not unique by id."""
    return silver.select("customer_id", "customer_name", "region").distinct()


def distinct_branches(silver: DataFrame) -> DataFrame:
    """Distinct (branch_id, region); not unique by id."""
    return silver.select("branch_id", "region").distinct()


def stamp_updated_at(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add ``updated_at``: ``as_of`` when given, else the build's current time (one value per query)."""
    stamp = F.current_timestamp() if as_of is None else storage.wall_clock(as_of)
    return df.withColumn("updated_at", stamp)


def dim_customers(silver: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Customer dimension: staging distincts stamped with the build time."""
    return stamp_updated_at(distinct_customers(silver), as_of)


def dim_branches(silver: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Branch dimension: staging distincts stamped with the build time."""
    return stamp_updated_at(distinct_branches(silver), as_of)


def date_spine(spark: SparkSession, start: str = settings.CALENDAR_START, days: int = settings.CALENDAR_DAYS) -> DataFrame:
    """One ``date_day`` per day for ``days`` days from ``start``."""
    day = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    return spark.range(days).select(day.alias("date_day"))


def dim_date(spark: SparkSession, start: str = settings.CALENDAR_START, days: int = settings.CALENDAR_DAYS) -> DataFrame:
    """Calendar of ``days`` days from ``start``.

    day_of_week runs from 0 (Sunday) to 6, week_of_year is the ISO week, day_name the
    full English name and is_weekend true on Saturday and Sunday.
    """
    base = date_spine(spark, start, days)
    d = F.col("date_day")
    return base.select(
        "date_day",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def customer_latest_profile(silver: DataFrame) -> DataFrame:
    """One row per non-null customer: latest masked name and region, first and last event, count.

    Latest is the greatest received_time, then file_name, then transaction_id. Computed
    as one aggregate, so a hot customer is combined map-side.
    """
    order = F.struct("received_time", "file_name", "transaction_id")
    latest = F.max_by(F.struct("customer_name", "region"), order)
    agg = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        latest.alias("_latest"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return agg.select(
        "customer_id",
        F.col("_latest.customer_name").alias("customer_name"),
        F.col("_latest.region").alias("region"),
        "first_event",
        "last_event",
        "transactions",
    )


def broadcast_enrich(df: DataFrame, dim: DataFrame, key: str, max_rows: int = settings.BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join dimension attributes onto ``df`` by ``key``; ``dim`` must be unique by ``key``.

    The dimension is broadcast when its measured size allows, so the fact side is not
    shuffled; otherwise both sides shuffle on the key. Null keys find no match.
    """
    return df.join(broadcast_if_small(dim, max_rows), key, "left")


def enrich_daily_with_customers(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily customer fact plus the customer's current masked name and region."""
    return broadcast_enrich(daily, profile.select("customer_id", "customer_name", "region"), "customer_id")


def weekday_weekend_kpi(kpi: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per region and weekend flag: KPI days, transactions, revenue and revenue per day.

    The calendar is small and bounded by its own length, so it is broadcast.
    """
    joined = kpi.join(
        F.broadcast(calendar.select("date_day", "is_weekend")),
        F.to_date(kpi["kpi_date"]) == F.col("date_day"),
        "inner",
    )
    agg = joined.groupBy("region", "is_weekend").agg(
        F.count_distinct("date_day").alias("days"),
        F.sum("total_transactions").alias("total_transactions"),
        money_sum(F.col("total_revenue")).alias("total_revenue"),
    )
    return agg.select(
        "region",
        "is_weekend",
        "days",
        "total_transactions",
        "total_revenue",
        (F.col("total_revenue") / F.col("days")).alias("avg_daily_revenue"),
    )


def branch_region_history(silver: DataFrame) -> DataFrame:
    """Region history of each branch, one row per branch and region, as a type-2 dimension.

    Regions compare after trimming blanks and upper-casing, so spelling noise does not
    split a region; UNKNOWN and null branches are left out. ``valid_from`` is the first
    event seen in the region and ``valid_to`` the first event of the branch's next region
    (null for the current one). Rows are aggregated per (branch, region) before the
    ordered window, so the window sees a handful of rows per branch however many
    transactions a branch has.
    """
    region = F.upper(F.trim(F.col("region")))
    spans = (
        silver.where(F.col("branch_id").isNotNull() & (region != settings.UNKNOWN))
        .groupBy("branch_id", region.alias("region"))
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    order = Window.partitionBy("branch_id").orderBy("first_event", "region")
    return spans.select(
        "branch_id",
        "region",
        "first_event",
        "last_event",
        "transactions",
        F.col("first_event").alias("valid_from"),
        F.lead("first_event").over(order).alias("valid_to"),
        F.lead("first_event").over(order).isNull().alias("is_current"),
    )


# Reference SQL (DuckDB, over landing_lines): the three facts over the Silver rows.
_SILVER_CTE = "WITH silver AS (SELECT * FROM (" + CLEANED_ROWS_SQL + ") WHERE route = 'silver')\n"

HOURLY_FACT_SQL = _SILVER_CTE + """
SELECT date_trunc('hour', event_time) AS transaction_hour, count(*) AS total_transactions,
       sum(amount) AS total_amount, sum(amount) / count(*) AS avg_amount,
       sum(CASE WHEN transaction_type = 'DEBIT' THEN amount ELSE 0 END) AS total_debits,
       sum(CASE WHEN transaction_type = 'CREDIT' THEN amount ELSE 0 END) AS total_credits,
       count(*) FILTER (WHERE record_status = 'LATE') AS late_records
FROM silver GROUP BY 1
"""

CUSTOMER_DAILY_FACT_SQL = _SILVER_CTE + """
SELECT date_trunc('day', event_time) AS transaction_date, customer_id, count(*) AS total_transactions,
       sum(amount) AS total_amount, sum(amount) / count(*) AS avg_amount, max(amount) AS max_amount,
       count(*) FILTER (WHERE latency_seconds > 1800) AS late_count
FROM silver GROUP BY 1, 2
"""

REGION_KPI_FACT_SQL = _SILVER_CTE + """
SELECT date_trunc('day', event_time) AS kpi_date, region, count(*) AS total_transactions,
       sum(amount) AS total_revenue, sum(amount) / count(*) AS avg_transaction_value,
       sum(CASE WHEN transaction_type = 'DEBIT' THEN amount ELSE 0 END) AS total_debits,
       sum(CASE WHEN transaction_type = 'CREDIT' THEN amount ELSE 0 END) AS total_credits
FROM silver GROUP BY 1, 2
"""

STAGE_CUSTOMERS_SQL = _SILVER_CTE + "SELECT DISTINCT customer_id, customer_name, region FROM silver"

STAGE_BRANCHES_SQL = _SILVER_CTE + "SELECT DISTINCT branch_id, region FROM silver"

CUSTOMER_PROFILE_SQL = _SILVER_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY received_time DESC, file_name DESC, transaction_id DESC) AS rn
  FROM silver WHERE customer_id IS NOT NULL
)
SELECT r.customer_id, r.customer_name, r.region, a.first_event, a.last_event, a.transactions
FROM ranked r JOIN (
  SELECT customer_id, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS transactions
  FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
) a USING (customer_id)
WHERE r.rn = 1
"""

ENRICH_DAILY_SQL = f"""
WITH daily AS ({CUSTOMER_DAILY_FACT_SQL}), profile AS ({CUSTOMER_PROFILE_SQL})
SELECT d.*, p.customer_name, p.region FROM daily d LEFT JOIN profile p ON d.customer_id = p.customer_id
"""

WEEKDAY_WEEKEND_SQL = f"""
WITH kpi AS ({REGION_KPI_FACT_SQL}),
cal AS (
  SELECT CAST(DATE '2024-01-01' + INTERVAL (i) DAY AS DATE) AS date_day FROM range(730) t(i)
)
SELECT region, dayofweek(date_day) IN (0, 6) AS is_weekend, count(DISTINCT date_day) AS days,
       sum(total_transactions) AS total_transactions, sum(total_revenue) AS total_revenue,
       sum(total_revenue) / count(DISTINCT date_day) AS avg_daily_revenue
FROM kpi JOIN cal ON CAST(kpi.kpi_date AS DATE) = cal.date_day
GROUP BY 1, 2
"""
