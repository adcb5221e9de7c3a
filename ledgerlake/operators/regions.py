"""Regional KPIs whose unknown regions are filled in from the transactions' branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake import settings
from ledgerlake.functions.money import money_sum
from ledgerlake.operators.cleaning import CLEANED_ROWS_SQL
from ledgerlake.operators.reports import finite_sum


def repaired_region_kpis(silver: DataFrame) -> DataFrame:
    """Transactions and revenue per day and region, and how much of both was UNKNOWN before.

    A row without a region takes that of its branch: the most frequent one of the day (ties: first in text order),
    else that of the nearest earlier day, else of the nearest later one. Rows without a branch, or whose branch never
    has a region, stay UNKNOWN. Only one row per day, branch and region is left when branches are looked at.
    """
    region = F.upper(F.trim("region"))
    region = F.when(region != "", region).otherwise(settings.UNKNOWN)
    busy = silver.groupBy(F.to_date("event_time").alias("kpi_date"), "branch_id", region.alias("region")).agg(
        F.count("*").alias("transactions"), finite_sum(F.col("amount")).alias("revenue")
    )
    unknown = F.col("region") == settings.UNKNOWN
    most = F.min(F.when(~unknown, F.struct(-F.col("transactions"), "region")))["region"]
    days = busy.where("branch_id is not null").groupBy("branch_id", "kpi_date").agg(most.alias("usual"))
    by_day = Window.partitionBy("branch_id").orderBy("kpi_date")
    earlier = F.last("usual", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("usual", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    branches = days.select("branch_id", "kpi_date", F.coalesce(earlier, later).alias("branch_region"))
    repaired = unknown & F.col("branch_region").isNotNull()
    rows = busy.join(branches, ["branch_id", "kpi_date"], "left").select(
        "kpi_date", F.when(repaired, F.col("branch_region")).otherwise(F.col("region")).alias("region"),
        "transactions", "revenue", repaired.alias("repaired"),
    )
    return rows.groupBy("kpi_date", "region").agg(
        F.sum("transactions").alias("transactions"),
        money_sum(F.col("revenue")).alias("revenue"),
        F.sum(F.when(F.col("repaired"), F.col("transactions")).otherwise(0)).alias("repaired_transactions"),
        money_sum(F.col("revenue"), F.col("repaired")).alias("repaired_revenue"),
    )


# Reference SQL (DuckDB, over landing_lines): regional KPIs with repaired regions.
REPAIRED_REGIONS_SQL = f"""
WITH silver AS (
  SELECT event_time::DATE AS d, branch_id, coalesce(nullif(upper(trim(region)), ''), 'UNKNOWN') AS region,
         CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount
  FROM ({CLEANED_ROWS_SQL}) WHERE route = 'silver'
), counts AS (
  SELECT branch_id, d, region, count(*) AS n FROM silver WHERE region <> 'UNKNOWN' AND branch_id IS NOT NULL GROUP BY 1, 2, 3
), usual AS (
  SELECT branch_id, d, region FROM counts QUALIFY row_number() OVER (PARTITION BY branch_id, d ORDER BY n DESC, region) = 1
), wanted AS (SELECT DISTINCT branch_id, d FROM silver WHERE region = 'UNKNOWN'),
filled AS (
  SELECT w.branch_id, w.d, u.region AS branch_region FROM wanted w JOIN usual u USING (branch_id)
  QUALIFY row_number() OVER (PARTITION BY w.branch_id, w.d ORDER BY u.d > w.d, abs(u.d - w.d)) = 1
), after AS (
  SELECT s.d, s.amount, s.region = 'UNKNOWN' AND branch_region IS NOT NULL AS repaired,
         CASE WHEN s.region = 'UNKNOWN' THEN coalesce(branch_region, 'UNKNOWN') ELSE s.region END AS region
  FROM silver s LEFT JOIN filled f ON s.branch_id = f.branch_id AND s.d = f.d
)
SELECT d AS kpi_date, region, count(*) AS transactions, sum(amount) AS revenue,
       count(*) FILTER (WHERE repaired) AS repaired_transactions,
       coalesce(sum(amount) FILTER (WHERE repaired), 0) AS repaired_revenue
FROM after GROUP BY 1, 2
"""
