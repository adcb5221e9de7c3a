"""Audit trail: what became of every record of every transaction ever delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.money import money_sum
from ledgerlake.operators import cleaning
from ledgerlake.operators.cleaning import CLEANED_ROWS_SQL
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.sources import landing
from ledgerlake.sources.landing import TYPED_RECORDS_SQL


def transaction_trail(lines: DataFrame) -> DataFrame:
    """One row per transaction id in any copy of any file: its records by fate, and whether Gold counts it.

    ``delivered`` = ``replaced`` (in copies that a later one replaced) + ``dropped`` (a required value is missing) +
    ``duplicates`` (lost to another record in the file) + ``silver`` + ``dead_letters``. The outcome is REPEATED,
    REPORTED, DEAD_LETTER, DROPPED or WITHDRAWN, the first that applies. Records are counted per file first, which
    also finds the kept one, so that all copies are parsed and shuffled once.
    """
    newest = broadcast_if_small(landing.latest_copy_stamps(lines)).withColumnRenamed("delivered_at", "newest_at")
    records = (
        landing.parse_records(landing.data_lines(lines))
        .where("transaction_id is not null")
        .select("file_name", "delivered_at", "line_no", "transaction_id", "amount", "event_time", "received_time")
        .join(newest, "file_name")
    )
    current, missing = F.col("delivered_at") == F.col("newest_at"), cleaning.missing_required()
    latency = F.unix_timestamp("received_time") - F.unix_timestamp("event_time")
    kept = F.struct("amount", cleaning.lateness_status(latency).alias("status"))
    per_file = records.groupBy("file_name", "transaction_id").agg(
        F.count("*").alias("delivered"),
        F.count_if(~current).alias("replaced"),
        F.count_if(current & missing).alias("dropped"),
        F.max_by(kept, F.when(current & ~missing, F.struct("received_time", "line_no"))).alias("kept"),
    )
    dead = F.col("kept.status") == settings.DEAD_LETTER
    totals = per_file.groupBy("transaction_id").agg(
        *(F.sum(c).alias(c) for c in ("delivered", "replaced", "dropped")),
        F.count_if(~dead).alias("silver"),
        F.count_if(dead).alias("dead_letters"),
        money_sum(F.col("kept.amount"), ~dead).alias("reported_amount"),
    )
    outcome = (
        F.when(F.col("silver") > 1, "REPEATED")
        .when(F.col("silver") == 1, "REPORTED")
        .when(F.col("dead_letters") > 0, "DEAD_LETTER")
        .when(F.col("dropped") > 0, "DROPPED")
        .otherwise("WITHDRAWN")
    )
    duplicates = F.expr("delivered - replaced - dropped - silver - dead_letters")
    return totals.select(
        "transaction_id", "delivered", "replaced", "dropped", duplicates.alias("duplicates"), "silver", "dead_letters",
        "reported_amount", outcome.alias("outcome"),
    )


# Reference SQL (DuckDB, over landing_lines): the audit trail. Copies are parsed as if each were a file of its own.
TRANSACTION_TRAIL_SQL = f"""
WITH copies AS (
  SELECT delivered_at || '@' || file_name AS file_name, delivered_at, line_no, line FROM landing_lines
), newest AS (
  SELECT file_name AS name, max(delivered_at) AS newest_at FROM landing_lines GROUP BY 1
), typed AS (
  SELECT *, split_part(file_name, '@', 2) AS name FROM ({TYPED_RECORDS_SQL.replace("landing_lines", "copies")})
), found AS (
  SELECT transaction_id, count(*) AS delivered, count(*) FILTER (WHERE delivered_at < newest_at) AS replaced,
         count(*) FILTER (WHERE delivered_at = newest_at AND (amount IS NULL OR isnan(amount) OR event_time IS NULL
                                                              OR received_time IS NULL)) AS dropped
  FROM typed JOIN newest USING (name) WHERE transaction_id IS NOT NULL GROUP BY 1
), kept AS (
  SELECT transaction_id, count(*) FILTER (WHERE route = 'silver') AS silver, count(*) FILTER (WHERE route = 'dlq') AS dead_letters,
         sum(amount) FILTER (WHERE route = 'silver') AS reported_amount
  FROM ({CLEANED_ROWS_SQL}) GROUP BY 1
), counts AS (
  SELECT transaction_id, delivered, replaced, dropped, coalesce(silver, 0) AS silver,
         coalesce(dead_letters, 0) AS dead_letters, coalesce(reported_amount, 0) AS reported_amount
  FROM found LEFT JOIN kept USING (transaction_id)
)
SELECT *, delivered - replaced - dropped - silver - dead_letters AS duplicates,
       CASE WHEN silver > 1 THEN 'REPEATED' WHEN silver = 1 THEN 'REPORTED' WHEN dead_letters > 0 THEN 'DEAD_LETTER'
            WHEN dropped > 0 THEN 'DROPPED' ELSE 'WITHDRAWN' END AS outcome
FROM counts
"""
