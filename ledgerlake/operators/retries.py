"""Transactions that arrived in time but were dead-lettered because a retry came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import cleaning, incremental
from ledgerlake.operators.incremental import UPSERT_TRANSACTIONS_SQL
from ledgerlake.schemas import SILVER_COLUMNS
from ledgerlake.sources.landing import TYPED_RECORDS_SQL

RETRY_COLUMNS = ("retry_file_name", "retry_latency_seconds")


def recovered_current(records: DataFrame) -> DataFrame:
    """The table of current transactions, in which a slow retry never displaces a record that was in time.

    The record received last is current, as in ``current_transactions``. If it is too late, the last one in time takes
    its place, and ``retry_file_name`` and ``retry_latency_seconds`` tell of the retry; elsewhere they are null. One
    aggregate finds both records. The result depends on the records alone, so storing it again changes nothing.
    """
    complete = ~cleaning.missing_required()
    latency = F.unix_timestamp("received_time") - F.unix_timestamp("event_time")
    in_time = latency <= settings.LATE_MAX_SECONDS
    order = F.struct(*incremental.CROSS_FILE_ORDER)
    row = F.struct(*(c for c in records.columns if c != "transaction_id"), in_time.alias("in_time"))
    last = F.struct("file_name", latency.alias("latency_seconds"), in_time.alias("in_time"))
    found = records.groupBy("transaction_id").agg(
        F.max_by(row, F.when(complete, F.struct(in_time.alias("in_time"), order.alias("order")))).alias("best"),
        F.max_by(last, F.when(complete, order)).alias("last"),
    )
    slow = F.col("best.in_time") & ~F.col("last.in_time")
    chosen = found.where("best is not null").select(
        "transaction_id", "best.*",
        F.when(slow, F.col("last.file_name")).alias("retry_file_name"),
        F.when(slow, F.col("last.latency_seconds")).alias("retry_latency_seconds"),
    )
    return incremental.finish_current(chosen).select(*incremental.CURRENT_COLUMNS, *RETRY_COLUMNS)


def recovered_transactions(current: DataFrame) -> DataFrame:
    """The rows of ``recovered_current`` that a slow retry had dead-lettered."""
    return current.where("retry_file_name is not null").select(*SILVER_COLUMNS, *RETRY_COLUMNS)


# Reference SQL (DuckDB, over landing_lines): dead-lettered current transactions with their last record in time.
SLOW_RETRIES_SQL = f"""
WITH in_time AS (
  SELECT *, date_diff('second', event_time, received_time) AS latency_seconds FROM ({TYPED_RECORDS_SQL})
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND date_diff('second', event_time, received_time) <= 7200
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY received_time DESC, delivered_at DESC, line_no DESC, file_name DESC) = 1
)
SELECT t.transaction_id, t.file_name, t.customer_id, sha256(coalesce(t.customer_name, 'UNKNOWN')) AS customer_name,
       sha256(t.account_number) AS account_number, t.branch_id, coalesce(t.region, 'UNKNOWN') AS region, t.amount,
       coalesce(t.transaction_type, 'UNKNOWN') AS transaction_type, t.event_time, t.received_time, t.latency_seconds,
       CASE WHEN t.latency_seconds <= 1800 THEN 'NORMAL' ELSE 'LATE' END AS record_status,
       u.file_name AS retry_file_name, u.latency_seconds AS retry_latency_seconds
FROM in_time t JOIN ({UPSERT_TRANSACTIONS_SQL}) u USING (transaction_id) WHERE u.route = 'dlq'
"""
