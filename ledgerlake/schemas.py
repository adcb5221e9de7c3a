"""Column layouts of the landing CSV and of the cleaned tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten landing CSV columns, in file order; fields bind by position.
RAW_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_name",
    "account_number",
    "branch_id",
    "region",
    "amount",
    "transaction_type",
    "event_time",
    "received_time",
)

INT_COLUMNS = ("transaction_id", "customer_id", "branch_id")
TIME_COLUMNS = ("event_time", "received_time")
TEXT_COLUMNS = ("customer_name", "account_number", "region", "transaction_type")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_time", T.TimestampType()),
    ]
)

# Columns that must be present for a record to be kept.
REQUIRED_COLUMNS = ("transaction_id", "amount", "event_time", "received_time")

# Text columns filled with UNKNOWN when missing.
FILLED_COLUMNS = ("customer_name", "region", "transaction_type")

# Personal data replaced by its SHA-256.
PII_COLUMNS = ("customer_name", "account_number")

# Silver and dead-letter rows: the raw columns plus the derived ones.
SILVER_COLUMNS = ("file_name",) + RAW_COLUMNS + ("latency_seconds", "record_status")

# Storage partition of a cleaned row: the feed folder and the file-name hour.
PARTITION_COLUMNS = ("feed", "year", "month", "day", "hour")

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

HOURLY_FACT_COLUMNS = (
    "transaction_hour",
    "total_transactions",
    "total_amount",
    "avg_amount",
    "total_debits",
    "total_credits",
    "late_records",
)

DAILY_FACT_COLUMNS = (
    "transaction_date",
    "customer_id",
    "total_transactions",
    "total_amount",
    "avg_amount",
    "max_amount",
    "late_count",
)

KPI_FACT_COLUMNS = (
    "kpi_date",
    "region",
    "total_transactions",
    "total_revenue",
    "avg_transaction_value",
    "total_debits",
    "total_credits",
)
