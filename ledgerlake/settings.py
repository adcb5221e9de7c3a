"""Thresholds and fixed values shared by the operators."""

from __future__ import annotations

# Arrival-latency bounds in seconds, both inclusive: NORMAL up to 30 minutes,
# LATE up to 2 hours, DEAD_LETTER beyond.
NORMAL_MAX_SECONDS = 1800
LATE_MAX_SECONDS = 7200

# Lookback of the late-data refresh, in hours.
LOOKBACK_HOURS = 48

# Source freshness: warn after 2 hours, error after 4 hours.
FRESHNESS_WARN_SECONDS = 2 * 3600
FRESHNESS_ERROR_SECONDS = 4 * 3600

# Gold must be ready this long after the end of its file hour.
SLA_HOURS = 2

# Calendar dimension: 730 days from 2024-01-01 (2024 is a leap year, so it ends 2025-12-30).
CALENDAR_START = "2024-01-01"
CALENDAR_DAYS = 730

# Fill value for missing text fields.
UNKNOWN = "UNKNOWN"

# Record statuses, in order of lateness.
NORMAL = "NORMAL"
LATE = "LATE"
DEAD_LETTER = "DEAD_LETTER"
STATUSES = (NORMAL, LATE, DEAD_LETTER)

# Transaction types with their own fact columns (exact, case-sensitive match).
DEBIT = "DEBIT"
CREDIT = "CREDIT"

# Output routes of the cleaning job.
ROUTE_SILVER = "silver"
ROUTE_DLQ = "dlq"

# Scale of the exact decimal used to sum money before it is reported as a double.
MONEY_SCALE = 6

# Largest number of rows a lookup side may have before it is broadcast.
BROADCAST_MAX_ROWS = 2_000_000
