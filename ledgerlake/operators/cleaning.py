"""Silver cleaning: null drop, fills, per-file deduplication, lateness, masking, routing.

The order matters and is fixed: drop rows missing a required value, fill missing text
with UNKNOWN, keep the latest record per transaction within its file, measure arrival
latency, classify it, hash personal data, then route dead letters apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.names import with_name_parts
from ledgerlake.schemas import FILLED_COLUMNS, PII_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS
from ledgerlake.sources.landing import TYPED_RECORDS_SQL

# Reference SQL (DuckDB, over landing_lines): every cleaned row with its route and
# file-name partition, deduplicated within each file.
CLEANED_ROWS_SQL = rf"""
WITH typed AS ({TYPED_RECORDS_SQL}),
kept AS (
  SELECT file_name, line_no, transaction_id, customer_id,
         coalesce(customer_name, 'UNKNOWN') AS customer_name, account_number, branch_id,
         coalesce(region, 'UNKNOWN') AS region, amount,
         coalesce(transaction_type, 'UNKNOWN') AS transaction_type, event_time, received_time
  FROM typed
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND event_time IS NOT NULL AND received_time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, transaction_id
                               ORDER BY received_time DESC, line_no DESC) AS rn
  FROM kept
), latest AS (
  SELECT * EXCLUDE (rn, line_no),
         date_diff('second', event_time, received_time) AS latency_seconds
  FROM ranked WHERE rn = 1
)
SELECT file_name, transaction_id, customer_id, sha256(customer_name) AS customer_name,
       sha256(account_number) AS account_number, branch_id, region, amount, transaction_type,
       event_time, received_time, latency_seconds,
       CASE WHEN latency_seconds <= 1800 THEN 'NORMAL'
            WHEN latency_seconds <= 7200 THEN 'LATE' ELSE 'DEAD_LETTER' END AS record_status,
       CASE WHEN latency_seconds <= 7200 THEN 'silver' ELSE 'dlq' END AS route,
       CAST(regexp_extract(file_name, 'transactions_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})_([0-9]{{2}})\.csv$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(file_name, 'transactions_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})_([0-9]{{2}})\.csv$', 2) AS INTEGER) AS month,
       CAST(regexp_extract(file_name, 'transactions_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})_([0-9]{{2}})\.csv$', 3) AS INTEGER) AS day,
       CAST(regexp_extract(file_name, 'transactions_([0-9]{{4}})_([0-9]{{2}})_([0-9]{{2}})_([0-9]{{2}})\.csv$', 4) AS INTEGER) AS hour
FROM latest
"""


def missing_required(cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """True for a row lacking a required value; a NaN amount counts as missing."""
    condition = F.lit(False)
    for name in cols:
        condition = condition | F.col(name).isNull()
        if name == "amount":
            condition = condition | F.isnan(F.col(name))
    return condition


def drop_null_required(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null (or NaN amount) in any of ``cols``; infinite amounts stay."""
    return df.where(~missing_required(cols))


def fill_defaults(df: DataFrame, cols: Sequence[str] = FILLED_COLUMNS, value: str = settings.UNKNOWN) -> DataFrame:
    """Replace nulls in the text columns ``cols`` (those present) with ``value``."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = ("file_name", "transaction_id"),
    order: Sequence[str] = ("received_time", "line_no"),
    eligible: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to right).

    Written as an aggregate, so each task combines its rows per key before the shuffle
    and a key holding a large share of the rows never lands whole in one task. Rows
    for which ``eligible`` is false never win, and keys without an eligible row vanish;
    this drops rows inside the aggregate instead of filtering on parsed columns first.
    """
    rest = [c for c in df.columns if c not in keys]
    # The order's columns lead, so the greatest row is the latest one, and they are shuffled once.
    row = F.struct(*order, *[c for c in rest if c not in order])
    best = F.max(row if eligible is None else F.when(eligible, row))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    if eligible is not None:
        out = out.where(F.col("_best").isNotNull())
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def arrival_latency(df: DataFrame, event: str = "event_time", received: str = "received_time") -> DataFrame:
    """``latency_seconds``: received minus event time, each cut to whole seconds first."""
    return df.withColumn(
        "latency_seconds", (F.unix_timestamp(F.col(received)) - F.unix_timestamp(F.col(event))).cast("bigint")
    )


def lateness_status(
    latency: Column, normal_s: int = settings.NORMAL_MAX_SECONDS, dead_s: int = settings.LATE_MAX_SECONDS
) -> Column:
    """NORMAL up to ``normal_s`` (negatives too), LATE up to ``dead_s``, else DEAD_LETTER."""
    return (
        F.when(latency <= normal_s, F.lit(settings.NORMAL))
        .when(latency <= dead_s, F.lit(settings.LATE))
        .otherwise(F.lit(settings.DEAD_LETTER))
    )


def classify_lateness(
    df: DataFrame, normal_s: int = settings.NORMAL_MAX_SECONDS, dead_s: int = settings.LATE_MAX_SECONDS
) -> DataFrame:
    """Add ``record_status`` from ``latency_seconds``; both bounds are inclusive."""
    return df.withColumn("record_status", lateness_status(F.col("latency_seconds"), normal_s, dead_s))


def mask_pii(df: DataFrame, cols: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Replace ``cols`` (those present) by the lowercase hex SHA-256 of their UTF-8 text; null stays null."""
    return df.withColumns({c: F.sha2(F.col(c), 256) for c in cols if c in df.columns})


def route_by_status(df: DataFrame) -> DataFrame:
    """Add ``route``: ``dlq`` for DEAD_LETTER rows, ``silver`` for the rest."""
    return df.withColumn(
        "route",
        F.when(F.col("record_status") == settings.DEAD_LETTER, F.lit(settings.ROUTE_DLQ)).otherwise(
            F.lit(settings.ROUTE_SILVER)
        ),
    )


def split_routes(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Silver and dead-letter parts of a routed frame: disjoint, together complete."""
    return (
        cleaned.where(F.col("route") == settings.ROUTE_SILVER),
        cleaned.where(F.col("route") == settings.ROUTE_DLQ),
    )


def silver_transform(
    records: DataFrame,
    keys: Sequence[str] = ("file_name", "transaction_id"),
    order: Sequence[str] = ("received_time", "line_no"),
    normal_s: int = settings.NORMAL_MAX_SECONDS,
    dead_s: int = settings.LATE_MAX_SECONDS,
) -> DataFrame:
    """Clean typed records into routed Silver/dead-letter rows.

    Rows missing a required value are dropped inside the deduplicating aggregate (they
    can never be kept), which is the same as dropping them first. ``records`` may carry
    only some of the ten columns (the required ones at least): a report that needs few
    columns then shuffles only those through deduplication.

    Output: ``file_name``, the ten columns (name and account hashed),
    ``latency_seconds``, ``record_status``, ``route`` and the storage partition
    ``feed``, ``year``, ``month``, ``day``, ``hour`` taken from the file name.
    """
    extra = [c for c in dict.fromkeys((*keys, *order)) if c not in RAW_COLUMNS and c != "file_name"]
    raw = [c for c in RAW_COLUMNS if c in records.columns]
    kept = records.select("file_name", *extra, *raw)
    cleaned = (
        kept.transform(fill_defaults)
        .transform(lambda df: dedup_latest(df, keys, order, eligible=~missing_required()))
        .transform(arrival_latency)
        .transform(lambda df: classify_lateness(df, normal_s, dead_s))
        .transform(mask_pii)
        .transform(route_by_status)
    )
    cleaned = with_name_parts(cleaned)
    return cleaned.select(
        "file_name", *raw, "latency_seconds", "record_status", "route", "feed", "year", "month", "day", "hour"
    )


def key_stats(
    records: DataFrame,
    keys: Sequence[str] = ("file_name", "transaction_id"),
    order: Sequence[str] = ("received_time", "line_no"),
) -> DataFrame:
    """Per deduplication key: records, records missing a required value, and the kept row's status.

    ``status`` is null when no record of the key can be kept. One aggregate, combined
    map-side, so the lines are parsed once for all stage counts.
    """
    eligible = ~missing_required()
    latency = F.unix_timestamp("received_time") - F.unix_timestamp("event_time")
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~eligible).alias("dropped"),
        F.max_by(lateness_status(latency), F.when(eligible, F.struct(*[F.col(c) for c in order]))).alias("status"),
    )


def stage_row_counts(records: DataFrame, files: DataFrame, with_statuses: bool = False) -> DataFrame:
    """Per file: records read, dropped for missing values, removed as duplicates, kept.

    ``files`` lists every file to report (one row per ``file_name``), so a header-only
    file reports zeros. Law: read = dropped + duplicate + kept. With ``with_statuses``
    the kept rows are also counted per lateness status.
    """
    status = F.col("status")
    aggs = [
        F.sum("n").alias("rows_read"),
        F.sum("dropped").alias("rows_dropped"),
        F.count(status).alias("rows_kept"),
    ]
    if with_statuses:
        aggs += [
            F.count_if(status == settings.NORMAL).alias("normal_rows"),
            F.count_if(status == settings.LATE).alias("late_rows"),
            F.count_if(status == settings.DEAD_LETTER).alias("dead_letter_rows"),
        ]
    per_file = key_stats(records).groupBy("file_name").agg(*aggs)
    zero = F.lit(0).cast("bigint")
    counted = [c for c in per_file.columns if c != "file_name"]
    out = files.select("file_name").join(per_file, "file_name", "left").select(
        "file_name", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in counted]
    )
    extra = [c for c in counted if c not in ("rows_read", "rows_dropped", "rows_kept")]
    return out.select(
        "file_name",
        "rows_read",
        "rows_dropped",
        (F.col("rows_read") - F.col("rows_dropped") - F.col("rows_kept")).alias("rows_duplicate"),
        "rows_kept",
        *extra,
    )


def status_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per lateness status; all three statuses appear, zero when absent.

    ``cleaned`` may be the cleaned rows or ``key_stats`` (whose ``status`` column is null
    for keys with nothing kept); either way only kept rows count.
    """
    if "record_status" not in cleaned.columns:
        cleaned = cleaned.withColumnRenamed("status", "record_status")
    counts = cleaned.agg(
        *[F.count_if(F.col("record_status") == s).alias(s) for s in settings.STATUSES]
    )
    return counts.unpivot([], list(settings.STATUSES), "record_status", "records")


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Strict intake: each invalid data line with the first reason that applies.

    Reasons, in order: field_count (not exactly 10 fields), bad_transaction_id,
    bad_customer_id, bad_branch_id (not a 32-bit integer), bad_amount (not a finite
    decimal; NaN and Infinity are bad), bad_event_time, bad_received_time (not a valid
    time), missing_received_time. Only the file name, line number and reason leave this
    function; the raw text, which holds personal data, does not.
    """
    from ledgerlake.functions.casts import is_decimal_text, strict_int, strict_timestamp
    from ledgerlake.functions.csv import csv_fields, field_at

    fields = csv_fields(F.col("line"))
    parsed = lines.select("file_name", "line_no", fields.alias("_f"))

    def text(name: str) -> Column:
        return field_at(F.col("_f"), RAW_COLUMNS.index(name) + 1)

    def bad_int(name: str) -> Column:
        return text(name).isNotNull() & strict_int(text(name)).isNull()

    def bad_time(name: str) -> Column:
        return text(name).isNotNull() & strict_timestamp(text(name)).isNull()

    amount = text("amount")
    finite = is_decimal_text(amount) & (F.abs(amount.try_cast("double")) != F.lit(float("inf")))
    reason = (
        F.when(F.size("_f") != len(RAW_COLUMNS), "field_count")
        .when(bad_int("transaction_id"), "bad_transaction_id")
        .when(bad_int("customer_id"), "bad_customer_id")
        .when(bad_int("branch_id"), "bad_branch_id")
        .when(amount.isNotNull() & ~F.coalesce(finite, F.lit(False)), "bad_amount")
        .when(bad_time("event_time"), "bad_event_time")
        .when(bad_time("received_time"), "bad_received_time")
        .when(text("received_time").isNull(), "missing_received_time")
    )
    return parsed.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB): per-file stage counts of the latest copy of each file.
STAGE_ROW_COUNTS_SQL = f"""
WITH typed AS ({TYPED_RECORDS_SQL}),
cleaned AS ({CLEANED_ROWS_SQL}),
files AS (SELECT DISTINCT file_name FROM landing_lines),
reads AS (
  SELECT file_name, count(*) AS rows_read,
         count(*) FILTER (WHERE transaction_id IS NULL OR amount IS NULL OR isnan(amount)
                          OR event_time IS NULL OR received_time IS NULL) AS rows_dropped
  FROM typed GROUP BY file_name
), kept AS (SELECT file_name, count(*) AS rows_kept FROM cleaned GROUP BY file_name)
SELECT f.file_name, coalesce(rows_read, 0) AS rows_read, coalesce(rows_dropped, 0) AS rows_dropped,
       coalesce(rows_read, 0) - coalesce(rows_dropped, 0) - coalesce(rows_kept, 0) AS rows_duplicate,
       coalesce(rows_kept, 0) AS rows_kept
FROM files f LEFT JOIN reads r USING (file_name) LEFT JOIN kept k USING (file_name)
"""

# Reference SQL (DuckDB): records per lateness status, all three listed.
STATUS_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_ROWS_SQL})
SELECT s.record_status, count(c.record_status) AS records
FROM (VALUES ('NORMAL'), ('LATE'), ('DEAD_LETTER')) s(record_status)
LEFT JOIN cleaned c USING (record_status)
GROUP BY s.record_status
"""

# Reference SQL (DuckDB): the stored Silver and dead-letter rows without partition columns.
CLEANED_OUTPUT_SQL = f"""
SELECT file_name, transaction_id, customer_id, customer_name, account_number, branch_id, region, amount,
       transaction_type, event_time, received_time, latency_seconds, record_status, route
FROM ({CLEANED_ROWS_SQL})
"""

# Reference SQL (DuckDB, over landing_lines): quarantined lines with the first reason.
QUARANTINE_SQL = r"""
WITH latest AS (
  SELECT l.file_name, l.line_no, l.line FROM landing_lines l
  JOIN (SELECT file_name, max(delivered_at) AS d FROM landing_lines GROUP BY 1) m
    ON l.file_name = m.file_name AND l.delivered_at = m.d
  WHERE l.line_no <> 1 AND l.line <> ''
), split AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*(?:"|$)[^,]*|[^,]*)', 1) AS raw
  FROM latest
), fields AS (
  SELECT file_name, line_no, len(raw) AS n,
         list_transform(raw, lambda x: nullif(CASE WHEN starts_with(x, '"')
              THEN replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"') ELSE x END, '')) AS f
  FROM split
), reasons AS (
  SELECT file_name, line_no,
    CASE WHEN n <> 10 THEN 'field_count'
         WHEN f[1] IS NOT NULL AND NOT coalesce(regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL, false) THEN 'bad_transaction_id'
         WHEN f[2] IS NOT NULL AND NOT coalesce(regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false) THEN 'bad_customer_id'
         WHEN f[5] IS NOT NULL AND NOT coalesce(regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false) THEN 'bad_branch_id'
         WHEN f[7] IS NOT NULL AND NOT coalesce(regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(f[7] AS DOUBLE)), false) THEN 'bad_amount'
         WHEN f[9] IS NOT NULL AND NOT coalesce(regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_CAST(f[9] AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_event_time'
         WHEN f[10] IS NOT NULL AND NOT coalesce(regexp_full_match(f[10], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_CAST(f[10] AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_received_time'
         WHEN f[10] IS NULL THEN 'missing_received_time' END AS reason
  FROM fields
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""
