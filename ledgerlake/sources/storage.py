"""Parquet storage of cleaned rows, Gold tables and published versions.

Cleaned rows are stored under one root in two sibling sub-roots, ``route=silver`` (the
Silver table) and ``route=dlq`` (the dead-letter table), each partitioned by
``feed/year/month/day/hour`` of the landing file with zero-padded values
(``month=02``). Both are written by one job, so the cleaning plan runs once.

Jobs that handle all feeds together can leave the feed out of the partitions (``by_feed=False``), so that the
number of stored files follows the hours and not the feeds. Such a root has one writer at a time, because feeds
share an hour's partition. All writes to one root use the same partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ledgerlake import settings
from ledgerlake.functions.names import name_parts, with_name_parts
from ledgerlake.schemas import PARTITION_COLUMNS, RAW_SCHEMA
from ledgerlake.session import new_work_dir

STORED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + list(RAW_SCHEMA.fields)
    + [
        T.StructField("latency_seconds", T.LongType()),
        T.StructField("record_status", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

_WIDTHS = {"year": 4, "month": 2, "day": 2, "hour": 2}
HOUR_COLUMNS = tuple(_WIDTHS)

# Masked names and accounts are hexadecimal digits, which Spark's default, snappy, hardly shrinks.
COMPRESSION = "zstd"


def route_root(root: str, route: str) -> str:
    """The sub-root holding one route (``silver`` or ``dlq``) of a cleaned-rows root."""
    return f"{root.rstrip('/')}/route={route}"


def padded_partitions(df: DataFrame) -> DataFrame:
    """Partition columns as zero-padded text, so directories read ``month=02``."""
    return df.withColumns({c: F.lpad(F.col(c).cast("string"), w, "0") for c, w in _WIDTHS.items()})


def write_cleaned(cleaned: DataFrame, root: str, rerun: DataFrame | None = None, by_feed: bool = True) -> None:
    """Store routed rows under ``root``: Silver and dead letters in one pass.

    Dynamic partition overwrite: each written file-hour partition is replaced, every
    other partition is left as it was, so rerunning files is idempotent. ``rerun`` lists
    the files (``file_name``) whose earlier rows must not survive: where a file has no
    rows of a route any more, its stored partition is replaced by an empty one. Without
    ``by_feed`` all feeds share an hour's partition, and rows of files that are neither
    in ``cleaned`` nor in ``rerun`` are kept.
    """
    if not by_feed:
        _write_hours(cleaned, root, rerun)
        return
    spark = cleaned.sparkSession
    held = set()
    if rerun is not None:
        stored = read_cleaned(spark, root).join(rerun.select("file_name").distinct(), "file_name", "left_semi")
        held = {(r["file_name"], r["route"]) for r in stored.select("file_name", "route").distinct().collect()}
    _replace_partitions(cleaned, root, PARTITION_COLUMNS)
    if held:
        files = spark.createDataFrame(sorted({(name,) for name, _ in held}), "file_name string")
        now = cleaned.join(F.broadcast(files), "file_name", "left_semi").select("file_name", "route").distinct()
        empty = spark.createDataFrame([], STORED_SCHEMA)
        stale = held - {(r["file_name"], r["route"]) for r in now.collect()}
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda leaf: hour_partition_overwrite(empty, root, leaf[1], *name_parts(leaf[0])), stale))


def _replace_partitions(cleaned: DataFrame, root: str, columns: Sequence[str]) -> None:
    """Replace the partitions by route and ``columns`` that ``cleaned`` has rows of."""
    out = padded_partitions(cleaned.select(*STORED_SCHEMA.fieldNames(), "route"))
    # Rebalance groups each partition's rows into few files; adaptive execution splits a
    # partition that holds a large share of the rows instead of sending it to one task.
    (
        out.hint("rebalance", "route", *columns)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("route", *columns)
        .parquet(root)
    )


def _write_hours(cleaned: DataFrame, root: str, rerun: DataFrame | None) -> None:
    """``write_cleaned`` for partitions that all feeds share."""
    spark = cleaned.sparkSession
    stored = read_cleaned(spark, root)
    if stored.isEmpty():
        _replace_partitions(cleaned, root, HOUR_COLUMNS)
        return
    columns = [*STORED_SCHEMA.fieldNames(), "route"]
    work = new_work_dir(spark, "replaced_hours")
    new = spark.read.parquet(write_table(cleaned.select(*columns), f"{work}/new"))
    files = new.select("file_name")
    if rerun is not None:
        files = files.unionByName(rerun.select("file_name"))
    files = spark.read.parquet(write_table(files.distinct(), f"{work}/files"))
    # A struct equals another one with nulls in the same places, as in files whose name has no hour.
    hour = F.struct(*HOUR_COLUMNS)
    touched = stored.withColumn("_hour", hour).join(with_name_parts(files).select(hour.alias("_hour")).distinct(), "_hour", "left_semi")
    kept = touched.join(files, "file_name", "left_anti").select(*columns)
    # Stored before the partitions that it comes from are replaced.
    after = spark.read.parquet(write_table(new.unionByName(kept), f"{work}/after"))

    def partitions(df: DataFrame) -> set[tuple]:
        return {tuple(r) for r in df.select("route", *HOUR_COLUMNS).distinct().collect()}

    emptied = partitions(touched) - partitions(after)
    _replace_partitions(after, root, HOUR_COLUMNS)
    empty = spark.createDataFrame([], STORED_SCHEMA).drop(*HOUR_COLUMNS)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda leaf: write_table(empty, _hour_path(root, *leaf)), emptied))


def _hour_path(root: str, route: str, *values: int | None) -> str:
    """Folder of one hour of one route that all feeds share; a missing value has Spark's name for null partitions."""
    named = zip(_WIDTHS.items(), values)
    parts = (f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else f'{v:0{width}d}'}" for (c, width), v in named)
    return "/".join((route_root(root, route), *parts))


def partition_path(root: str, route: str, feed: str, hour: dt.datetime) -> str:
    """Leaf directory of one file hour of one route."""
    return (
        f"{route_root(root, route)}/feed={feed}/year={hour.year:04d}/month={hour.month:02d}"
        f"/day={hour.day:02d}/hour={hour.hour:02d}"
    )


def hour_partition_overwrite(rows: DataFrame, root: str, route: str, feed: str, hour: dt.datetime) -> str:
    """Replace exactly one file-hour leaf of one route with ``rows``, even when empty.

    An empty write still replaces the leaf, so a rerun clears stale rows. Adaptive
    execution sizes the output files; a large hour is written by several tasks.
    """
    path = partition_path(root, route, feed, hour)
    leaf = rows.select(*[c for c in STORED_SCHEMA.fieldNames() if c not in PARTITION_COLUMNS])
    leaf.hint("rebalance").write.mode("overwrite").parquet(path)
    return path


def dead_letter_sink(rows: DataFrame, root: str, feed: str, hour: dt.datetime) -> str:
    """The dead-letter leaf write of one file hour (see ``hour_partition_overwrite``)."""
    return hour_partition_overwrite(rows, root, settings.ROUTE_DLQ, feed, hour)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet.

    Only a missing path counts as empty; any other failure to read is raised.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_route(spark: SparkSession, root: str, route: str) -> DataFrame:
    """All stored rows of one route, partition columns as ints.

    A route no run has written rows to yet (say, no dead letters at all) reads as empty.
    """
    return read_or_empty(spark, route_root(root, route), STORED_SCHEMA)


def read_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Silver and dead-letter rows of ``root`` with their ``route``."""
    return read_route(spark, root, settings.ROUTE_SILVER).withColumn("route", F.lit(settings.ROUTE_SILVER)).unionByName(
        read_route(spark, root, settings.ROUTE_DLQ).withColumn("route", F.lit(settings.ROUTE_DLQ))
    )


def silver_scan(spark: SparkSession, root: str) -> DataFrame:
    """All stored Silver hours as one table (partition discovery over ``root/route=silver``)."""
    return read_route(spark, root, settings.ROUTE_SILVER)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def wall_clock(time: dt.datetime) -> Column:
    """A naive time as a literal in the session's time zone, whatever zone this machine is in."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp")


def stored_file_hour() -> Column:
    """The file hour of a stored row, from its partition columns only (prunes partitions)."""
    return F.make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0)
    )


def read_silver_range(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Silver rows whose file hour h satisfies ``start <= h < end``.

    The bound is on partition columns alone, so only partitions inside the range are
    listed and read.
    """
    h = stored_file_hour()
    return read_route(spark, root, settings.ROUTE_SILVER).where(
        (h >= wall_clock(start)) & (h < wall_clock(end))
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Rebuild a table in full at ``path``."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions of ``path`` present in ``df``; others stay as stored."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return path


def _range_sql():
    from ledgerlake.operators.cleaning import CLEANED_ROWS_SQL

    return f"""
SELECT file_name, transaction_id, customer_id, customer_name, account_number, branch_id, region, amount,
       transaction_type, event_time, received_time, latency_seconds, record_status
FROM ({CLEANED_ROWS_SQL})
WHERE route = 'silver'
  AND make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2024-02-20 06:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2024-02-20 18:00:00'
"""


# Reference SQL (DuckDB, over landing_lines): Silver rows of file hours 2024-02-20 06:00 to 18:00.
SILVER_RANGE_SQL = _range_sql()
