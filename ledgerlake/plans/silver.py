"""Silver jobs: the backfill over every file, the per-file hourly job and reruns.

``by_feed`` says how the stored rows are partitioned (see ``storage.write_cleaned``).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.names import name_parts
from ledgerlake.operators import cleaning
from ledgerlake.sources import bronze, landing, storage


def clean(lines: DataFrame) -> DataFrame:
    """Routed Silver and dead-letter rows of the latest copy of every file in ``lines``."""
    return cleaning.silver_transform(landing.typed_records(lines))


def silver_backfill(spark: SparkSession, lines: DataFrame, root: str, by_feed: bool = True) -> DataFrame:
    """Clean every file and store Silver and dead letters under ``root``; return what is stored.

    Both partitions of every file in ``lines`` are replaced, also where a route has no rows.
    """
    storage.write_cleaned(clean(lines), root, rerun=lines, by_feed=by_feed)
    return storage.read_cleaned(spark, root)


def bronze_replay(spark: SparkSession, stored_lines: DataFrame, root: str, by_feed: bool = True) -> DataFrame:
    """Rebuild Silver and dead letters of every file in Bronze under ``root``; return what is stored."""
    storage.write_cleaned(cleaning.silver_transform(bronze.replay_records(stored_lines)), root, rerun=stored_lines, by_feed=by_feed)
    return storage.read_cleaned(spark, root)


def file_stage_counts(lines: DataFrame) -> DataFrame:
    """Per file with a copy in ``lines``: rows read, dropped, kept after dedup, and per status."""
    counts = cleaning.stage_row_counts(landing.typed_records(lines), landing.latest_copy_stamps(lines), with_statuses=True)
    return counts.select(
        "file_name", "rows_read", "rows_dropped", "rows_duplicate",
        F.col("rows_kept").alias("rows_deduplicated"), "normal_rows", "late_rows", "dead_letter_rows",
    )


def silver_transform_file(spark: SparkSession, lines: DataFrame, file_name: str, root: str) -> DataFrame:
    """The hourly cleaning job for one landing file.

    Cleans the latest copy of ``file_name`` and overwrites its Silver and dead-letter
    leaves under ``root`` (both, even when empty, so a rerun clears stale rows).
    Returns one row of stage counts: read, dropped, deduplicated and per status.
    """
    one = lines.where(F.col("file_name") == file_name)
    records = landing.typed_records(one, broadcast_max_rows=1)
    cleaned = cleaning.silver_transform(records).persist(StorageLevel.MEMORY_AND_DISK)
    stamp = spark.range(1).select(F.lit(file_name).alias("file_name"))
    counts = cleaning.stage_row_counts(records, stamp)
    statuses = cleaned.agg(
        F.count_if(F.col("record_status") == settings.NORMAL).alias("normal_rows"),
        F.count_if(F.col("record_status") == settings.LATE).alias("late_rows"),
        F.count_if(F.col("record_status") == settings.DEAD_LETTER).alias("dead_letter_rows"),
    )
    row = {**counts.first().asDict(), **statuses.first().asDict()}
    feed, hour = name_parts(file_name)
    silver_rows, dead_letters = cleaning.split_routes(cleaned)
    storage.hour_partition_overwrite(silver_rows, root, settings.ROUTE_SILVER, feed, hour)
    storage.dead_letter_sink(dead_letters, root, feed, hour)
    cleaned.unpersist()
    return spark.createDataFrame(
        [(row["file_name"], row["rows_read"], row["rows_dropped"], row["rows_kept"],
          row["normal_rows"], row["late_rows"], row["dead_letter_rows"])],
        "file_name string, rows_read bigint, rows_dropped bigint, rows_deduplicated bigint, "
        "normal_rows bigint, late_rows bigint, dead_letter_rows bigint",
    )


def rerun_files(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, by_feed: bool = True) -> DataFrame:
    """Rerun the cleaning job for the files listed in ``files`` (a ``file_name`` column).

    Their partitions are replaced, never appended to. Returns the rerun log: file name
    and the time of the rerun.
    """
    chosen = lines.join(files.select("file_name").distinct(), "file_name", "left_semi")
    storage.write_cleaned(clean(chosen), root, rerun=chosen, by_feed=by_feed)
    return files.select("file_name").distinct().withColumn("rerun_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
